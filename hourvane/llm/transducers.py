"""Streaming BPE encoder and decoder whose state is bounded regardless of text length."""

import codecs
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial

from hourvane.llm.pieces import PIECE_CONTEXT, pretokenize
from hourvane.llm.vocabulary import Vocabulary

_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_CHARS = 64


class Encoder:
    """Incrementally encodes text chunks into token ids, packed as 32-bit integers.

    A token is emitted once no further input can change it: when its piece has ended, or when it is
    followed by at least the vocabulary's lookahead. Between chunks the encoder buffers only the
    unstable bytes and a few characters, regardless of the length of the text or of any word in it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_prefix = max(map(len, special_tokens), default=1) - 1
        self._step = max(vocabulary.lookahead, _MAX_CACHED_PIECE_CHARS)
        # The cache must not reference the encoder, or it would outlive its task in the worker.
        self._short_piece = lru_cache(_PIECE_CACHE_SIZE)(
            partial(_encode_piece, vocabulary)
        )
        self._undecided = ""
        self._unstable = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._undecided) + len(self._unstable)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk and return the newly stable ids. `final` flushes and resets the state."""
        *segments, tail = self._specials.split(self._undecided + chunk)
        emitted = []
        for text, special_token in zip(segments[::2], segments[1::2]):
            emitted.append(self._close_pieces(pretokenize(text)))
            emitted.append(
                array("i", [self._vocabulary.special_ids[special_token]]).tobytes()
            )
        if final:
            self._undecided = ""
            return b"".join([*emitted, self._close_pieces(pretokenize(tail))])

        safe_end = max(0, len(tail) - self._special_prefix)
        pieces = pretokenize(tail[:safe_end])
        open_piece = ""
        suffix = ""
        while pieces and len(open_piece) + len(suffix) < PIECE_CONTEXT:
            open_piece, suffix = pieces.pop(), open_piece + suffix
        emitted.append(self._close_pieces(pieces))
        if len(open_piece) > 2 * PIECE_CONTEXT:
            emitted.append(self._extend_piece(open_piece[:-PIECE_CONTEXT]))
            open_piece = open_piece[-PIECE_CONTEXT:]
        self._undecided = open_piece + suffix + tail[safe_end:]
        return b"".join(emitted)

    def _close_pieces(self, pieces: list[str]) -> bytes:
        carryover_ids = (
            self._close_piece(pieces.pop(0)) if pieces and self._unstable else b""
        )
        encode_cached = self._short_piece
        encode = self._close_piece
        new_ids = [
            encode_cached(p) if len(p) <= _MAX_CACHED_PIECE_CHARS else encode(p)
            for p in pieces
        ]
        return carryover_ids + b"".join(new_ids)

    def _close_piece(self, suffix: str) -> bytes:
        if len(suffix) > self._step:
            return self._extend_piece(suffix) + self._close_piece("")
        data, self._unstable = self._unstable + suffix.encode(), b""
        return array("i", self._vocabulary.merge(data)).tobytes()

    def _extend_piece(self, text: str) -> bytes:
        vocabulary = self._vocabulary
        stable_ids = array("i")
        for start in range(0, len(text), self._step):
            window = self._unstable + text[start : start + self._step].encode()
            ids, unstable_len = vocabulary.merge(window), 0
            while ids and unstable_len < vocabulary.lookahead:
                unstable_len += len(vocabulary.spellings[ids.pop()])
            stable_ids.extend(ids)
            self._unstable = window[len(window) - unstable_len :]
        return stable_ids.tobytes()


def _encode_piece(vocabulary: Vocabulary, piece: str) -> bytes:
    return array("i", vocabulary.merge(piece.encode())).tobytes()


class Decoder:
    """Incrementally decodes token ids to text, buffering up to three bytes of a partial character.

    Invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spelling = vocabulary.spellings.__getitem__
        self._unfinished = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Decode ids and return the completed characters. `final` flushes and resets the state."""
        data = self._unfinished + b"".join(map(self._spelling, ids))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text
