"""Byte-level BPE vocabularies and the lookahead their merges require."""

import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

# Bytes that map to themselves in a byte-level vocabulary file; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding, built from a BPE merge list."""

    spellings: list[bytes]  # token bytes, indexed by token id
    byte_ids: list[int]  # token id, indexed by byte value
    ranks: list[dict[int, int]]  # merge rank, indexed by left and then right token id
    products: list[int]  # merged token id, indexed by rank
    special_ids: dict[str, int]
    lookahead: int  # in bytes; see `compute_lookahead_bytes`

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short input by repeatedly merging the best-ranked pair, leftmost first."""
        ranks = self.ranks
        merged_ids = self.products
        unmergeable = len(self.products)
        ids = list(map(self.byte_ids.__getitem__, data))
        pair_ranks = [
            ranks[left].get(right, unmergeable) for left, right in pairwise(ids)
        ]
        while pair_ranks and (best_rank := min(pair_ranks)) < unmergeable:
            pos = pair_ranks.index(best_rank)
            ids[pos] = token_id = merged_ids[best_rank]
            del ids[pos + 1], pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = ranks[ids[pos - 1]].get(token_id, unmergeable)
            if pos < len(pair_ranks):
                pair_ranks[pos] = ranks[token_id].get(ids[pos + 1], unmergeable)
        return ids


def build_vocabulary(
    ids: dict[bytes, int],
    merges: list[tuple[bytes, bytes]],
    special_ids: dict[str, int],
) -> Vocabulary:
    """Build a vocabulary from the ids of all byte and merged tokens and the rank-ordered merges."""
    bytes_by_id = {token_id: data for data, token_id in ids.items()}
    bytes_by_id |= {token_id: text.encode() for text, token_id in special_ids.items()}
    ranks: dict[int, dict[int, int]] = {}
    for rank, (left, right) in enumerate(merges):
        ranks.setdefault(ids[left], {})[ids[right]] = rank
    id_range = range(max(bytes_by_id) + 1)
    no_merges = {}
    return Vocabulary(
        spellings=[bytes_by_id.get(token_id, b"") for token_id in id_range],
        byte_ids=[ids[bytes([value])] for value in range(256)],
        ranks=[ranks.get(token_id, no_merges) for token_id in id_range],
        products=[ids[left + right] for left, right in merges],
        special_ids=special_ids,
        lookahead=compute_lookahead_bytes(merges),
    )


def compute_lookahead_bytes(merges: list[tuple[bytes, bytes]]) -> int:
    """Return a byte count such that a token followed by that many bytes can no longer change.

    Appending input invalidates tokens from the right, one at a time: a merge crosses the boundary
    of the affected suffix and consumes the token to its left. The next such merge has a later rank,
    and its right operand is the token just consumed or a rightward extension of it. The lookahead
    is the longest chain of such merges, measured in bytes consumed. See Berglund and van der Merwe,
    "Formalizing BPE tokenization", 2023. Each merged token must be produced by exactly one merge,
    before it is used in another.
    """
    left_parent: dict[bytes, bytes] = {bytes([value]): b"" for value in range(256)}
    chain_lengths: dict[bytes, int] = {}
    for left, right in merges:
        if (
            left not in left_parent
            or right not in left_parent
            or left + right in left_parent
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order or ambiguous"
            )
        max_chain, token = 0, right
        while token:
            max_chain = max(max_chain, chain_lengths.get(token, 0))
            token = left_parent[token]
        chain_lengths[left] = max(chain_lengths.get(left, 0), max_chain + len(left))
        left_parent[left + right] = left
    return max(chain_lengths.values(), default=0)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the `tokenizers` library.

    Only the driver needs the file. Its truncation and padding settings are ignored, and other
    options that would change the token ids are rejected.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = (value for value in range(256) if value not in _PRINTABLE_BYTES)
    to_latin = dict(enumerate(non_printable, start=0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(to_latin).encode("latin-1")

    model = spec["model"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = {
        to_bytes(text): id_
        for text, id_ in model["vocab"].items()
        if text not in special_ids
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return build_vocabulary(
        ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs], special_ids
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )
