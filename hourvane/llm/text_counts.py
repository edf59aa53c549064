"""Per-text counts used by the quality classifier and the quality rules."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit

SYMBOLS = b"#*$%&|<>"


class TextCounts(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters listed in SYMBOLS
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated word trigram
    n_distinct_words: int
    n_echoes: int  # words equal to the previous word
    n_top_word: int  # occurrences of the most frequent word
    n_letters: int
    n_capitals: int
    n_digits: int
    n_stops: int  # full stops and commas


def text_counts(text: Column) -> Column:
    """Compute `TextCounts` as a struct column. The text must not be null."""

    @arrow_udf(", ".join(f"{name} long" for name in TextCounts._fields))
    def count_texts(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(text.as_py()) for text in texts], np.int64)
        columns = rows.reshape(-1, len(TextCounts._fields)).T
        return pa.StructArray.from_arrays(list(columns), TextCounts._fields)

    return count_texts(text)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or zero when both are zero."""
    return numerator / greatest(denominator, lit(1))


def count_text(text: str) -> TextCounts:
    """Compute the counts for one complete text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    first_seen: dict[bytes, int] = {}
    ids = np.fromiter(
        map(first_seen.setdefault, words, range(len(words))), np.int64, len(words)
    )
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    characters = code_points.view("<U1")
    is_whitespace = (code_points == 0x20) | (
        (code_points >= 0x09) & (code_points <= 0x0D)
    )
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - counts @ is_whitespace,
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeats(ids),
        n_distinct_words=len(first_seen),
        n_echoes=np.count_nonzero(ids[1:] == ids[:-1]),
        n_top_word=np.bincount(ids).max(initial=0),
        n_letters=counts @ np.char.isalpha(characters),
        n_capitals=counts @ np.char.isupper(characters),
        n_digits=counts @ np.char.isdigit(characters),
        n_stops=data.count(b".") + data.count(b","),
    )


def _count_words_in_repeats(word_ids: np.ndarray) -> int:
    # Assigning dense bigram ids first keeps trigram keys within 64 bits for any text length.
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:], return_inverse=True
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts[:, None] + np.arange(3)] = True
    return np.count_nonzero(covered)
