"""Language identification using Bloom filters of each language's characteristic letter n-grams.

The filters share their hash functions and are stored bit-sliced: a cell holds one bit per language.
ANDing an n-gram's cells therefore gives the bitmask of all languages that contain it. The predicted
language is the one with the most hits, after correcting for its filter's false-positive rate.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, greatest, lit, when

from hourvane.llm.corpus import sanitized_text
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SHARE = 1e-5
MIN_CONTRAST = 0.4
MAX_FILTER_BYTES = 1 << 25

_NGRAM_ORDERS = (2, 3, 4, 5)
_MAX_CELLS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = np.array([[0xFF51AFD7ED558CCD], [0xC4CEB9FE1A85EC53]], np.uint64)
_PASSAGE_CHARS = 1 << 16
_NGRAMS_PER_BATCH = 1 << 22
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters and their false-positive rates.

    `languages` is sorted by training text size, descending. Each row of `cells` holds one bit per
    language.
    """

    languages: list[str]
    cells: np.ndarray
    false_positives: np.ndarray

    def coverage(self, passages: Iterator[np.ndarray]) -> np.ndarray | None:
        """Estimate the fraction of the n-grams in each language, or None if there are none."""
        hits, total = np.zeros(len(self.languages)), 0
        for ngrams in passages:
            probed_cells = self.cells.take(
                _bloom_indexes(ngrams, len(self.cells)), axis=0
            )
            masks = np.bitwise_and.reduce(probed_cells)
            hits += np.unpackbits(masks.T, axis=0, count=len(hits)).sum(axis=1)
            total += len(ngrams)
        if not total:
            return None
        return (hits / total - self.false_positives) / np.maximum(
            1 - self.false_positives, 1e-9
        )


def fit_language_filters(
    docs: DataFrame,
    min_share: float = MIN_SHARE,
    min_contrast: float = MIN_CONTRAST,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the `text` of all rows with a non-null `lang`.

    An n-gram is characteristic of a language if its relative frequency there is at least
    `min_share`, and at least `min_contrast` times its highest relative frequency in any language.
    This stops quotations and boilerplate from saturating the filters as the corpus grows, and caps
    each language at 1 / `min_share` entries. The filters use at most `max_filter_bytes` in total,
    so with very many languages each gets fewer cells.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    counts = materialize(
        labelled.mapInArrow(
            partial(_count_ngrams, _build_case_fold_table()),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "ngrams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    num_cells = max(1, min(_MAX_CELLS, max_filter_bytes // (totals.count() // 8 + 1)))

    @arrow_udf("binary")
    def build_filters(profiles: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_bloom_filter(ngrams.values.to_numpy(), num_cells)
                for ngrams in profiles
            ]
        )

    is_characteristic = col("share") >= greatest(
        lit(min_share), min_contrast * col("highest")
    )
    profiles = (
        skew_join(counts, totals, ["lang"])
        .withColumn("share", col("n") / col("total"))
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .groupBy("lang", "total")
        .agg(collect_list(when(is_characteristic, col("gram"))).alias("grams"))
        .select("lang", "total", build_filters("grams").alias("bits"))
        .collect()
    )
    profiles.sort(key=lambda row: (-row.total, row.lang))
    return _interleave_filters(
        [row.lang for row in profiles], [row.bits for row in profiles], num_cells
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of n-grams characteristic of that language.

    Ties go to the language with the most training text. Null texts and texts without letters get
    'und' and a score of zero, as do all texts if `filters` has no languages. Requires no shuffle.
    """
    folding = _build_case_fold_table()

    def classify_text(text: str) -> tuple[str, float]:
        coverage = (
            filters.coverage(_hash_ngrams(text, folding)) if filters.languages else None
        )
        if coverage is None:
            return UNDETERMINED, 0.0
        return filters.languages[coverage.argmax()], min(1.0, max(0.0, coverage.max()))

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([classify_text(text.as_py()) for text in texts], result_type)

    predictions = docs.withColumn("lang_pred", predict_language(sanitized_text()))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    letters = np.flatnonzero(np.char.isalpha(code_points.view("<U1")))
    table = np.full(len(code_points), _SPACE_CODE_POINT, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters]
    return table


def _hash_ngrams(text: str, folding: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct n-gram hashes of each passage that contains a letter.

    Passages overlap slightly. Deduplicating n-grams within a passage keeps a heavily repeated
    phrase from dominating the result.
    """
    padded = f" {text} "
    for start in range(0, len(text), _PASSAGE_CHARS):
        passage = padded[start : start + _PASSAGE_CHARS + max(_NGRAM_ORDERS)]
        code_points = folding.take(np.frombuffer(passage.encode("utf-32-le"), "<u4"))
        is_letter = code_points != _SPACE_CODE_POINT
        if not is_letter.any():
            continue
        code_points = code_points[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ]
        rolling_hashes, hashes = code_points, []
        for order in range(2, max(_NGRAM_ORDERS) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + code_points[order - 1 :]
            )
            if order in _NGRAM_ORDERS:
                hashes.append(rolling_hashes)
        sorted_hashes = np.sort(np.concatenate(hashes))
        yield sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]


def _count_ngrams(
    folding: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers, num_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, passages = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(passages), return_counts=True)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": languages, "gram": ngrams.astype(np.int64), "n": counts}
            )

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for ngrams in _hash_ngrams(text.as_py(), folding):
                buffers[language].append(ngrams)
                num_buffered += len(ngrams)
                if num_buffered >= _NGRAMS_PER_BATCH:
                    yield from flush_counts()
                    num_buffered = 0
    yield from flush_counts()


def _bloom_indexes(ngrams: np.ndarray, num_cells: int) -> np.ndarray:
    """Return the cell indexes of the n-grams, with one row per hash function."""
    return (
        (_PROBE_MULTIPLIERS * ngrams.astype(np.uint64) >> 32) * num_cells >> 32
    ).view(np.int64)


def _build_bloom_filter(ngrams: np.ndarray, num_cells: int) -> bytes:
    bits = np.zeros(num_cells, bool)
    bits[_bloom_indexes(ngrams, num_cells)] = True
    return np.packbits(bits).tobytes()


def _interleave_filters(
    languages: list[str], filters: list[bytes], num_cells: int
) -> LanguageFilters:
    """Interleave the per-language Bloom filters into one table of language bitmasks."""
    table = np.zeros((num_cells, (len(languages) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, packed in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=num_cells)
        table[:, index // 8] |= bits << (7 - index % 8)
        fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, table, fill_ratios ** len(_PROBE_MULTIPLIERS))
