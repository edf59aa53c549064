"""Document quality classifier: gradient-boosted trees that use only text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from hourvane.llm.boosting import BoostingParams, Forest, fit_forest
from hourvane.llm.corpus import sanitized_text
from hourvane.llm.text_counts import TextCounts, text_counts
from hourvane.operators.ordering import first_per_key

MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.3

# Ratio features as (numerator, denominator) counts. The word count is an additional feature.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_echoes", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stops", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_capitals", "n_words"),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a model of `labels.quality` on up to `max_training_rows` documents, sampled by id hash.

    Labels with a missing id or value are ignored. Duplicate ids count once, with their lowest
    label. If no documents are labelled, the model scores everything 0.5.
    """
    sample = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    text_stats = labelled.select(
        "doc_id", "label", text_counts(sanitized_text()).alias("counts")
    )
    examples = (
        first_per_key(text_stats, ["doc_id"], ["counts"]).toArrow().sort_by("doc_id")
    )
    features = _build_features(examples["counts"].combine_chunks())
    return fit_forest(features, examples["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if >= `threshold`, else 0).

    Null and empty texts are scored normally, with all counts zero. Requires no shuffle.
    """

    @arrow_udf("double")
    def predict_probability(counts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_build_features(counts)))

    scored = docs.withColumn(
        "score", predict_probability(text_counts(sanitized_text()))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be good, preserving the input columns."""
    rows = docs.select(struct("*").alias("row"), "text")
    return (
        score_quality(rows, model, threshold)
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def _build_features(counts: pa.StructArray) -> np.ndarray:
    columns = {name: counts.field(name).to_numpy() for name in TextCounts._fields}
    ratios = [
        columns[numerator] / np.maximum(columns[denominator], 1)
        for numerator, denominator in _RATIOS
    ]
    return np.column_stack([columns["n_words"], *ratios])
