"""Unsupervised quality rules: two fixed thresholds, then robust outlier detection.

Outliers are detected per language and source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
)

from hourvane.llm.corpus import group_key, sanitized_text
from hourvane.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from hourvane.llm.text_counts import safe_ratio, text_counts
from hourvane.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_SIZE = 30
# Deliberately small, because statistics of real text have heavier tails than a normal distribution.
OUTLIER_PROBABILITY = 1e-6

_SCOPES = {"by_source": ("lang", "source"), "by_language": ("lang",), "overall": ()}
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    docs: DataFrame,
    outlier_probability: float = OUTLIER_PROBABILITY,
    min_group_size: int = MIN_GROUP_SIZE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Flag documents that fail the base rules or are outliers for their language and source.

    For each input row, returns `doc_id`, five `TextCounts` fields, `base_failed`, `kept` and the
    robust Mahalanobis `distance`.

    A text fails the base rules if it has too few words, as null and empty texts do, or too many in
    repeated windows. The remaining texts define the baseline for their language and source. A text
    is rejected if the tail probability of its distance under a multivariate normal distribution is
    below `outlier_probability`.

    A group with fewer than `min_group_size` distinct texts falls back to its language's baseline,
    and then to the whole corpus. If that is also too small, `distance` is null and only the base
    rules apply.
    """
    text_stats = docs.select(
        "doc_id", "lang", "source", text_counts(sanitized_text()).alias("counts")
    )
    text_stats = text_stats.select("doc_id", "lang", "source", "counts.*")
    num_words = col("n_words")
    features = _scaled_features()
    fails_base_rules = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    doc_features = materialize(
        text_stats.select(
            "doc_id",
            *_REPORTED_COUNTS,
            fails_base_rules.alias("base_failed"),
            array(*features).alias("vector"),
            *(
                group_key(*group_cols).alias(scope)
                for scope, group_cols in _SCOPES.items()
            ),
        ),
        "statistics",
    )
    points = doc_features.filter(~col("base_failed")).withColumn(
        "scope", explode(array(*_SCOPES))
    )
    estimates = fit_robust_covariance(points, len(features), min_group_size)

    distance = sqrt(squared_mahalanobis(col("vector"), col("estimate"), len(features)))
    max_distance = chi_square_quantile(1 - outlier_probability, len(features)) ** 0.5
    passes_rules = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return (
        doc_features.join(
            _select_most_specific_estimates(doc_features, estimates), "by_source"
        )
        .withColumn("distance", F.round(distance, 6))
        .select(
            "doc_id",
            *_REPORTED_COUNTS,
            "base_failed",
            passes_rules.alias("kept"),
            "distance",
        )
    )


def _scaled_features() -> list[Column]:
    """Return features transformed to be roughly normal, scaled by their minimum expected spread."""

    def arcsine_ratio(numerator: Column, denominator: str) -> Column:
        return asin(sqrt(least(safe_ratio(numerator, col(denominator)), lit(1.0))))

    duplicate_lines = arcsine_ratio(col("n_dup_lines"), "n_lines")
    # A duplicate line also counts as repeated words. Most texts have none, so the covariance
    # estimates cannot capture this correlation. Without a correction, a short text with one
    # duplicate line would be an outlier on both features.
    repeated_words = greatest(
        arcsine_ratio(col("n_repeat_words"), "n_words") - duplicate_lines / 2, lit(0.0)
    )
    return [
        log1p("n_words") / 1.0,
        log1p(safe_ratio(col("word_chars"), col("n_words"))) / 0.08,
        arcsine_ratio(col("n_symbols"), "word_chars") / 0.04,
        arcsine_ratio(col("n_letters") + col("n_digits"), "word_chars") / 0.05,
        arcsine_ratio(col("n_capitals"), "word_chars") / 0.06,
        duplicate_lines / 0.12,
        repeated_words / 0.1,
    ]


def _select_most_specific_estimates(
    doc_features: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Return the most specific available `estimate` for each language and source."""
    groups = doc_features.select(*_SCOPES).distinct()
    for scope in _SCOPES:
        estimate = struct("center", "whitening").alias(f"{scope}_estimate")
        groups = groups.join(
            estimates.select(col("scope").alias(scope), estimate), scope, "left"
        )
    most_specific = coalesce(*(f"{scope}_estimate" for scope in _SCOPES))
    return materialize(
        groups.select("by_source", most_specific.alias("estimate")), "estimates"
    )
