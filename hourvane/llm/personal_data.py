"""Personal data (PII) detection using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span. Spark counts the combinations of
votes and features over the whole corpus, at most 432 per kind. From those counts,
expectation-maximisation estimates each labeler's accuracy and the probability that each combination
is personal data, and a logistic classifier is fitted to these soft labels. The classifier is
applied as a column expression, so texts and spans are processed entirely in Spark SQL.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, length, when

from hourvane.llm import personal_labelers as labelers
from hourvane.llm.label_model import estimate_labeler_accuracies, fit_classifier
from hourvane.llm.spans import (
    collect_spans,
    kind_index,
    exclude_base_overlaps,
    find_spans,
)
from hourvane.sources.scratch import materialize

THRESHOLD = 0.5

_LABELERS = {
    "regex": labelers.regex_vote,
    "gazetteer": labelers.gazetteer_vote,
    "context": labelers.context_vote,
}
_SPAN_FEATURES = {
    "long": lambda: length("match") > 16,
    "introduced": lambda: col("before").rlike(r"[:=] *\z"),
    "ends_clause": lambda: col("after").rlike(r"^(?:[.,;\n]|\z)"),
}
_FEATURES = [*_LABELERS, *_SPAN_FEATURES]


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies, and the classifier's intercept and weights, for one span kind."""

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[str, float]


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Detect spans of personal data in each document.

    For each input row, returns `doc_id` and `spans` (`kind`, `start`, `end`, `base`, `score`), with
    the spans sorted by kind and start.

    Base spans are well-formed emails, IPv4 addresses, card numbers and international phone numbers,
    and always score 1. Other candidates are included if the classifier scores them above
    `threshold` and they overlap no base span. Null and empty texts have no spans.
    """
    row_ids, candidates = vote_on_candidates(docs)
    scored = candidates.select(
        "row",
        "kind",
        "start",
        "end",
        "base",
        _score_spans(fit_span_models(candidates)).alias("score"),
    )
    predicted_spans = exclude_base_overlaps(scored.filter(col("score") > threshold))
    detected_spans = scored.filter("base").unionByName(predicted_spans)
    return collect_spans(row_ids, detected_spans, [kind_index(labelers.KINDS), "start"])


def vote_on_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every (`row`, `doc_id`), and candidate spans with a column per labeler and feature."""
    row_ids, matches = find_spans(docs, labelers.SPAN_PATTERNS, labelers.CONTEXT_CHARS)
    features = (
        build_column().cast("int").alias(name)
        for name, build_column in (_LABELERS | _SPAN_FEATURES).items()
    )
    candidates = matches.select("row", "kind", "start", "end", "base", *features)
    return row_ids, materialize(candidates, "votes")


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per kind on the candidates' votes, using base spans as known positives."""
    pattern_counts = sorted(
        candidates.groupBy("kind", "base", *_FEATURES).count().collect()
    )

    def fit(kind: str) -> SpanModel:
        kind_patterns = [
            pattern[1:] for pattern in pattern_counts if pattern.kind == kind
        ]
        table = np.array(kind_patterns, float).reshape(-1, len(_FEATURES) + 2)
        is_known_positive = table[:, 0] > 0
        features = table[:, 1:-1]
        counts = table[:, -1]
        accuracies, soft_labels = estimate_labeler_accuracies(
            features[:, : len(_LABELERS)], counts, is_known_positive
        )
        design_matrix = np.column_stack([np.ones(len(table)), features])
        intercept, *weights = fit_classifier(
            design_matrix, soft_labels, counts
        ).tolist()
        reliabilities = dict(zip(_LABELERS, accuracies.tolist()))
        return SpanModel(reliabilities, intercept, dict(zip(_FEATURES, weights)))

    return {kind: fit(kind) for kind in labelers.KINDS}


def _score_spans(models: dict[str, SpanModel]) -> Column:
    score = when(col("base"), 1.0)
    for kind, model in models.items():
        terms = (col(name) * weight for name, weight in model.weights.items())
        logit = model.intercept + sum(terms)
        score = score.when(col("kind") == kind, 1 / (1 + exp(-logit)))
    return score
