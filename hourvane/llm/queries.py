"""Job entry points that run each corpus operator on a data directory with production parameters."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from hourvane.llm import credentials, personal_labelers
from hourvane.llm.boosting import Forest
from hourvane.llm.bpe import tokenize
from hourvane.llm.corpus import fold_index, read_documents, read_labels
from hourvane.llm.exact_dedup import exact_duplicates
from hourvane.llm.language_id import fit_language_filters, identify_language
from hourvane.llm.line_dedup import deduplicate_lines
from hourvane.llm.mixing import cyclic_weights, plan_mix
from hourvane.llm.personal_data import find_personal_data
from hourvane.llm.quality_classifier import fit_quality_model, score_quality
from hourvane.llm.quality_rules import apply_quality_rules
from hourvane.llm.simhash import near_duplicates
from hourvane.llm.vocabulary import Vocabulary, load_vocabulary

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the credentials in each document."""
    findings = credentials.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(findings, credentials.BASE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    return deduplicate_lines(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = fold_index(4).eqNullSafe(2)
    predictions = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the personal data in each document."""
    findings = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(findings, personal_labelers.BASE_KINDS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenize(read_documents(spark, data_dir), load_standard_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document based on how anomalous it is for its language and source."""
    return apply_quality_rules(read_documents(spark, data_dir))


def train_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Forest:
    """Fit the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        docs, read_labels(spark, data_dir).filter(~_is_quality_holdout())
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-merge byte-level vocabulary from `tokenizer_dir` (default $TOKENIZER_DIR)."""
    return load_vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def _is_quality_holdout() -> Column:
    return fold_index(5).eqNullSafe(0)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report base span counts per kind, a base span checksum, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return findings.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
