"""Corpus readers, and the text, word and key definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from hourvane.functions.columns import ColumnOrName
from hourvane.session import SQL_DEFAULTS, apply_session_defaults

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CORPUS_DEFAULTS = SQL_DEFAULTS | {
    # A row limit alone does not bound the byte size of a batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its result, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_corpus_defaults(spark: SparkSession) -> SparkSession:
    """Apply the corpus defaults to the session without overriding user-configured settings."""
    return apply_session_defaults(spark, CORPUS_DEFAULTS)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any extra columns."""
    return apply_corpus_defaults(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which holds a `quality` of 0 or 1 for a subset of documents."""
    return apply_corpus_defaults(spark).read.parquet(f"{data_dir}/labels.parquet")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with null replaced by an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def fold_index(num_folds: int) -> Column:
    """Assign each document a fold from 0 to `num_folds` - 1, based only on its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def group_key(*cols: ColumnOrName) -> Column:
    """Build a single null-safe join key from string columns."""
    return to_json(array(*cols).cast("array<string>"))


def document_key(*content_cols: ColumnOrName) -> Column:
    """Build a join key that sorts by id, nulls last, with a content hash to disambiguate ids."""
    # Materialized keys have nullable fields. Match that type to avoid an extra shuffle in joins.
    key = struct(isnull("doc_id"), "doc_id", xxhash64(*content_cols))
    return key.cast("struct<unnumbered: boolean, doc_id: long, content: long>")
