"""Validate, flatten, profile and archive raw API responses."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    to_date,
    translate,
    when,
)

from hourvane.functions.clock import previous_month_label
from hourvane.operators import documents, normalize
from hourvane.plans.outputs import JOB_ID, open_warehouse
from hourvane.session import run_concurrently
from hourvane.sources.archive import archive_responses, read_archive
from hourvane.sources.datasets import publish
from hourvane.sources.monthly import publish_by_month
from hourvane.sources.scratch import materialize
from hourvane.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def normalize_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write responses as flattened, deduplicated hourly observations; quarantine invalid rows."""
    warehouse = open_warehouse(spark, out_dir)
    unpacked_df = materialize(
        normalize.unpack_responses(_read_responses(spark, data_dir)), "unpacked"
    )
    observations = normalize.normalize_observations(unpacked_df)
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_by_month(
            observations, f"{warehouse.root}/observations", "locationtime"
        ),
        lambda: publish(
            normalize.filter_rejected_rows(unpacked_df),
            warehouse.quarantine("rows", JOB_ID),
        ),
    )
    return published_df


def quarantine_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate responses and write them partitioned by status (accepted or quarantined)."""
    status = when(col("verdict") == "ok", "accepted").otherwise("quarantined")
    validated_df = normalize.validate_bodies(
        _read_responses(spark, data_dir)
    ).withColumn("status", status)
    published_df = publish(
        validated_df, f"{open_warehouse(spark, out_dir).root}/validated", ["status"]
    )
    return published_df.select(
        "response_id",
        "verdict",
        "n_elements",
        "n_without_dt",
        "n_without_temp",
        "n_repeated_dt",
    )


def flatten_unknown_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Write hourly elements with one column per discovered field, and summarize the leaf fields."""
    flattened = documents.flatten_bodies(_read_responses(spark, data_dir), exclude)
    publish(flattened.rows, f"{open_warehouse(spark, out_dir).root}/flat_elements")
    return documents.summarize_leaves(flattened)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the hourly elements, including when each was seen."""
    return documents.profile_fields(_read_responses(spark, data_dir))


def prune_empty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip null, false, zero, empty strings and empty containers from every response body."""
    return documents.prune_bodies(_read_responses(spark, data_dir))


def archive_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive raw responses in daily partitions, and summarize the archive by day and run.

    The latest day, which may still be incomplete, is then rewritten on its own.
    """
    root = f"{open_warehouse(spark, out_dir).root}/archive"
    responses = _read_responses(spark, data_dir)
    if days := archive_responses(responses, root):
        archive_responses(responses.filter(to_date("received_at") == days[-1]), root)
    day = translate("day_label", "/", "-").cast("date")
    return (
        read_archive(spark, root)
        .groupBy("day_label", "run_id")
        .agg(
            previous_month_label(day).alias("last_month_label"),
            count("*").alias("n_responses"),
            count("body").alias("n_bodies"),
            coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
        )
    )
