"""Ingestion run tracking using a stream-stream join of run starts and responses."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_seconds,
)

from hourvane.functions.clock import (
    DAY,
    HOUR,
    MAX_EPOCH_SECONDS,
    fractional_epoch_seconds,
)

# Number of salt buckets per run, so a skewed run's join state is spread across tasks.
RUN_SALTS = 16


def _event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, clamped to after the epoch, where watermarks start."""
    return timestamp_seconds(least(greatest(seconds, lit(1)), lit(MAX_EPOCH_SECONDS)))


def _as_non_nullable(key: Column | str) -> Column:
    """Make a join key non-nullable in the schema.

    Otherwise Spark infers this only for non-empty batches, then rejects an empty batch's state.
    """
    return coalesce(key, lit(0))


def match_responses(
    runs_df: DataFrame,
    responses_df: DataFrame,
    window_seconds: int = HOUR,
    delay: int = DAY,
) -> DataFrame:
    """Emit one row per run start and one per response received within `window_seconds` of it.

    A row may lag the latest event time in its own stream by up to `delay` seconds, and either
    stream may be ahead of the other. Join state on both sides is evicted once the slower stream's
    watermark passes it. Spark counts rows that arrive later than that in the query progress
    metric numRowsDroppedByWatermark.
    """
    run_starts_df = runs_df.select(
        "run_id", _event_time(fractional_epoch_seconds("started_at")).alias("started")
    )
    salted_runs_df = run_starts_df.withWatermark(
        "started", f"{delay} seconds"
    ).withColumn("salt", explode(sequence(lit(0), lit(RUN_SALTS - 1))))
    # Runs are replicated to every salt, so duplicate responses can be spread across salts too.
    salt = pmod(F.hash("response_id", spark_partition_id()), RUN_SALTS)
    salted_responses_df = (
        responses_df.dropna(subset="run_id")
        .select(
            _as_non_nullable("run_id").alias("answered_run"),
            _as_non_nullable(salt).alias("answer_salt"),
            "response_id",
            "http_status",
            _event_time(fractional_epoch_seconds("received_at")).alias("received"),
        )
        .withWatermark("received", f"{delay} seconds")
    )
    join_condition = expr(
        "run_id = answered_run AND salt = answer_salt"
        f" AND received >= started AND received <= started + INTERVAL {window_seconds} SECONDS"
    )
    matches_df = salted_runs_df.join(salted_responses_df, join_condition).select(
        "run_id", "response_id", "http_status"
    )
    return matches_df.unionByName(runs_df.select("run_id"), allowMissingColumns=True)


def compute_run_progress(matches_df: DataFrame) -> DataFrame:
    """Count the distinct on-time and successful responses per run from the stored matches."""
    return (
        matches_df.distinct()
        .groupBy("run_id")
        .agg(
            count("response_id").alias("n_timely"),
            count_if(col("http_status") == HTTPStatus.OK.value).alias("n_ok"),
            F.max("response_id").alias("last_response_id"),
        )
    )
