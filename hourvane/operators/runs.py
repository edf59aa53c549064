"""Ingestion run metrics and detection of incomplete days to refetch."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    inline,
    lit,
    struct,
    when,
)

from hourvane.functions.clock import WHOLE_DAY_MASK, hour_bit, utc_day
from hourvane.operators.catalogs import MAX_LOOKBACK_DAYS
from hourvane.operators.normalize import TIME_AND_TEMP, unpack_responses
from hourvane.operators.ordering import first_per_key
from hourvane.sources.transport import REQUEST_KEY, request_outcome


def audit_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each run's calls, failures, unanswered requests and latency, and flag reruns."""
    calls = responses.drop("body").distinct()
    per_request = calls.groupBy(*REQUEST_KEY).agg(
        count("*").alias("calls"),
        count_if(request_outcome() != "ok").alias("failed"),
        count_if(col("http_status") == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
            "throttled"
        ),
    )
    counts = {
        "n_calls": F.sum("calls"),
        "n_requests": count("*"),
        "n_failed_calls": F.sum("failed"),
        "n_throttled": F.sum("throttled"),
        "n_unanswered": count_if(col("failed") == col("calls")),
    }
    per_run = per_request.groupBy("run_id").agg(
        *[expr.alias(name) for name, expr in counts.items()]
    )
    run_starts = runs.select("job_id", "started_at", "run_id")
    first_runs = first_per_key(run_starts, ["job_id"], ["started_at", "run_id"])
    return (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .join(_compute_latency_percentile(calls, 95), "run_id", "left")
        .join(first_runs, "run_id", "left")
        .select(
            "run_id",
            *[coalesce(name, lit(0)).alias(name) for name in counts],
            col("latency_ms").alias("p95_latency_ms"),
            col("job_id").isNull().alias("is_rerun"),
        )
    )


def _compute_latency_percentile(calls: DataFrame, percentile: int) -> DataFrame:
    """Compute the exact nearest-rank latency percentile for each run.

    The window runs over a per-millisecond histogram rather than the individual calls.
    """
    run_window = Window.partitionBy("run_id")
    running_count = F.sum("count").over(run_window.orderBy("latency_ms"))
    return (
        calls.groupBy("run_id", "latency_ms")
        .count()
        .withColumn(
            "reached",
            running_count * 100 >= F.sum("count").over(run_window) * percentile,
        )
        .filter("reached")
        .groupBy("run_id")
        .agg(F.min("latency_ms").alias("latency_ms"))
    )


def find_incomplete_days(responses: DataFrame) -> DataFrame:
    """Find past days in the lookback window where a location is missing an hourly temperature.

    Today is taken to be the date of the latest request. Hours are encoded as a 24-bit mask, so
    each location is reduced to one integer per day before the only shuffle.
    """
    today = responses.select(utc_day(F.max("req_dt"))).scalar()
    hours = unpack_responses(responses, ["req_lat", "req_lon"], TIME_AND_TEMP).select(
        "req_lat",
        "req_lon",
        when(col("temp").isNotNull(), date_diff(today, utc_day("dt"))).alias("age"),
        hour_bit("dt").alias("bit"),
    )

    def aggregate_missing_hours(age: int) -> Column:
        present_mask = bit_or(when(col("age") == age, col("bit")).otherwise(0))
        return struct(
            lit(age).alias("age"), (WHOLE_DAY_MASK - present_mask).alias("gap")
        )

    daily_gaps = map(aggregate_missing_hours, range(1, MAX_LOOKBACK_DAYS))
    per_location = hours.groupBy("req_lat", "req_lon").agg(
        array(*daily_gaps).alias("days")
    )
    missing_mask = col("gap")
    return (
        per_location.select("req_lat", "req_lon", inline("days"))
        .filter(missing_mask != 0)
        .select(
            "req_lat",
            "req_lon",
            date_sub(today, "age").alias("day"),
            bit_count(missing_mask).alias("n_missing"),
            bit_count(missing_mask.bitwiseAND(-missing_mask) - 1).alias(
                "first_missing_hour"
            ),
        )
    )
