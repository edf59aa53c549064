"""Approximate percentiles and distinct counts using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from hourvane.functions.clock import utc_day, utc_month, year_month
from hourvane.functions.numbers import is_finite
from hourvane.operators.readings import distinct_by_zone_day, zone_temps
from hourvane.schemas import SITE_KEY, ZONE

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Hash-aggregating this many temperature rows takes about 300 MB per task.
MAX_SPLIT_ROWS = 1 << 21

# 2^14 buckets take 8 KB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14

_SKETCH_COLUMNS = ("zones", "sites", "site_hours")


def estimate_temp_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each zone's monthly `QUANTILES` with relative rank error of at most `rank_error`."""
    estimates = percentile_approx(
        "temp", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _deduplicate_temps(readings)
        .groupBy(ZONE, utc_month("dt").alias("month"))
        .agg(count("*").alias("n_readings"), estimates.alias("estimates"))
        .select(
            ZONE,
            year_month("month").alias("year_month"),
            "n_readings",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def _deduplicate_temps(readings: DataFrame) -> DataFrame:
    """Deduplicate temperatures, repartitioning first if any input partition is too large.

    A plain `distinct` builds a hash table over each entire input partition.
    """
    temps = zone_temps(readings)
    partition_sizes = (
        temps.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    within_limit = partition_sizes.filter(col("count") > MAX_SPLIT_ROWS).isEmpty()
    return temps.distinct() if within_limit else distinct_by_zone_day(temps)


def build_daily_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of zones, sites and site-hours per UTC day.

    Sketches are mergeable, so later loads can append theirs, even for the same day.
    """

    def build_sketch(*columns: str) -> Column:
        key_hash = when(col(columns[0]).isNotNull(), xxhash64(*columns))
        return hll_sketch_agg(key_hash, _LOG2_BUCKETS)

    per_day = readings.filter(is_finite(*SITE_KEY)).groupBy(utc_day("dt").alias("day"))
    return per_day.agg(
        count("*").alias("n_rows"),
        build_sketch(ZONE).alias("zones"),
        build_sketch(*SITE_KEY).alias("sites"),
        build_sketch(*SITE_KEY, "dt").alias("site_hours"),
    )


def estimate_coverage_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per month and overall (period 'all')."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.withColumn("period", explode(array(year_month("day"), lit("all"))))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
