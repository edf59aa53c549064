"""Column profiling, reconciliation and key collision checks for the landing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from hourvane.functions.clock import format_utc_timestamp
from hourvane.functions.columns import named
from hourvane.functions.numbers import finite_or_null, is_finite
from hourvane.schemas import LANDING_KEY, SITE_KEY, ZONE


def profile_column_usage(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute the row count, non-null count and maximum of each given double column per zone."""
    column_stats = [
        struct(lit(name), count("*"), count(named(name)), F.max(named(name)))
        for name in column_names
    ]
    stats_schema = "array<struct<column_name:string, n_rows:bigint, n_values:bigint, max_value:double>>"
    per_zone = df.groupBy(ZONE).agg(
        array(*column_stats).cast(stats_schema).alias("usage")
    )
    return per_zone.select(ZONE, inline("usage"))


def find_unreconciled_keys(readings: DataFrame, landed: DataFrame) -> DataFrame:
    """Find the landing keys on which the staged readings and the landing table disagree.

    `problem` is 'missing' if the key is only in staging, 'unexpected' if it is only in the landing
    table, and 'different' if no staged row matches the landed temperature. Non-finite temperatures
    are treated as null, and the comparison is null-safe. Two aggregations are used instead of a
    full outer join, which cannot split a hot key.
    """
    temp = finite_or_null("temp").alias("temp")
    zone_readings = readings.filter(col(ZONE).isNotNull())
    staged = zone_readings.select(
        format_utc_timestamp("dt").alias("locationtime"), ZONE, temp
    )
    combined = staged.withColumn("is_staged", lit(True)).unionByName(
        landed.select(*LANDING_KEY, temp, lit(False).alias("is_staged"))
    )
    per_temp = combined.groupBy(*LANDING_KEY, "temp").agg(
        bool_or("is_staged").alias("staged"), bool_or(~col("is_staged")).alias("landed")
    )
    problem = (
        when(~bool_or("landed"), "missing")
        .when(~bool_or("staged"), "unexpected")
        .when(~bool_or(col("staged") & col("landed")), "different")
    )
    per_key = per_temp.groupBy(*LANDING_KEY).agg(problem.alias("problem"))
    return per_key.filter(col("problem").isNotNull())


def count_problems(problems: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the matching keys and the keys with each `find_unreconciled_keys` problem per zone."""
    combined = problems.select(ZONE, "problem").unionByName(
        landed.select(ZONE), allowMissingColumns=True
    )
    n_missing, n_unexpected, n_different = (
        count_if(col("problem") == name)
        for name in ("missing", "unexpected", "different")
    )
    return combined.groupBy(ZONE).agg(
        n_missing.alias("n_missing"),
        n_unexpected.alias("n_unexpected"),
        (count_if(col("problem").isNull()) - n_unexpected - n_different).alias(
            "n_equal"
        ),
        n_different.alias("n_different"),
    )


def count_key_collisions(readings: DataFrame) -> DataFrame:
    """Count each zone's collisions on the (time, zone) key and the site readings lost to them."""
    site_readings = readings.filter(col(ZONE).isNotNull() & is_finite(*SITE_KEY))
    site_counts = site_readings.groupBy(ZONE).agg(
        count_distinct(*SITE_KEY).alias("n_sites")
    )
    per_key = site_readings.groupBy(ZONE, "dt").agg(
        count_distinct(*SITE_KEY).alias("sites")
    )
    per_zone = per_key.groupBy(ZONE).agg(
        count("*").alias("n_keys"),
        count_if(col("sites") > 1).alias("n_colliding_keys"),
        F.max("sites").alias("max_sites_per_key"),
        F.sum(col("sites") - 1).alias("n_lost"),
    )
    return site_counts.join(per_zone, ZONE)
