"""Batch exact-key and as-of lookups against the landing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hourvane.functions.clock import parse_utc_timestamp, format_utc_timestamp
from hourvane.functions.columns import with_pushdown_barrier
from hourvane.functions.numbers import is_finite
from hourvane.operators.ordering import with_previous_value
from hourvane.operators.series import BLOCK_SECONDS
from hourvane.schemas import ZONE


def lookup_exact(
    lookups: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join lookups to existing rows on `key` and add a `found` flag. Misses get null values."""
    flagged = existing.withColumn("found", lit(True))
    return lookups.join(flagged, list(key), "left").fillna({"found": False})


def as_of_lookups(lookups: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest finite temperature in each lookup's zone at or before the requested time.

    The distinct lookup times are unioned with the hourly observations, and the temperature is
    forward-filled in time order. Each lookup joins to at most one row.
    """
    epoch_seconds = with_pushdown_barrier(parse_utc_timestamp("locationtime")).alias(
        "dt"
    )
    parsed_lookups = lookups.select("lookup_id", ZONE, epoch_seconds)
    observations = (
        landed.filter(is_finite("temp"))
        .select(ZONE, epoch_seconds, "temp")
        .select(
            ZONE,
            "dt",
            struct("dt", "temp").alias("known"),
            lit(False).alias("is_asked"),
        )
    )
    lookup_times = parsed_lookups.select(
        ZONE, "dt", lit(True).alias("is_asked")
    ).distinct()
    timeline = observations.unionByName(lookup_times, allowMissingColumns=True).dropna(
        subset=[ZONE, "dt"]
    )
    forward_filled = with_previous_value(
        timeline, [ZONE], ["dt", "is_asked"], "known", "match", BLOCK_SECONDS
    )
    return parsed_lookups.join(
        forward_filled.filter("is_asked"), [ZONE, "dt"], "left"
    ).select(
        "lookup_id",
        format_utc_timestamp("match.dt").alias("matched_time"),
        col("match.temp").alias("temp"),
        (col("dt") - col("match.dt")).alias("age_seconds"),
    )
