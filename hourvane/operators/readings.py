"""Base views of the staged readings, used by the reports and analyses.

Lookback windows overlap, so the archive contains most hours more than once, sometimes with a
revised temperature. Each view handles these duplicates differently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from hourvane.functions.clock import (
    month_name,
    utc_day,
    utc_month,
    format_utc_timestamp,
    year_month,
)
from hourvane.functions.geo import is_valid_coordinate
from hourvane.functions.numbers import (
    finite_or_null,
    fits_store_decimal,
    is_finite,
    to_store_decimal,
)
from hourvane.operators.bundles import BUNDLE_COLUMN, Step, apply_by_bundle
from hourvane.operators.ordering import first_per_key, top_n_per_key
from hourvane.schemas import DOUBLE, OBSERVATION, SITE_KEY, TEXT, ZONE


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return rows.withColumns(
        {name: finite_or_null(name) for name in _get_double_columns(rows)}
    )


def with_time_labels(rows: DataFrame) -> DataFrame:
    """Add the `month` name and `locationtime`, which despite its name is `dt` as a UTC string."""
    return rows.withColumns(
        {"locationtime": format_utc_timestamp("dt"), "month": month_name("dt")}
    )


def label_months(rows: DataFrame) -> DataFrame:
    """Replace the date column `month` with the string column `year_month` in the same position."""
    return rows.withColumn("month", year_month("month")).withColumnRenamed(
        "month", "year_month"
    )


def deduplicate_observations(
    readings: DataFrame, then: Step = lambda rows: rows, by_site: bool = False
) -> DataFrame:
    """Deduplicate observations and add their time labels.

    Rows that share a location and timestamp but differ in any measure are all kept. `then` is
    applied to the labeled observations as in `distinct_by_zone_day`, or as in
    `distinct_by_site_month` if `by_site` is set. Prefer `by_site` unless the next step aggregates
    by zone and hour or day.
    """
    observations = readings.select(*OBSERVATION).withColumn(
        "temp", finite_or_null("temp")
    )
    deduplicate = distinct_by_site_month if by_site else distinct_by_zone_day
    return deduplicate(observations, lambda rows: then(with_time_labels(rows)))


def distinct_by_site_month(
    rows: DataFrame, then: Step = lambda rows: rows
) -> DataFrame:
    """Deduplicate rows, colocating them by zone, site and month.

    Bundle size does not grow with the number of sites in a zone, so tasks stay balanced and the
    shuffle compresses well. `then` runs after deduplication, inside `apply_by_bundle`.
    """
    site_month = xxhash64(ZONE, *SITE_KEY, utc_month("dt"))
    return apply_by_bundle(
        rows, site_month, lambda bundled: then(bundled.distinct()), sized=True
    )


def distinct_by_zone_day(rows: DataFrame, then: Step = lambda rows: rows) -> DataFrame:
    """Deduplicate rows, colocating them by zone and day.

    `then` runs after deduplication, inside `apply_by_bundle`, and can aggregate within a zone-day
    without another shuffle. A zone's timestamps with no valid date are grouped as one day. A
    zone-day that is too large for one task is deduplicated per site.
    """
    zone_day = xxhash64(ZONE, utc_day("dt"))

    def deduplicate_bundle(bundled: DataFrame) -> DataFrame:
        return then(bundled.distinct())

    def deduplicate_by_site(skewed_rows: DataFrame) -> DataFrame:
        return then(
            distinct_by_site_month(skewed_rows).withColumn(BUNDLE_COLUMN, zone_day)
        )

    return apply_by_bundle(
        rows, zone_day, deduplicate_bundle, deduplicate_by_site, sized=True
    )


def zone_temps(readings: DataFrame) -> DataFrame:
    """Select zone, site, timestamp and temperature from rows with a zone and finite temperature."""
    valid_readings = readings.filter(col(ZONE).isNotNull() & is_finite("temp"))
    return valid_readings.select(ZONE, *SITE_KEY, "dt", "temp")


def get_first_site_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the `measures` of the first reading received for each site and timestamp."""
    key = [*SITE_KEY, "dt"]
    site_readings = readings.filter(is_finite(*SITE_KEY))
    if any(readings.schema[name].dataType == TEXT for name in measures):
        return first_per_key(site_readings, key, ["reading_id"]).select(*key, *measures)
    # All-numeric measures allow a hash aggregate, which avoids the sort in `first_per_key`.
    return site_readings.groupBy(*key).agg(
        *[min_by(m, "reading_id").alias(m) for m in measures]
    )


def get_first_site_temps(readings: DataFrame) -> DataFrame:
    """Return the first finite temperature received for each site and timestamp."""
    return get_first_site_readings(readings.filter(is_finite("temp")), ["temp"])


def get_distinct_sites(readings: DataFrame) -> DataFrame:
    """Return the distinct sites with valid coordinates."""
    return readings.filter(is_valid_coordinate()).select(*SITE_KEY).distinct()


def preview_loads(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` readings of each load, numbered by `row_index`."""
    cleaned = nullify_non_finite(
        readings.select("load_id", "reading_id", ZONE, "dt", "temp")
    )
    preview = top_n_per_key(cleaned, ["load_id"], "reading_id", count, "row_index")
    return preview.select("load_id", "row_index", "reading_id", ZONE, "dt", "temp")


def encode_decimals(rows: DataFrame) -> DataFrame:
    """Convert every double column to decimal, for stores that support neither floats nor NaN.

    `n_nulled` counts the values in each row that could not be represented and were set to null.
    """
    decimals = {name: to_store_decimal(name) for name in _get_double_columns(rows)}
    nulled_flags = [
        when(~fits_store_decimal(name), 1).otherwise(0) for name in decimals
    ]
    return rows.withColumns({**decimals, "n_nulled": sum(nulled_flags, lit(0))})


def _get_double_columns(rows: DataFrame) -> list[str]:
    return [field.name for field in rows.schema if field.dataType == DOUBLE]
