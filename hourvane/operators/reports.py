"""Temperature reports by location, where a location is the zone returned by the API."""

from pathlib import Path
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    grouping,
    inline,
    lag,
    lit,
    min_by,
    month,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from hourvane.functions.clock import (
    previous_month_label,
    month_label,
    utc_day,
    utc_month,
    format_utc_timestamp,
    year_month,
)
from hourvane.functions.numbers import is_finite
from hourvane.operators.bundles import BUNDLE_COLUMN
from hourvane.operators.readings import zone_temps
from hourvane.operators.skew import skew_join
from hourvane.schemas import ZONE
from hourvane.sources.scratch import materialize

# All SQL reports share one temp view name, which is resolved during query analysis.
_VIEW_LOCK = Lock()


def filter_to_zone_maximum(rows: DataFrame, period: Column) -> DataFrame:
    """Return the rows with the maximum finite `temp` per zone and period, including ties.

    The maxima are aggregated and joined back. A ranking window would send all ties, including
    every duplicate of a reading, to a single task.
    """
    with_period = rows.filter(is_finite("temp")).withColumn("_period", period)
    maxima = with_period.groupBy(ZONE, "_period").agg(F.max("temp").alias("temp"))
    return skew_join(with_period, maxima, [ZONE, "_period", "temp"], "left_semi").drop(
        "_period"
    )


def monthly_peaks(readings: DataFrame) -> DataFrame:
    """Return each zone's peak temperature and its timestamp per UTC month, including ties."""
    temps = zone_temps(readings).select(ZONE, "dt", "temp")
    return _select_peak_columns(
        filter_to_zone_maximum(temps, utc_month("dt")).distinct(),
        format_utc_timestamp("dt"),
    )


def landed_monthly_peaks(landed: DataFrame) -> DataFrame:
    """Compute `monthly_peaks` for a landing table, whose only reliable time is `locationtime`."""
    temps = landed.select(ZONE, "locationtime", "temp")
    peaks = filter_to_zone_maximum(temps, year_month("locationtime")).distinct()
    return _select_peak_columns(peaks, col("locationtime"))


def _select_peak_columns(rows: DataFrame, time: Column) -> DataFrame:
    return rows.select(time.alias("date"), ZONE, col("temp").alias("max_temperature"))


def daily_stats(rows: DataFrame, day: Column) -> DataFrame:
    """Compute each day's count, mean and minimum temperature, and hottest and coldest zone.

    Ties are broken by ascending zone name. Rows are pre-aggregated by zone and day to shrink
    the input to the string comparisons, which require a sort-based aggregation.
    """
    per_zone = (
        rows.filter(col(ZONE).isNotNull() & is_finite("temp"))
        .groupBy(day.alias("day"), ZONE)
        .agg(*_temp_aggregates())
    )
    return per_zone.groupBy("day").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("avg"),
        F.min("low").alias("min_tmp"),
        min_by(ZONE, struct(-col("high"), ZONE)).alias("max_location"),
        min_by(ZONE, struct("low", ZONE)).alias("min_loc"),
    )


def landed_daily_stats(landed: DataFrame) -> DataFrame:
    """Compute `daily_stats` for a landing table, keeping only the published columns."""
    return daily_stats(landed, substring("locationtime", 1, 10)).drop("n_readings")


def _temp_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.sum("temp").alias("total"),
        F.min("temp").alias("low"),
        F.max("temp").alias("high"),
    ]


def zone_hour_stats(observations: DataFrame) -> DataFrame:
    """Compute the observation count and max, min and mean temperature per zone and time.

    Observations still partitioned by bundle are aggregated without a shuffle.
    """
    bundle_columns = [BUNDLE_COLUMN] if BUNDLE_COLUMN in observations.columns else []
    return (
        observations.filter(col(ZONE).isNotNull())
        .groupBy(*bundle_columns, "locationtime", ZONE)
        .agg(
            F.count("*").alias("n_observations"),
            F.max("temp").alias("max_temp"),
            F.min("temp").alias("min_temp"),
            avg("temp").alias("avg_temp"),
        )
    )


def run_sql_report(observations: DataFrame, sql_file: Path) -> DataFrame:
    """Run a Spark SQL query file with the observations registered as the temp view `df`.

    The query may span lines and contain comments. A missing file or invalid SQL raises immediately.
    """
    query = sql_file.read_text(encoding="utf-8")
    with _VIEW_LOCK:
        observations.createOrReplaceTempView("df")
        return observations.sparkSession.sql(query)


def find_month_name_peak_candidates(
    readings: DataFrame, max_broadcast: int = 2_000_000
) -> DataFrame:
    """Return a superset of the readings that match their zone's maximum for any month name.

    The as-written peak report needs only these rows, so pre-filtering avoids deduplicating the
    whole archive. This is worthwhile only if the maxima can be broadcast as 8-byte hashes.
    If there are more than `max_broadcast` maxima, all readings are returned.
    """
    zone_temp_hash = xxhash64(ZONE, "temp")
    per_month = zone_temps(readings).groupBy(ZONE, month(utc_day("dt")))
    maxima = per_month.agg(F.max("temp").alias("temp")).select(
        zone_temp_hash.alias("maximum")
    )
    maxima = materialize(maxima, "maxima")
    if maxima.count() > max_broadcast:
        return readings
    return readings.join(
        broadcast(maxima), zone_temp_hash == col("maximum"), "left_semi"
    )


def compute_month_over_month(readings: DataFrame) -> DataFrame:
    """Return each zone's monthly statistics alongside the previous calendar month's, if any."""
    monthly_stats = (
        zone_temps(readings)
        .distinct()
        .groupBy(ZONE, utc_month("dt").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            avg("temp").alias("avg_temp"),
            F.max("temp").alias("max_temp"),
        )
    )
    zone_window = Window.partitionBy(ZONE).orderBy("month")
    is_consecutive = lag("month").over(zone_window) == add_months("month", -1)
    return monthly_stats.select(
        ZONE,
        month_label("month").alias("month_label"),
        previous_month_label("month").alias("last_month_label"),
        "n_readings",
        "avg_temp",
        "max_temp",
        when(is_consecutive, lag("avg_temp").over(zone_window)).alias("last_avg_temp"),
        when(is_consecutive, lag("max_temp").over(zone_window)).alias("last_max_temp"),
    )


def compute_temperature_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures by zone-month, zone-year, zone and overall, labelled by `level`.

    Pre-aggregating by zone and day keeps the rollup from expanding every reading once per level.
    """
    zone_days = (
        zone_temps(readings)
        .distinct()
        .groupBy(col(ZONE).alias("zone"), utc_day("dt").alias("day"))
        .agg(*_temp_aggregates())
        .withColumns(
            {"month": year_month("day"), "year": substring(year_month("day"), 1, 4)}
        )
    )
    level = (
        when(grouping("zone") == 1, "total")
        .when(grouping("year") == 1, "zone")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    metrics = {
        "n_readings": F.sum("n"),
        "n_days": count_distinct("day"),
        "avg_temp": F.sum("total") / F.sum("n"),
        "min_temp": F.min("low"),
        "max_temp": F.max("high"),
    }
    rollup = zone_days.rollup("zone", "year", "month").agg(
        level.alias("level"), *[expr.alias(name) for name, expr in metrics.items()]
    )
    return rollup.select(
        "level",
        coalesce("zone", lit("all")).alias(ZONE),
        coalesce("month", "year", lit("all")).alias("period"),
        *metrics,
    )


def record_highs(readings: DataFrame) -> DataFrame:
    """Return the days on which a zone set a record high, along with the previous record."""
    daily_highs = (
        zone_temps(readings)
        .groupBy(ZONE, utc_day("dt").alias("day"))
        .agg(F.max("temp").alias("record_temp"))
    )
    zone_window = Window.partitionBy(ZONE).orderBy("day")
    prior_max = F.max("record_temp").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = col("previous_record")
    return (
        daily_highs.withColumn("previous_record", prior_max)
        .filter(previous_record.isNull() | (col("record_temp") > previous_record))
        .withColumn("previous_day", lag("day").over(zone_window))
    )


def compute_daily_extremes(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's `count` hottest and coldest zones and when each extreme first occurred.

    Zones are ranked by their aggregated max and min, which avoids sorting the readings.
    Timestamps are then looked up for the top-ranked zones only.
    """

    def build_extreme(side: str, temp: Column, score: Column) -> Column:
        return struct(lit(side).alias("side"), temp.alias("temp"), score.alias("score"))

    high, low = F.max("temp"), F.min("temp")
    sides = array(build_extreme("hot", high, -high), build_extreme("cold", low, low))
    temps = zone_temps(readings).withColumn("day", utc_day("dt"))
    per_zone = temps.groupBy("day", ZONE)
    extremes = per_zone.agg(sides.alias("sides")).select("day", ZONE, inline("sides"))
    rank = row_number().over(Window.partitionBy("day", "side").orderBy("score", ZONE))
    ranked = extremes.select("day", "side", rank.alias("rank"), ZONE, "temp")
    top_zones = materialize(ranked.filter(col("rank") <= count), "extremes")
    join_conditions = [
        temps[name].eqNullSafe(top_zones[name]) for name in ("day", ZONE, "temp")
    ]
    extreme_times = temps.join(top_zones, join_conditions).select(top_zones["*"], "dt")
    return extreme_times.groupBy(*top_zones.columns).agg(F.min("dt").alias("dt"))
