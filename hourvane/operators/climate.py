"""Climate statistics and weather events per site."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    dayofmonth,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    mode,
    month,
    pmod,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from hourvane.functions.clock import (
    DAY,
    HOUR,
    utc_day,
    utc_month,
    format_utc_timestamp,
    year_month,
)
from hourvane.functions.numbers import floor_div, is_finite
from hourvane.operators.normalize import ARRIVAL_ORDER
from hourvane.operators.ordering import first_per_key
from hourvane.operators.readings import (
    label_months,
    nullify_non_finite,
    get_first_site_readings,
    get_first_site_temps,
)
from hourvane.operators.series import to_spans, merge_spans
from hourvane.schemas import DOUBLE, INT, LONG, SITE_KEY, struct_of

FULL_DAY_READINGS = 20
HOT_DAY_KELVIN = 303.15
DEGREE_DAY_BASE_KELVIN = 291.15
CALM_SPEED = 0.5
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

_CLIPPED_STATS_SCHEMA = struct_of(
    {
        "n_kept": LONG,
        "n_rounds": INT,
        "mean_temp": DOUBLE,
        "min_temp": DOUBLE,
        "max_temp": DOUBLE,
    }
)


def _temp_aggregates() -> list[Column]:
    return [
        count("*").alias("n_readings"),
        avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    ]


def _aggregate_full_days(readings: DataFrame) -> DataFrame:
    daily_stats = (
        get_first_site_temps(readings)
        .groupBy(*SITE_KEY, utc_day("dt").alias("day"))
        .agg(*_temp_aggregates())
    )
    return daily_stats.filter(col("n_readings") >= FULL_DAY_READINGS)


def site_daily_summary(readings: DataFrame) -> DataFrame:
    """Summarize temperature, humidity, wind, rain and modal condition per site and UTC day."""
    measures = ["temp", "humidity", "wind_speed", "rain1h", "weather_main"]
    rows = get_first_site_readings(readings, measures).transform(nullify_non_finite)
    return rows.groupBy(*SITE_KEY, utc_day("dt").alias("day")).agg(
        *_temp_aggregates(),
        avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind"),
        coalesce(F.sum("rain1h"), lit(0.0)).alias("rain_mm"),
        mode("weather_main", deterministic=True).alias("main_condition"),
    )


def local_day_stats(elements: DataFrame) -> DataFrame:
    """Aggregate temperatures per site and local day from hourly rows with `timezone_offset`."""
    required_columns = [*SITE_KEY, "dt", "temp", "timezone_offset"]
    complete_rows = elements.select(*ARRIVAL_ORDER, *required_columns).dropna(
        subset=required_columns
    )
    local_time = col("dt") + col("timezone_offset")
    warmest_time = min_by(local_time, struct(-col("temp"), local_time))
    return (
        first_per_key(complete_rows, [*SITE_KEY, "dt"], ARRIVAL_ORDER)
        .groupBy(*SITE_KEY, utc_day(local_time).alias("local_day"))
        .agg(
            *_temp_aggregates(),
            substring(format_utc_timestamp(warmest_time), 12, 5).alias("warmest_at"),
        )
    )


def rolling_day_stats(readings: DataFrame) -> DataFrame:
    """Return each reading's trailing 24-hour site statistics and the temperature a day earlier.

    The window is split into the current day up to the reading's time of day and the remainder of
    the previous day. Both parts are running aggregates, so the work per reading is constant
    regardless of series density, and no window partition holds more than two days of a site.
    """
    rows = get_first_site_temps(readings).select(
        *SITE_KEY,
        "dt",
        "temp",
        pmod("dt", DAY).cast("int").alias("clock"),
        explode(array(lit(True), lit(False))).alias("is_own"),
    )
    is_current_day = col("is_own")
    rows = rows.withColumn(
        "day", floor_div("dt", DAY) + when(is_current_day, 0).otherwise(1)
    ).drop("dt")
    two_day_window = Window.partitionBy(*SITE_KEY, "day")
    desc_window = two_day_window.orderBy(desc("clock"), desc("is_own"))

    def build_running_aggs(
        prefix: str, temp: Column, window: WindowSpec
    ) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        agg_fns = {"n": count, "sum": F.sum, "min": F.min, "max": F.max}
        return {
            f"{prefix}_{name}": fn(temp).over(running_window)
            for name, fn in agg_fns.items()
        }

    is_same_time_of_day = lead("clock").over(desc_window) == col("clock")
    previous_day_stats = build_running_aggs(
        "eve", when(~is_current_day, col("temp")), desc_window
    )
    previous_day_stats["temp_day_before"] = when(
        is_same_time_of_day, lead("temp").over(desc_window)
    )
    n_readings = col("today_n") + col("eve_n")
    return (
        rows.withColumns(previous_day_stats)
        .filter(is_current_day)
        .withColumns(
            build_running_aggs("today", col("temp"), two_day_window.orderBy("clock"))
        )
        .select(
            *SITE_KEY,
            (col("day") * DAY + col("clock")).alias("dt"),
            n_readings.alias("n_readings"),
            ((col("today_sum") + zeroifnull("eve_sum")) / n_readings).alias("avg_temp"),
            least("today_min", "eve_min").alias("min_temp"),
            greatest("today_max", "eve_max").alias("max_temp"),
            "temp_day_before",
        )
    )


def year_over_year(readings: DataFrame) -> DataFrame:
    """Compare readings with those at the same date and time a year earlier, per site and month."""
    day = utc_day("dt")
    time_of_year = (month(day) * 32 + dayofmonth(day)) * DAY + pmod("dt", DAY)
    rows = get_first_site_temps(readings).withColumns(
        {"moment": time_of_year, "month": utc_month("dt")}
    )
    window = Window.partitionBy(*SITE_KEY, "moment").orderBy("month")
    has_previous_year = lag("month").over(window) == add_months("month", -12)
    return (
        rows.withColumn("earlier", when(has_previous_year, lag("temp").over(window)))
        .filter(col("earlier").isNotNull())
        .groupBy(*SITE_KEY, "month")
        .agg(
            count("*").alias("n_pairs"),
            avg("temp").alias("avg_temp"),
            avg("earlier").alias("last_year_avg_temp"),
            count_if(col("temp") > col("earlier")).alias("n_warmer"),
        )
        .transform(label_months)
    )


def daily_anomalies(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Return the deviation of each full day's mean from the site's calendar-month normal."""
    month_window = Window.partitionBy(*SITE_KEY, month("day"))
    daily_stats = _aggregate_full_days(readings).select(
        *SITE_KEY,
        "day",
        col("avg_temp").alias("day_mean"),
        avg("avg_temp").over(month_window).alias("normal"),
        count("*").over(month_window).alias("n_days"),
    )
    anomaly = F.round(col("day_mean") - col("normal"), 9)
    return daily_stats.filter(col("n_days") >= min_days).withColumn("anomaly", anomaly)


def degree_days(readings: DataFrame, base: float = DEGREE_DAY_BASE_KELVIN) -> DataFrame:
    """Sum heating and cooling degree days per site and month from full-day min/max midpoints."""
    deviation = (col("max_temp") + col("min_temp")) / 2 - base
    return (
        _aggregate_full_days(readings)
        .groupBy(*SITE_KEY, year_month("day").alias("year_month"))
        .agg(
            count("*").alias("n_days"),
            F.round(F.sum(greatest(-deviation, lit(0.0))), 3).alias(
                "heating_degree_days"
            ),
            F.round(F.sum(greatest(deviation, lit(0.0))), 3).alias(
                "cooling_degree_days"
            ),
        )
    )


def heat_waves(
    readings: DataFrame, threshold: float = HOT_DAY_KELVIN, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive UTC days on which a site reached `threshold`."""
    hot_days = (
        get_first_site_temps(readings)
        .filter(col("temp") >= threshold)
        .groupBy(*SITE_KEY, utc_day("dt").alias("day"))
        .agg(F.max(struct("temp", (-col("dt")).alias("earliness"))).alias("peak"))
    )
    # Gaps and islands: day minus rank is constant across a site's consecutive hot days.
    rank = row_number().over(Window.partitionBy(*SITE_KEY).orderBy("day"))
    return (
        hot_days.withColumn("wave", date_sub("day", rank))
        .groupBy(*SITE_KEY, "wave")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.max("peak")["temp"].alias("peak_temp"),
            (-F.max("peak")["earliness"]).alias("peak_dt"),
        )
        .filter(col("n_days") >= min_days)
        .drop("wave")
    )


def rain_events(readings: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Sessionize each site's rainy readings into events, allowing gaps up to `max_gap` seconds."""
    rain = col("rain1h")
    rainy_readings = get_first_site_readings(readings, ["rain1h"]).filter(
        is_finite(rain) & (rain > 0)
    )
    spans = to_spans(rainy_readings, n_wet=lit(1), total_mm=rain, peak_mm=rain)
    return merge_spans(
        spans, max_gap, {"n_wet": F.sum, "total_mm": F.sum, "peak_mm": F.max}
    )


def compute_wind_roses(readings: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per site and `sector` (a compass point or 'calm')."""
    speed = col("wind_speed")
    width = 360 / len(COMPASS_POINTS)
    index = floor_div(pmod("wind_deg", 360) + width / 2, width) % len(COMPASS_POINTS)
    sector = when(speed < CALM_SPEED, "calm").otherwise(
        get(lit(COMPASS_POINTS), index.cast("int"))
    )
    total = F.sum("n_readings").over(Window.partitionBy(*SITE_KEY))
    return (
        get_first_site_readings(readings, ["wind_speed", "wind_deg"])
        .withColumn("sector", sector)
        .filter(is_finite(speed) & (speed >= 0) & col("sector").isNotNull())
        .groupBy(*SITE_KEY, "sector")
        .agg(
            count("*").alias("n_readings"),
            avg(speed).alias("avg_speed"),
            F.max(speed).alias("max_speed"),
        )
        .withColumn("share", col("n_readings") / total)
    )


def compute_clipped_monthly_normals(
    readings: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute temperature statistics per site and month after sigma clipping to convergence.

    A group holds at most one value per second of its month, so it fits in an array. Clipping the
    arrays within each task takes one shuffle, regardless of how many iterations a group needs.
    """

    @arrow_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip(groups: pa.Array) -> pa.Array:
        return _sigma_clip_groups(groups, n_sigma)

    by_month = get_first_site_temps(readings).groupBy(
        *SITE_KEY, utc_month("dt").alias("month")
    )
    return (
        by_month.agg(
            count("*").alias("n_readings"), collect_list("temp").alias("temps")
        )
        .withColumn("clipped", sigma_clip("temps"))
        .select(*SITE_KEY, "month", "n_readings", "clipped.*")
        .transform(label_months)
    )


def _sigma_clip_groups(groups: pa.ListArray, n_sigma: float) -> pa.StructArray:
    """Sigma-clip all groups in an Arrow batch at once. Groups must be non-empty."""
    temps = groups.flatten().to_numpy()
    sizes = groups.value_lengths().to_numpy().astype(np.int64)
    n_rounds = np.zeros(len(groups), np.int32)
    while True:
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(temps, starts) / sizes
        deviations = np.abs(temps - np.repeat(means, sizes))
        stddevs = np.sqrt(np.add.reduceat(deviations**2, starts) / sizes)
        is_outlier = deviations > np.repeat(n_sigma * stddevs + 1e-6, sizes)
        if not is_outlier.any():
            break
        n_removed = np.add.reduceat(is_outlier, starts, dtype=np.int64)
        n_rounds += n_removed > 0
        temps = temps[~is_outlier]
        sizes = sizes - n_removed
    extremes = [np.minimum.reduceat(temps, starts), np.maximum.reduceat(temps, starts)]
    return pa.StructArray.from_arrays(
        [sizes, n_rounds, means, *extremes], _CLIPPED_STATS_SCHEMA.names
    )
