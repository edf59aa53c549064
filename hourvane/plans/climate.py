"""Climate statistics and weather events per site."""

from pyspark.sql import DataFrame, SparkSession

from hourvane.operators import climate
from hourvane.operators.normalize import TIME_AND_TEMP, unpack_responses
from hourvane.plans.outputs import open_warehouse
from hourvane.sources.monthly import publish_by_month
from hourvane.sources.tables import read_readings, read_table


def site_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the archive to one row per site and day, and publish the result."""
    summary = climate.site_daily_summary(read_readings(spark, data_dir))
    return publish_by_month(
        summary, open_warehouse(spark, out_dir).report("site_days"), "day"
    )


def local_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature statistics by each location's local date instead of UTC."""
    responses = read_table(spark, data_dir, "api_responses")
    return climate.local_day_stats(
        unpack_responses(responses, ["timezone_offset"], TIME_AND_TEMP)
    )


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour site statistics and the 24-hour lag for each reading."""
    return climate.rolling_day_stats(read_readings(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site year over year, using matching hours to avoid coverage bias."""
    return climate.year_over_year(read_readings(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily deviation from its climate normal for that calendar month."""
    return climate.daily_anomalies(read_readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the heating and cooling degree days per site and month, for energy planning."""
    return climate.degree_days(read_readings(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days on which a site reached 30 degrees Celsius."""
    return climate.heat_waves(read_readings(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's rainy hours into events with their duration, total and peak rainfall."""
    return climate.rain_events(read_readings(spark, data_dir))


def wind_roses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by direction for each site."""
    return climate.compute_wind_roses(read_readings(spark, data_dir))


def clipped_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust monthly normals per site by removing outliers until none remain."""
    return climate.compute_clipped_monthly_normals(read_readings(spark, data_dir))
