"""Temperature reports by location over the full history of readings."""

from pyspark.sql import DataFrame, SparkSession

from hourvane.functions.clock import utc_day, year_month
from hourvane.jobs import run_job
from hourvane.operators import landing, quality, reports, sketches
from hourvane.operators.readings import deduplicate_observations
from hourvane.plans.outputs import JOB_ID, open_warehouse, seeded_landing
from hourvane.schemas import LANDING_ROW
from hourvane.settings import load_settings
from hourvane.sources.datasets import is_committed, publish
from hourvane.sources.monthly import publish_by_month, republish_months
from hourvane.sources.tables import read_readings, read_table


def publish_monthly_peaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the time and value of each location's highest temperature per month."""
    peaks = reports.monthly_peaks(read_readings(spark, data_dir))
    return publish_by_month(
        peaks, open_warehouse(spark, out_dir).report("monthly_peaks"), "date"
    )


def publish_daily_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each day's mean and minimum temperature, and its hottest and coldest location."""
    observations = deduplicate_observations(read_readings(spark, data_dir))
    stats = reports.daily_stats(observations, utc_day("dt")).drop("n_readings")
    return publish_by_month(
        stats, open_warehouse(spark, out_dir).report("daily_stats"), "day"
    )


def screened_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly peaks, excluding out-of-range temperatures, spikes and stuck values."""
    return reports.monthly_peaks(
        quality.filter_valid_temps(read_readings(spark, data_dir))
    )


def refresh_touched_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest API responses and refresh the peak report only for months with new rows.

    If the report does not exist yet, it is first published in full. Affected months are republished
    before the new rows are appended: if the job fails in between, a rerun detects the same rows as
    new, so no month is left stale.
    """
    warehouse = open_warehouse(spark, out_dir)
    table = seeded_landing(spark, data_dir, warehouse)
    path = warehouse.report("monthly_peaks")
    if not is_committed(spark, path):
        publish_by_month(reports.landed_monthly_peaks(table.read()), path, "date")

    responses = read_table(spark, data_dir, "api_responses")
    inserts = landing.prepare_inserts(
        responses, table, warehouse.quarantine("rows", JOB_ID)
    )
    months = [
        row[0]
        for row in inserts.select(year_month("locationtime")).distinct().collect()
    ]
    affected_df = table.read_months(months).unionByName(inserts.select(*table.columns))
    published_df = republish_months(
        reports.landed_monthly_peaks(affected_df), path, "date"
    )
    table.append(inserts)
    return published_df.withColumn("rewritten", year_month("date").isin(months))


def monthly_peaks_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the as-written peak report, which merges years and matches maxima across months."""
    candidates = reports.find_month_name_peak_candidates(read_readings(spark, data_dir))
    sql_file = load_settings().reports["monthly_peaks_as_written"].file
    return reports.run_sql_report(deduplicate_observations(candidates), sql_file)


def daily_stats_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the as-written stats report: each observation with its zone's hourly aggregates."""
    observations = deduplicate_observations(read_readings(spark, data_dir))
    return reports.run_sql_report(
        observations, load_settings().reports["daily_stats_as_written"].file
    )


def deduplicate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated observations with their time labels, the input to SQL reports."""
    return deduplicate_observations(
        read_readings(spark, data_dir), by_site=True
    ).select(*LANDING_ROW)


def zone_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature range per location and hour, the grain of the landing table."""
    return deduplicate_observations(
        read_readings(spark, data_dir), then=reports.zone_hour_stats
    )


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "conditions_by_month",
) -> DataFrame:
    """Run a SQL file named in the settings against the observations, and export its result."""
    observations = deduplicate_observations(
        read_readings(spark, data_dir), by_site=True
    )
    warehouse = open_warehouse(spark, out_dir)
    return run_job(spark, "report", warehouse, name=name, observations=observations)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly temperatures with the previous month's."""
    return reports.compute_month_over_month(read_readings(spark, data_dir))


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperatures by location and month, location and year, location, and overall."""
    return reports.compute_temperature_rollup(read_readings(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a location broke its own temperature record."""
    return reports.record_highs(read_readings(spark, data_dir))


def daily_extreme_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest and ten coldest locations."""
    return reports.compute_daily_extremes(read_readings(spark, data_dir))


def approx_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's monthly temperature percentiles, which are robust to spikes."""
    return sketches.estimate_temp_percentiles(read_readings(spark, data_dir))


def approx_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and estimate distinct zone, site and hour counts from them."""
    daily_sketches = sketches.build_daily_coverage_sketches(
        read_readings(spark, data_dir)
    )
    published_df = publish(
        daily_sketches, f"{open_warehouse(spark, out_dir).root}/coverage_sketches"
    )
    return sketches.estimate_coverage_from_sketches(published_df)
