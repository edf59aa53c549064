"""Plans for fetching hourly history and running end-to-end ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from hourvane.jobs import build_replay_arguments, run_job
from hourvane.operators import catalogs, runs
from hourvane.plans.outputs import JOB_ID, open_warehouse, seeded_landing
from hourvane.schemas import ZONE
from hourvane.session import run_concurrently
from hourvane.settings import load_settings
from hourvane.sources.datasets import publish
from hourvane.sources.tables import read_table
from hourvane.sources.transport import request_outcome


def read_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse location names and coordinates from the catalogs, quarantining invalid catalogs."""
    documents = read_table(spark, data_dir, "location_catalogs")
    quarantine_path = open_warehouse(spark, out_dir).quarantine("catalogs", JOB_ID)
    publish(catalogs.find_invalid_catalogs(documents), quarantine_path)
    return catalogs.extract_locations(documents)


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's API requests, one per location and lookback day, with timestamp and URL."""
    return catalogs.build_request_grid(
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "location_catalogs"),
        load_settings().endpoint,
    )


def fetch_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch and store the raw response to each planned request, and return the outcomes."""
    warehouse = open_warehouse(spark, out_dir)
    responses = run_job(
        spark,
        "fetch",
        warehouse,
        job_id=JOB_ID,
        **build_replay_arguments(spark, data_dir),
    )
    return responses.select(
        "run_id",
        *[col(f"req_{name}").alias(name) for name in ("lat", "lon", "dt")],
        "http_status",
        sha2("body", 256).alias("body_sha256"),
        request_outcome().alias("outcome"),
    )


def ingest_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch, flatten and load recent days, then publish monthly peaks and daily statistics.

    Returns the union of both published reports, labelled by the `report` column.
    """
    warehouse = open_warehouse(spark, out_dir)
    responses, _ = run_concurrently(
        spark,
        lambda: run_job(
            spark,
            "fetch",
            warehouse,
            job_id=JOB_ID,
            **build_replay_arguments(spark, data_dir),
        ),
        lambda: seeded_landing(spark, data_dir, warehouse),
    )
    reports = run_job(spark, "ingest", warehouse, job_id=JOB_ID, answers=responses)
    peaks, stats = (
        reports[name].select(lit(name).alias("report"), "*")
        for name in ("monthly_peaks", "daily_stats")
    )
    return peaks.withColumnsRenamed(
        {"date": "period", ZONE: "max_location"}
    ).unionByName(stats.withColumnRenamed("day", "period"), allowMissingColumns=True)


def ingest_and_report_as_written(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all responses as one run, then export both as-written reports for that run's rows.

    Returns the union of both exported reports, labelled by the `report` column.
    """
    warehouse = open_warehouse(spark, out_dir)
    seeded_landing(spark, data_dir, warehouse)
    responses = read_table(spark, data_dir, "api_responses")
    reports = run_job(
        spark, "ingest-as-written", warehouse, job_id=JOB_ID, answers=responses
    )
    peaks = reports["monthly_peaks_as_written"].select(
        lit("peaks").alias("report"),
        col("date").alias("locationtime"),
        ZONE,
        "max_temperature",
    )
    stats = reports["daily_stats_as_written"].withColumnRenamed("min_loc", ZONE)
    return peaks.unionByName(
        stats.select(
            lit("stats").alias("report"), "locationtime", ZONE, "avg", "min_tmp"
        ),
        allowMissingColumns=True,
    )


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's calls, failures and latency, and whether it reuses a job id."""
    return runs.audit_runs(
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "api_responses"),
    )


def plan_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's incomplete days that can still be refetched."""
    return runs.find_incomplete_days(read_table(spark, data_dir, "api_responses"))
