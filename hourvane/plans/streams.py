"""Replay the stored tables through the streaming jobs to rebuild their outputs.

Each table is fed in batches. The job stops after each batch and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourvane.functions.clock import epoch_seconds
from hourvane.plans.outputs import JOB_ID, open_warehouse, seeded_landing
from hourvane.schemas import LANDING_KEY, SITE_KEY
from hourvane.session import run_concurrently
from hourvane.sources.datasets import read_dataset
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_readings, read_table
from hourvane.streaming import dedup, landing, reports
from hourvane.streaming.dedup import READING_COLUMNS
from hourvane.streaming.files import Feed, replay, open_stateful_streams
from hourvane.streaming.runs import match_responses, compute_run_progress


def _folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return f"{open_warehouse(spark, out_dir).root}/{job}"


def _build_readings_feed(
    spark: SparkSession, data_dir: str, folder: str, *also: str
) -> Feed:
    readings = read_readings(spark, data_dir).select(
        "arrived_at", *READING_COLUMNS, *also
    )
    return Feed.of(readings, epoch_seconds("arrived_at"), f"{folder}/readings")


def stream_land_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream responses into the landing table, one row per key, and return the inserted rows."""
    warehouse = open_warehouse(spark, out_dir)
    folder = f"{warehouse.root}/land_responses"
    responses = read_table(spark, data_dir, "api_responses")
    feed, table = run_concurrently(
        spark,
        lambda: Feed.of(responses, col("response_id"), f"{folder}/responses"),
        lambda: seeded_landing(spark, data_dir, warehouse),
    )
    quarantine_path = warehouse.quarantine("streamed_rows", JOB_ID)
    job = landing.land_response_stream(feed.stream(), table, quarantine_path)
    replay(job, [feed], f"{folder}/checkpoint")
    inserted_df = (
        KeyedTable.open(spark, table.path).read().filter(col("response_id").isNotNull())
    )
    return inserted_df.select(*LANDING_KEY, "response_id", *SITE_KEY, "temp")


def stream_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert out-of-order puts into the landing table; stale puts never overwrite newer rows."""
    warehouse = open_warehouse(spark, out_dir)
    folder = f"{warehouse.root}/upserts"
    puts = read_table(spark, data_dir, "item_puts")
    feed, table = run_concurrently(
        spark,
        lambda: Feed.of(puts, col("put_id"), f"{folder}/puts"),
        lambda: seeded_landing(spark, data_dir, warehouse),
    )
    quarantine_path = warehouse.quarantine("streamed_puts", JOB_ID)
    job = landing.upsert_put_stream(feed.stream(), table, quarantine_path)
    replay(job, [feed], f"{folder}/checkpoint")
    landing_df = KeyedTable.open(spark, table.path).read()
    return landing_df.select(
        *LANDING_KEY, "temp", "clouds", "weather_description", "put_id"
    )


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed readings from overlapping lookbacks; route late rows to a side table."""
    folder = _folder(spark, out_dir, "distinct_readings")
    feed = _build_readings_feed(spark, data_dir, folder)
    table = dedup.open_readings_table(spark, f"{folder}/distinct")
    job = dedup.write_distinct_readings(feed.stream(), table, f"{folder}/late")
    replay(job, [feed], f"{folder}/checkpoint")
    return table.read().select(*READING_COLUMNS)


def stream_run_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the run and response streams to report each run's progress within its first hour."""
    warehouse = open_warehouse(spark, out_dir)
    folder = f"{warehouse.root}/run_progress"
    runs = read_table(spark, data_dir, "ingest_runs")
    responses = read_table(spark, data_dir, "api_responses").drop("body")
    feeds = [
        Feed.of(runs, epoch_seconds("started_at"), f"{folder}/runs"),
        Feed.of(responses, epoch_seconds("received_at"), f"{folder}/responses"),
    ]
    matches = match_responses(
        *open_stateful_streams(feeds, warehouse.settings.state_partitions)
    )
    job = matches.writeStream.format("parquet").option("path", f"{folder}/matches")
    replay(job, feeds, f"{folder}/checkpoint")
    return compute_run_progress(
        read_dataset(spark, f"{folder}/matches", matches.schema)
    )


def stream_daily_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily statistics as readings arrive, including late readings."""
    folder = _folder(spark, out_dir, "daily_stats")
    feed = _build_readings_feed(spark, data_dir, folder)
    job = reports.maintain_daily_stats(
        feed.stream(), f"{folder}/report", f"{folder}/state"
    )
    replay(job, [feed], f"{folder}/checkpoint")
    return KeyedTable.open(spark, f"{folder}/report").read()


def stream_monthly_peaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each location's monthly peak temperature as readings arrive."""
    folder = _folder(spark, out_dir, "monthly_peaks")
    feed = _build_readings_feed(spark, data_dir, folder)
    job = reports.maintain_monthly_peaks(
        feed.stream(), f"{folder}/report", f"{folder}/state"
    )
    replay(job, [feed], f"{folder}/checkpoint")
    return KeyedTable.open(spark, f"{folder}/report").read()


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each site's latest conditions; late or refetched readings cannot roll them back."""
    folder = _folder(spark, out_dir, "latest_conditions")
    feed = _build_readings_feed(
        spark, data_dir, folder, "reading_id", "humidity", "weather_main"
    )
    job = reports.maintain_latest_conditions(feed.stream(), f"{folder}/report")
    replay(job, [feed], f"{folder}/checkpoint")
    return KeyedTable.open(spark, f"{folder}/report").read()


def stream_frost_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each site's frost spells from out-of-order hourly readings."""
    folder = _folder(spark, out_dir, "frost_spells")
    feed = _build_readings_feed(spark, data_dir, folder)
    job = reports.maintain_frost_spells(
        feed.stream(), f"{folder}/report", f"{folder}/state"
    )
    replay(job, [feed], f"{folder}/checkpoint")
    return (
        KeyedTable.open(spark, f"{folder}/report").read().drop("start_day", "batch_id")
    )
