"""Scheduled jobs for landing table creation, ingestion, lookups, corrections and reporting.

All jobs are safe to rerun and raise on failure.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hourvane.functions.columns import named
from hourvane.operators import edits, reports
from hourvane.operators.catalogs import (
    MAX_LOOKBACK_DAYS,
    build_request_grid,
    find_invalid_catalogs,
)
from hourvane.operators.landing import (
    land_responses,
    land_with_all_fields,
    land_with_new_fields,
)
from hourvane.operators.listing import committed_datasets
from hourvane.operators.lookups import lookup_exact
from hourvane.operators.normalize import normalize_observations
from hourvane.schemas import DOUBLE, LANDING_ROW
from hourvane.session import run_concurrently, apply_session_defaults
from hourvane.settings import Warehouse
from hourvane.sources.datasets import rebalance, is_committed, publish
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.monthly import keep_current
from hourvane.sources.object_store import list_objects
from hourvane.sources.scratch import materialize
from hourvane.sources.specs import read_key
from hourvane.sources.tables import read_table
from hourvane.sources.transport import (
    HttpTransport,
    ReplayTransport,
    Transport,
    retry_failed_requests,
    fetch_once,
    request_outcome,
)

logger = logging.getLogger(__name__)

AS_WRITTEN_REPORTS = ("monthly_peaks_as_written", "daily_stats_as_written")

# Reports refreshed on ingestion: name -> (compute function, column that determines a row's month).
_MATERIALIZED_REPORTS = {
    "monthly_peaks": (reports.landed_monthly_peaks, "date"),
    "daily_stats": (reports.landed_daily_stats, "day"),
}


def create(spark: SparkSession, warehouse: Warehouse) -> KeyedTable:
    """Create the empty landing table from its specs. An existing table is left untouched."""
    settings = warehouse.settings
    key_columns = read_key(settings.attributes_file, settings.key_file, LANDING_ROW)
    time_column = "locationtime" if "locationtime" in key_columns else None
    return KeyedTable.create(
        spark,
        warehouse.landing,
        LANDING_ROW,
        key_columns,
        time_column,
        settings.landing_grain,
    )


def fetch(
    spark: SparkSession,
    warehouse: Warehouse,
    job_id: str,
    catalogs: DataFrame,
    days: int = MAX_LOOKBACK_DAYS,
    runs: DataFrame | None = None,
    transport: Transport | None = None,
    max_failed_share: float | None = None,
) -> DataFrame:
    """Fetch hourly history for every catalog location and return the stored raw responses.

    By default, each catalog gets one run starting now with a lookback of `days`; pass `runs` to
    set custom start times and lookbacks. The default transport calls the configured service.
    Fetching is idempotent per job ID: reusing an ID returns its stored responses.

    Failed requests are quarantined. A failure rate above `max_failed_share` is treated as an outage
    and raises; rerunning with the same job ID then retries only the failed requests.
    """
    settings = warehouse.settings
    if runs is None:
        runs = _build_current_runs(catalogs, days)
    if transport is None:
        transport = HttpTransport(
            settings.service_key_variable, settings.concurrent_requests
        )
    requests_df = build_request_grid(runs, catalogs, settings.endpoint)
    responses_path = warehouse.answers(job_id)
    is_retry = is_committed(spark, responses_path)
    responses_df, _ = run_concurrently(
        spark,
        lambda: fetch_once(requests_df, transport, responses_path),
        lambda: publish(
            find_invalid_catalogs(catalogs), warehouse.quarantine("catalogs", job_id)
        ),
    )
    if is_retry and _detect_outage(responses_df, max_failed_share):
        responses_df = retry_failed_requests(
            responses_df, settings.endpoint, transport, responses_path
        )
    failed_df = responses_df.filter(request_outcome() != "ok").withColumn(
        "reason", request_outcome()
    )
    publish(failed_df, warehouse.quarantine("requests", job_id))
    if outage_error := _detect_outage(responses_df, max_failed_share):
        raise outage_error
    return responses_df


def ingest(
    spark: SparkSession,
    warehouse: Warehouse,
    job_id: str,
    answers: DataFrame | None = None,
    new_fields: bool = False,
    all_fields: bool = False,
    **fetch_arguments,
) -> dict[str, DataFrame]:
    """Fetch and load new hourly records, then publish monthly peaks and daily statistics.

    Accepts the arguments of `fetch`, or previously fetched responses in `answers`. `new_fields`
    evolves the schema by adding columns for undeclared numeric fields; `all_fields` also adds
    string fields and nested leaves. Both reports cover the entire landing table, but only changed
    months are recomputed. Returns the reports, read back from storage and keyed by name.
    """
    table = KeyedTable.open(spark, warehouse.landing)
    if answers is None:
        answers = fetch(spark, warehouse, job_id, **fetch_arguments)
    if all_fields:
        load_responses = land_with_all_fields
    else:
        load_responses = land_with_new_fields if new_fields else land_responses
    load_responses(answers, table, warehouse.quarantine("rows", job_id))
    return refresh(spark, warehouse)


def refresh(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Incrementally refresh monthly peaks and daily statistics from the landing table."""
    table = KeyedTable.open(spark, warehouse.landing)
    refresh_tasks = [
        partial(keep_current, table, compute, warehouse.report(name), time_column)
        for name, (compute, time_column) in _MATERIALIZED_REPORTS.items()
    ]
    return dict(zip(_MATERIALIZED_REPORTS, run_concurrently(spark, *refresh_tasks)))


def ingest_as_written(
    spark: SparkSession,
    warehouse: Warehouse,
    job_id: str,
    answers: DataFrame | None = None,
    **fetch_arguments,
) -> dict[str, DataFrame]:
    """Like `ingest`, but export the two as-written SQL reports for the current batch only.

    The reports include rows rejected during loading and exclude earlier runs.
    """
    table = KeyedTable.open(spark, warehouse.landing)
    if answers is None:
        answers = fetch(spark, warehouse, job_id, **fetch_arguments)
    staged_df = land_responses(answers, table, warehouse.quarantine("rows", job_id))
    observations_df = materialize(normalize_observations(staged_df), "observations")
    export_tasks = [
        partial(report, spark, warehouse, name, observations_df)
        for name in AS_WRITTEN_REPORTS
    ]
    return dict(zip(AS_WRITTEN_REPORTS, run_concurrently(spark, *export_tasks)))


def report(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Run a configured SQL report, by default on the landing table, and overwrite its output."""
    report_configs = warehouse.settings.reports
    if name not in report_configs:
        raise ValueError(
            f"unknown report {name!r}; the settings have {sorted(report_configs)}"
        )
    if observations is None:
        observations = KeyedTable.open(spark, warehouse.landing).read()
    result_df = reports.run_sql_report(observations, report_configs[name].file)
    partition_by = report_configs[name].partition_by
    rebalanced_df = rebalance(result_df, *map(named, partition_by))
    return publish(rebalanced_df, warehouse.report(name), partition_by)


def compact(spark: SparkSession, warehouse: Warehouse, months: Sequence[str]) -> None:
    """Rewrite the given months of the landing table to compact small files from repeated loads."""
    table = KeyedTable.open(spark, warehouse.landing)
    table.replace_periods(table.read_months(months))


def get(
    spark: SparkSession, warehouse: Warehouse, job_id: str, requests: DataFrame
) -> DataFrame:
    """Look up landing rows by key, reading only the requested partitions, and write the results."""
    table = KeyedTable.open(spark, warehouse.landing)
    result_df = lookup_exact(requests, table.read_periods_of(requests), table.key)
    return publish(result_df, warehouse.lookups(job_id))


def put(
    spark: SparkSession, warehouse: Warehouse, job_id: str, requests: DataFrame
) -> DataFrame:
    """Upsert full rows into the landing table, adding any new columns to its schema."""
    table = KeyedTable.open(spark, warehouse.landing)
    valid_df = edits.validate_puts(
        requests, table.key, warehouse.quarantine("puts", job_id)
    )
    return edits.apply_puts(valid_df, table)


def update(
    spark: SparkSession, warehouse: Warehouse, job_id: str, requests: DataFrame
) -> DataFrame:
    """Update individual numeric fields of landing rows; quarantine requests for other fields."""
    table = KeyedTable.open(spark, warehouse.landing)
    added_fields = [
        name
        for name, data_type in table.columns.items()
        if data_type == DOUBLE and name not in LANDING_ROW
    ]
    editable_fields = list(dict.fromkeys([*edits.EDITABLE_FIELDS, *added_fields]))
    quarantine_path = warehouse.quarantine("updates", job_id)
    valid_df = edits.validate_updates(
        requests, table.key, editable_fields, quarantine_path
    )
    return edits.apply_updates(valid_df, table, editable_fields)


def list_store(
    spark: SparkSession, warehouse: Warehouse, buckets: Mapping[str, str]
) -> DataFrame:
    """Publish listings of the objects and committed datasets in the given buckets."""
    objects_df = publish(
        list_objects(spark, buckets), warehouse.report("store_objects")
    )
    return publish(
        committed_datasets(objects_df), warehouse.report("committed_datasets")
    )


JOBS: dict[str, Callable] = {
    "create": create,
    "fetch": fetch,
    "ingest": ingest,
    "ingest-as-written": ingest_as_written,
    "report": report,
    "refresh": refresh,
    "compact": compact,
    "get": get,
    "put": put,
    "update": update,
    "list-store": list_store,
}


def run_job(spark: SparkSession, job_name: str, warehouse: Warehouse, **job_kwargs):
    """Run the named job and return its result."""
    if job_name not in JOBS:
        raise ValueError(f"unknown job {job_name!r}; choose from {sorted(JOBS)}")
    logger.info("job %s starts in %s", job_name, warehouse.root)
    result = JOBS[job_name](apply_session_defaults(spark), warehouse, **job_kwargs)
    logger.info("job %s finished", job_name)
    return result


def build_replay_arguments(spark: SparkSession, data_dir: str) -> dict:
    """Build `fetch` arguments that replay the recorded runs in `data_dir` offline."""
    return {
        "catalogs": read_table(spark, data_dir, "location_catalogs"),
        "runs": read_table(spark, data_dir, "ingest_runs"),
        "transport": ReplayTransport(read_table(spark, data_dir, "api_responses")),
    }


def _detect_outage(
    answers: DataFrame, max_failed_share: float | None
) -> ConnectionError | None:
    if max_failed_share is None:
        return None
    n_failed, n_requests = answers.agg(
        count_if(request_outcome() != "ok"), count("*")
    ).first()
    message = f"{n_failed} of {n_requests} requests failed"
    logger.info(message)
    return (
        ConnectionError(message) if n_failed > max_failed_share * n_requests else None
    )


def _build_current_runs(catalogs: DataFrame, days: int) -> DataFrame:
    if not 1 <= days <= MAX_LOOKBACK_DAYS:
        raise ValueError(
            f"the service serves 1 to {MAX_LOOKBACK_DAYS} days, not {days}"
        )
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    return catalogs.select(
        col("catalog_id").alias("run_id"),
        "catalog_id",
        lit(days).alias("lookback_days"),
        lit(now).cast("timestamp_ntz").alias("started_at"),
    )
