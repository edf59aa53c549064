"""Creation, idempotent loading and reconciliation of the keyed landing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hourvane.jobs import run_job
from hourvane.operators import batches, landing, reconciliation
from hourvane.operators.increments import INCREMENT_COLUMN, IncrementalLoad
from hourvane.operators.ordering import deduplicate_wide_rows
from hourvane.operators.readings import encode_decimals, preview_loads
from hourvane.plans.outputs import JOB_ID, open_warehouse, seeded_landing
from hourvane.schemas import (
    LANDING_KEY,
    LANDING_ROW,
    LONG,
    SITE_KEY,
    TABLE_SCHEMAS,
    TEXT,
    ZONE,
)
from hourvane.sources.datasets import publish, publish_json
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_readings, read_table


def create_landing_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the landing table, seed it with the existing rows, and summarize it per zone.

    The summary is based on a second run of the create job, which returns the existing table.
    """
    warehouse = open_warehouse(spark, out_dir)
    seeded_landing(spark, data_dir, warehouse)
    table = run_job(spark, "create", warehouse)
    hash_key, range_key = table.key
    return (
        table.read()
        .groupBy(ZONE)
        .agg(
            count("*").alias("n_rows"),
            F.min("locationtime").alias("first_time"),
            F.max("locationtime").alias("last_time"),
            lit(hash_key).alias("hash_key"),
            lit(range_key).alias("range_key"),
        )
    )


def land_new_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the fetched hourly rows that have new keys, and return the updated table.

    The same rows are then replayed to simulate an overlapping run, which inserts nothing.
    """
    warehouse = open_warehouse(spark, out_dir)
    table = seeded_landing(spark, data_dir, warehouse).add_columns(
        {"response_id": LONG}
    )
    responses = read_table(spark, data_dir, "api_responses")
    staged = landing.land_responses(
        responses, table, warehouse.quarantine("rows", JOB_ID)
    )
    table.append(landing.select_new_rows(staged, table))
    return table.read().select(*LANDING_KEY, *SITE_KEY, "temp", "response_id")


def resume_ingestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart of the daily load and report the rows inserted per day and zone.

    The load is interrupted at the worst point: after a day is written but before it is recorded
    in the ledger. A new load then resumes using only the persisted state.
    """
    warehouse = open_warehouse(spark, out_dir)
    responses = read_table(spark, data_dir, "api_responses")
    state_path = f"{warehouse.root}/increments"

    interrupted_load = IncrementalLoad.open(
        seeded_landing(spark, data_dir, warehouse), state_path
    )
    if days := interrupted_load.pending_days(responses):
        interrupted_load.store(interrupted_load.stage(responses, days[:1]), days[0])

    resumed_load = IncrementalLoad.open(
        KeyedTable.open(spark, warehouse.landing), state_path
    )
    resumed_load.run(responses)
    inserted_rows = resumed_load.table.read().filter(col(INCREMENT_COLUMN).isNotNull())
    return inserted_rows.groupBy(INCREMENT_COLUMN, ZONE).agg(
        count("*").alias("n_added"), F.max("temp").alias("max_temp")
    )


def land_in_atomic_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each run in atomic batches of 25 and report which batches abort on a conflict."""
    warehouse = open_warehouse(spark, out_dir)
    return batches.land_atomically(
        read_table(spark, data_dir, "api_responses"),
        seeded_landing(spark, data_dir, warehouse),
        warehouse.quarantine("batches", JOB_ID),
    )


def land_new_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load responses, evolving the schema for new numeric fields, and report their completeness."""
    warehouse = open_warehouse(spark, out_dir)
    table = landing.land_with_new_fields(
        read_table(spark, data_dir, "api_responses"),
        seeded_landing(spark, data_dir, warehouse),
        warehouse.quarantine("rows", JOB_ID),
    )
    new_columns = [name for name in table.columns if name not in LANDING_ROW]
    return reconciliation.profile_column_usage(table.read(), new_columns)


def replay_write_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the readings in batches with idempotency tokens, revealing reused job ids."""
    root = open_warehouse(spark, out_dir).root
    schema = TABLE_SCHEMAS["hourly_readings"] | {"token": TEXT}
    return batches.load_with_tokens(
        read_readings(spark, data_dir),
        KeyedTable.create(spark, f"{root}/applied_readings", schema, ["reading_id"]),
        KeyedTable.create(
            spark, f"{root}/token_ledger", batches.TOKEN_LEDGER_SCHEMA, ["token"]
        ),
    )


def backfill_by_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: Sequence[str] = (*LANDING_KEY, *SITE_KEY),
) -> DataFrame:
    """Backfill from the archive with the site in the key, so sites in a zone do not collide."""
    warehouse = open_warehouse(spark, out_dir)
    table = KeyedTable.create(
        spark,
        f"{warehouse.root}/landing_by_site",
        LANDING_ROW | {"reading_id": LONG, "n_offers": LONG},
        key,
        "locationtime",
        warehouse.settings.landing_grain,
    )
    readings = read_readings(spark, data_dir)
    landing.backfill(readings, table, warehouse.quarantine("readings", JOB_ID))
    return table.read().select(*table.key, "reading_id", "temp", "n_offers")


def reconcile_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the keys where the archive and landing table differ, and count them per zone."""
    readings = read_readings(spark, data_dir)
    landed = read_table(spark, data_dir, "landed_hours")
    path = f"{open_warehouse(spark, out_dir).root}/to_repair"
    unreconciled_keys = publish(
        reconciliation.find_unreconciled_keys(readings, landed), path
    )
    return reconciliation.count_problems(unreconciled_keys, landed)


def zone_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings lost to collisions because the landing key uses zone instead of site."""
    return reconciliation.count_key_collisions(read_readings(spark, data_dir))


def encode_decimal_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export readings as JSON items with floats encoded as decimals, and return those values."""
    readings = read_readings(spark, data_dir)
    items = encode_decimals(deduplicate_wide_rows(readings, "reading_id"))
    publish_json(items.drop("n_nulled"), f"{open_warehouse(spark, out_dir).root}/items")
    return items.select(
        "reading_id", *SITE_KEY, "temp", "wind_speed", "rain1h", "n_nulled"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings of each load."""
    return preview_loads(read_readings(spark, data_dir))
