"""Key-based lookups, upserts and updates on the landing table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from hourvane.operators import edits, lookups
from hourvane.operators.edits import EDITABLE_FIELDS
from hourvane.plans.outputs import JOB_ID, open_warehouse, seeded_landing
from hourvane.schemas import LANDING_KEY, LANDING_ROW, SITE_KEY
from hourvane.session import run_concurrently
from hourvane.settings import Warehouse
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_table


def _load_puts(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    puts = read_table(spark, data_dir, "item_puts")
    return edits.validate_puts(puts, LANDING_KEY, warehouse.quarantine("puts", JOB_ID))


def _load_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    updates = read_table(spark, data_dir, "field_updates")
    quarantine_path = warehouse.quarantine("updates", JOB_ID)
    return edits.validate_updates(
        updates, LANDING_KEY, EDITABLE_FIELDS, quarantine_path
    )


def _load_table_and_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None, *inputs: Callable
) -> list:
    """Return the seeded landing table, followed by the valid rows from each loader in `inputs`."""
    warehouse = open_warehouse(spark, out_dir)
    loaders = [
        partial(loader, spark, data_dir, warehouse)
        for loader in (seeded_landing, *inputs)
    ]
    return run_concurrently(spark, *loaders)


def upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert whole rows by key and return the table with each row's `outcome`."""
    table, puts = _load_table_and_edits(spark, data_dir, out_dir, _load_puts)
    changed_keys = edits.apply_puts(puts, table)
    existed = col("existed")
    outcome = when(existed, "replaced").when(~existed, "inserted").otherwise("kept")
    rows = table.read().join(changed_keys, table.key, "left")
    return rows.select(*LANDING_ROW, outcome.alias("outcome"))


def update_field_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update individual fields by key, adding rows for new keys and columns for new fields."""
    table, updates = _load_table_and_edits(spark, data_dir, out_dir, _load_updates)
    changed_keys = edits.apply_updates(updates, table, EDITABLE_FIELDS)
    rows = (
        KeyedTable.open(spark, table.path).read().join(changed_keys, table.key, "left")
    )
    return rows.select(
        *table.key,
        *SITE_KEY,
        *EDITABLE_FIELDS,
        coalesce("n_fields_set", lit(0)).alias("n_fields_set"),
        col("existed").eqNullSafe(False).alias("created"),
    )


def apply_edit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply interleaved puts and updates to the table in the order they were issued."""
    table, puts, updates = _load_table_and_edits(
        spark, data_dir, out_dir, _load_puts, _load_updates
    )
    edits.apply_edits(puts, updates, table, EDITABLE_FIELDS)
    edit_counts = edits.count_edits(puts, updates, table.key)
    rows = (
        KeyedTable.open(spark, table.path).read().join(edit_counts, table.key, "left")
    )
    return rows.select(*table.key, *EDITABLE_FIELDS, "weather_main", "n_edits").fillna(
        {"n_edits": 0}
    )


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of exact key lookups, keeping unmatched lookups in the result."""
    results = lookups.lookup_exact(
        read_table(spark, data_dir, "key_lookups"),
        read_table(spark, data_dir, "landed_hours"),
        LANDING_KEY,
    )
    return results.select(
        "lookup_id", "found", *SITE_KEY, "temp", "humidity", "weather_main"
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone's latest temperature at or before each lookup's requested time."""
    return lookups.as_of_lookups(
        read_table(spark, data_dir, "key_lookups"),
        read_table(spark, data_dir, "landed_hours"),
    )
