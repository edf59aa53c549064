"""Corrections to the landing table: full-row upserts (puts) and single-field updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_contains_key,
    map_from_entries,
    size,
    struct,
    when,
)

from hourvane.functions.columns import named
from hourvane.functions.nested import prune_empty
from hourvane.operators.landing import has_valid_key
from hourvane.operators.ordering import last_per_key
from hourvane.schemas import DOUBLE
from hourvane.sources.datasets import publish
from hourvane.sources.keyed_table import KeyedTable, upsert_rows
from hourvane.sources.scratch import materialize

EDITABLE_FIELDS = ("temp", "wind_speed", "rain1h", "snow1h")

PUT_ORDER = ("issued_at", "put_id")
UPDATE_ORDER = ("issued_at", "update_id")


def validate_puts(
    puts: DataFrame, key: Sequence[str], quarantine_path: str
) -> DataFrame:
    """Return puts with a valid key, nulling zeros and empty strings. Quarantine the rest."""
    is_valid_key = has_valid_key(puts, key)
    publish(
        puts.filter(~is_valid_key).withColumn("reason", lit("no_key")), quarantine_path
    )
    value_fields = [
        field for field in puts.schema if field.name not in (*key, *PUT_ORDER)
    ]
    pruned = {
        field.name: prune_empty(named(field.name), field.dataType)
        for field in value_fields
    }
    return puts.filter(is_valid_key).withColumns(pruned)


def validate_updates(
    updates: DataFrame, key: Sequence[str], fields: Sequence[str], quarantine_path: str
) -> DataFrame:
    """Return updates that have a valid key and target one of `fields`. Quarantine the rest."""
    reason = (
        when(~has_valid_key(updates, key), "no_key")
        .when(col("field_name").isin(*fields), None)
        .otherwise("unknown_field")
    )
    publish(
        updates.filter(reason.isNotNull()).withColumn("reason", reason), quarantine_path
    )
    return updates.filter(reason.isNull())


def apply_puts(puts: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert the latest validated put for each key, replacing the entire row.

    New columns in the puts are added to the table's schema, so reopen the table afterwards.
    Returns the upserted keys with an `existed` flag.
    """
    table = _evolve_schema(puts, table)
    latest = last_per_key(puts, table.key, PUT_ORDER)
    existing = table.read_periods_of(puts)
    changes = materialize(_mark_existing(latest, existing, table.key), "puts")
    table.replace_periods(upsert_rows(existing, changes, table.key))
    return changes.select(*table.key, "existed")


def apply_updates(
    updates: DataFrame, table: KeyedTable, fields: Sequence[str]
) -> DataFrame:
    """Apply the latest validated update for each key and field; a null value clears the field.

    New keys are inserted and missing fields are added as columns, so reopen the table afterwards.
    Returns the updated keys with `n_fields_set` and an `existed` flag.
    """
    table = table.add_columns(dict.fromkeys(fields, DOUBLE))
    update_maps = _build_update_maps(_get_latest_updates(updates, table.key), table.key)
    existing = table.read_periods_of(updates)
    changes = materialize(_mark_existing(update_maps, existing, table.key), "updates")
    table.replace_periods(_set_fields(existing, changes, table.key, fields))
    return changes.select(
        *table.key, size("new_values").alias("n_fields_set"), "existed"
    )


def apply_edits(
    puts: DataFrame, updates: DataFrame, table: KeyedTable, fields: Sequence[str]
) -> None:
    """Apply validated puts and updates in the order they were issued, in one rewrite.

    A put supersedes all earlier edits to its key, so the log does not need to be replayed. Each key
    gets its latest put, overlaid with the latest update per field issued at or after that put.
    """
    table = _evolve_schema(puts, table).add_columns(dict.fromkeys(fields, DOUBLE))
    key = table.key
    latest_puts = last_per_key(puts, key, PUT_ORDER)
    put_times = puts.groupBy(*key).agg(F.max("issued_at").alias("put_at"))
    effective_updates = (
        _get_latest_updates(updates, key)
        .join(put_times, key, "left")
        .filter(col("put_at").isNull() | (col("issued_at") >= col("put_at")))
    )

    def merge_edits(existing: DataFrame) -> DataFrame:
        upserted = upsert_rows(existing, latest_puts, key)
        return _set_fields(
            upserted, _build_update_maps(effective_updates, key), key, fields
        )

    table.merge(puts.select(*key).unionByName(updates.select(*key)), merge_edits)


def count_edits(puts: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the total number of distinct puts and updates per key as `n_edits`."""
    edits = puts.select(*key, "put_id").unionByName(
        updates.select(*key, "update_id"), allowMissingColumns=True
    )
    return edits.distinct().groupBy(*key).agg(count("*").alias("n_edits"))


def _evolve_schema(puts: DataFrame, table: KeyedTable) -> KeyedTable:
    return table.add_columns(
        {f.name: f.dataType for f in puts.schema if f.name not in PUT_ORDER}
    )


def _get_latest_updates(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    return last_per_key(updates, [*key, "field_name"], UPDATE_ORDER)


def _build_update_maps(latest_updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a field-to-value map per key. A map distinguishes 'set to null' from 'not set'."""
    entries = collect_list(struct("field_name", "new_value"))
    return latest_updates.groupBy(*key).agg(
        map_from_entries(entries).alias("new_values")
    )


def _set_fields(
    existing: DataFrame, changes: DataFrame, key: list[str], fields: Sequence[str]
) -> DataFrame:
    new_values = col("new_values")
    return existing.join(changes, key, "full").withColumns(
        {
            f: when(map_contains_key(new_values, f), new_values[f]).otherwise(col(f))
            for f in fields
        }
    )


def _mark_existing(
    changes: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    existing_keys = existing.select(*key, lit(True).alias("existed"))
    return changes.join(existing_keys, key, "left").fillna({"existed": False})
