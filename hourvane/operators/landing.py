"""Idempotent loading of observations into a keyed table, with first-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    lead,
    lit,
    map_from_entries,
    map_keys,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hourvane.functions.clock import DAY, is_valid_epoch, parse_utc_timestamp
from hourvane.functions.columns import all_of
from hourvane.functions.numbers import finite_or_null, floor_div, is_finite
from hourvane.operators.bundles import BUNDLE_COLUMN, apply_by_bundle
from hourvane.operators.documents import extract_element_values
from hourvane.operators.normalize import (
    ARRIVAL_ORDER,
    COLUMN_NAME_PATTERN,
    filter_rejected_rows,
    unpack_responses,
    filter_valid_rows,
)
from hourvane.operators.ordering import first_per_key
from hourvane.operators.readings import with_time_labels
from hourvane.schemas import DOUBLE, LANDING_ROW, TEXT
from hourvane.session import run_concurrently
from hourvane.sources.datasets import rebalance, publish
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.scratch import materialize


def has_valid_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Check that no key column is null, empty, non-finite or an invalid epoch. Never returns null."""

    def is_valid_value(name: str) -> Column:
        data_type = df.schema[name].dataType
        if name == "dt":
            return is_valid_epoch(name)
        if data_type == TEXT:
            return col(name) != ""
        return is_finite(name) if data_type == DOUBLE else lit(True)

    return all_of(col(name).isNotNull() & is_valid_value(name) for name in key)


def stage_responses(
    responses: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    new_numbers: bool = False,
) -> DataFrame:
    """Parse the responses once and materialize the result of `unpack_responses`.

    Elements with a missing or invalid `key` column get the rejection reason 'no_key'.
    """
    parsed = unpack_responses(responses, partition_by, new_numbers=new_numbers)
    reason = coalesce(
        "reason", when(~has_valid_key(parsed, _to_epoch_key(key)), "no_key")
    )
    return materialize(parsed.withColumn("reason", reason), "staged", partition_by)


def select_new_rows(staged: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the earliest-arriving valid staged row for each key not yet in the table."""
    candidates = filter_valid_rows(staged)
    return _exclude_existing_keys(
        first_per_key(candidates, _to_epoch_key(table.key), ARRIVAL_ORDER),
        candidates,
        table,
    )


def _to_epoch_key(key: Sequence[str]) -> list[str]:
    """Replace `locationtime` with `dt` in the key, as strings cost more to shuffle and sort."""
    return list(dict.fromkeys("dt" if name == "locationtime" else name for name in key))


def _exclude_existing_keys(
    deduplicated: DataFrame, candidates: DataFrame, table: KeyedTable
) -> DataFrame:
    """Return the deduplicated candidates whose key is not in the table, with time labels added."""
    existing_keys = _read_existing_keys(candidates, table)
    return with_time_labels(
        deduplicated.join(existing_keys, _to_epoch_key(table.key), "left_anti")
    )


def _read_existing_keys(candidates: DataFrame, table: KeyedTable) -> DataFrame:
    """Read the table's keys, in `_to_epoch_key` form, for the periods covered by `candidates`."""
    days = candidates.select((floor_div("dt", DAY) * DAY).alias("dt")).distinct()
    existing = table.read_periods_of(with_time_labels(days))
    if "locationtime" in table.key:
        existing = existing.withColumn("dt", parse_utc_timestamp("locationtime"))
    return existing.select(*_to_epoch_key(table.key))


def land_responses(
    responses: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataFrame:
    """Append the responses' rows with new keys to the table and quarantine rejected rows.

    Existing rows are never modified, so overlapping lookbacks and reruns are idempotent. Returns
    the staged rows.
    """
    staged = stage_responses(responses, table.key)
    run_concurrently(
        table.spark,
        lambda: table.append(select_new_rows(staged, table)),
        lambda: publish(filter_rejected_rows(staged), quarantine_path),
    )
    return staged


def prepare_inserts(
    responses: DataFrame,
    table: KeyedTable,
    quarantine_path: str,
    new_numbers: bool = False,
) -> DataFrame:
    """Quarantine rejected rows and return the rows that `land_responses` would insert."""
    staged = stage_responses(responses, table.key, new_numbers=new_numbers)
    inserts, _ = run_concurrently(
        table.spark,
        lambda: materialize(select_new_rows(staged, table), "added"),
        lambda: publish(filter_rejected_rows(staged), quarantine_path),
    )
    return inserts


def land_with_new_fields(
    responses: DataFrame, table: KeyedTable, quarantine_path: str
) -> KeyedTable:
    """Load like `land_responses`, adding columns for new numeric fields in the inserted rows.

    Schema evolution is metadata-only: existing files are not rewritten and read as null in the new
    columns. Returns the table with its evolved schema.
    """
    inserts = prepare_inserts(responses, table, quarantine_path, new_numbers=True)
    field_rows = inserts.select(explode(map_keys("new_numbers"))).distinct().collect()
    field_names = sorted(row[0] for row in field_rows)
    evolved_table = table.add_columns(dict.fromkeys(field_names, DOUBLE))
    numeric_columns = [col("new_numbers")[name].alias(name) for name in field_names]
    evolved_table.append(inserts.select(*LANDING_ROW, *numeric_columns))
    return evolved_table


def land_with_all_fields(
    responses: DataFrame, table: KeyedTable, quarantine_path: str
) -> KeyedTable:
    """Load like `land_with_new_fields`, including strings and nested leaves such as `snow1h`.

    A new column is typed as double if all its values in this load are numeric, and as string
    otherwise. Strings that cannot be cast become null in an existing double column.
    """
    inserts = prepare_inserts(responses, table, quarantine_path)
    source_responses = responses.join(
        inserts.select("response_id").distinct(), "response_id", "left_semi"
    )
    values = materialize(
        extract_element_values(source_responses, skip=LANDING_ROW)
        .filter(col("name").rlike(COLUMN_NAME_PATTERN))
        .join(inserts, list(ARRIVAL_ORDER), "left_semi"),
        "values",
    )
    text_flags = values.groupBy("name").agg(count("text") > 0).collect()
    field_types = {
        name: TEXT if has_text else DOUBLE for name, has_text in sorted(text_flags)
    }
    evolved_table = table.add_columns(field_types)
    entry = struct("name", coalesce("text", col("number").cast(TEXT)))
    extras = values.groupBy(*ARRIVAL_ORDER).agg(
        map_from_entries(collect_list(entry)).alias("extras")
    )
    columns = [
        col("extras")[name].try_cast(evolved_table.columns[name]).alias(name)
        for name in field_types
    ]
    evolved_table.append(
        inserts.join(extras, list(ARRIVAL_ORDER), "left").select(*LANDING_ROW, *columns)
    )
    return evolved_table


def backfill(readings: DataFrame, table: KeyedTable, quarantine_path: str) -> None:
    """Load archived readings, deduplicating on whichever columns form the table's key.

    For each new key, the full reading with the smallest id is stored, and `n_offers` counts the
    distinct candidate readings. Readings without a valid key are quarantined.

    Readings and existing keys are co-located in a single shuffle, range-partitioned by day, which
    also arranges the deduplicated rows to match the table's file layout.
    """
    key = _to_epoch_key(table.key)
    is_valid_key = has_valid_key(readings, key)
    publish(
        readings.filter(~is_valid_key).withColumn("reason", lit("no_key")),
        quarantine_path,
    )
    incoming = readings.filter(is_valid_key).withColumn("temp", finite_or_null("temp"))
    candidates = incoming.withColumn("is_stored", lit(False)).unionByName(
        _read_existing_keys(incoming, table)
        .dropna()
        .withColumn("is_stored", lit(True)),
        allowMissingColumns=True,
    )
    day = floor_div("dt", DAY) if "dt" in key else lit(0).cast("bigint")
    key_hash = xxhash64(day, *(name for name in key if name != "dt"))
    inserts = apply_by_bundle(
        candidates,
        shiftleft(day, 32) + shiftrightunsigned(key_hash, 32),
        lambda df: _deduplicate_candidates(df, key),
        lambda df: _deduplicate_skewed_candidates(df, key),
        ranged=True,
    )
    table.append(with_time_labels(inserts), gather=table.time_column != "locationtime")


def _deduplicate_candidates(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Return the first reading and `n_offers` for each key not yet in the table."""
    # The highest-priority row sorts last, so its dense rank is the number of distinct readings.
    window = Window.partitionBy(BUNDLE_COLUMN, *key).orderBy(
        "is_stored", desc("reading_id")
    )
    ranked = candidates.withColumns(
        {
            "n_offers": dense_rank().over(window),
            "stronger": lead("is_stored").over(window),
        }
    )
    return ranked.filter(col("stronger").isNull() & ~col("is_stored")).drop("stronger")


def _deduplicate_skewed_candidates(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate like `_deduplicate_candidates` when a skewed key may overload a single task."""
    incoming = candidates.filter(~col("is_stored"))
    # Count readings separately, so the wide rows are only needed to select the first per key.
    duplicate_counts = (
        incoming.groupBy(*key)
        .agg(count_distinct("reading_id").alias("n_offers"))
        .filter(col("n_offers") > 1)
    )
    deduplicated = first_per_key(incoming, key, ["reading_id"]).join(
        duplicate_counts, key, "left"
    )
    inserts = deduplicated.fillna({"n_offers": 1}).join(
        candidates.filter("is_stored"), key, "left_anti"
    )
    return rebalance(inserts, col(BUNDLE_COLUMN))
