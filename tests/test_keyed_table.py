"""Tests for the keyed Parquet table and its key specifications."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from hourvane.schemas import DOUBLE, LANDING_ROW, LONG, TEXT, struct_of
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.specs import read_key
from tests.tables import row_multiset, get_parquet_mtimes

COLUMNS = {"time": TEXT, "value": LONG}
STORED_ROWS = [("2024-01-31", 10), ("2024-02-01", 20), ("not/a=time", 30)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), struct_of(COLUMNS))


@pytest.fixture(params=["month", "day"])
def table(spark, tmp_path, rows, request):
    keyed_table = KeyedTable.create(
        spark, str(tmp_path), COLUMNS, ["time"], "time", request.param
    )
    assert keyed_table.read().isEmpty()
    keyed_table.append(rows(*STORED_ROWS))
    return keyed_table


def test_create_on_existing_table_preserves_rows_and_key(spark, table):
    reopened_table = KeyedTable.create(spark, table.path, {"other": TEXT}, ["other"])
    assert reopened_table == table
    assert sorted(row_multiset(reopened_table.read())) == STORED_ROWS


def test_insert_absent_preserves_existing_rows_and_is_idempotent(table, rows):
    incoming_df = rows(("2024-02-01", 99), ("not/a=time", 99), ("2024-02-02", 40))
    table.insert_absent(incoming_df)
    mtimes = get_parquet_mtimes(table.path)
    table.insert_absent(incoming_df)
    assert get_parquet_mtimes(table.path) == mtimes
    assert row_multiset(table.read()) == dict.fromkeys(
        [*STORED_ROWS, ("2024-02-02", 40)], 1
    )


def test_upsert_rewrites_only_affected_partitions(table, rows):
    mtimes_before = get_parquet_mtimes(table.path)
    table.upsert(rows(("2024-02-01", None), ("2024-02-02", 40)))
    expected = [
        STORED_ROWS[0],
        ("2024-02-01", None),
        ("2024-02-02", 40),
        STORED_ROWS[2],
    ]
    assert row_multiset(table.read()) == dict.fromkeys(expected, 1)
    unchanged = mtimes_before.items() & get_parquet_mtimes(table.path).items()
    assert {path for path, _ in unchanged} == {
        path for path in mtimes_before if "2024-02" not in path
    }


def test_merge_can_empty_a_partition(table, rows):
    table.merge(
        rows(*STORED_ROWS[:2]), lambda existing_df: existing_df.filter("value > 10")
    )
    assert sorted(row_multiset(table.read())) == STORED_ROWS[1:]


def test_failed_merge_leaves_table_unchanged(table, rows):
    updates_df = rows(("2024-01-31", 1), ("2024-02-01", 0))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(updates_df.withColumn("value", 1 / col("value")))
    assert sorted(row_multiset(table.read())) == STORED_ROWS


def test_added_columns_are_null_in_existing_rows(spark, table, rows):
    mtimes_before = get_parquet_mtimes(table.path)
    table.add_columns({"2x": DOUBLE}).append(
        rows(("2024-02-02", 40)).withColumn("2x", lit(1))
    )
    assert row_multiset(KeyedTable.open(spark, table.path).read(), "2x") == {
        (None,): 3,
        (1.0,): 1,
    }
    assert mtimes_before.items() < get_parquet_mtimes(table.path).items()


def test_period_reads_prune_other_partitions(table, rows):
    assert row_multiset(table.read_periods_of(rows(("2024-02-01", 0)))) == {
        STORED_ROWS[1]: 1
    }
    assert row_multiset(table.read_months(["2024-01"])) == {STORED_ROWS[0]: 1}


def test_missing_table_and_unknown_key_column_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="key"):
        KeyedTable.create(spark, str(tmp_path), COLUMNS, ["absent"])


def load_key_from_config(tmp_path, attribute_types, key_types):
    spec_files = []
    for type_field, values in (
        ("AttributeType", attribute_types),
        ("KeyType", key_types),
    ):
        entries = [
            {"AttributeName": name, type_field: value} for name, value in values.items()
        ]
        spec_files.append(tmp_path / f"{type_field}.json")
        spec_files[-1].write_text(json.dumps(entries))
    return read_key(*spec_files, LANDING_ROW)


def test_hash_key_precedes_range_key(tmp_path):
    key = load_key_from_config(
        tmp_path, {"lat": "N", "month": "S"}, {"lat": "RANGE", "month": "HASH"}
    )
    assert key == ["month", "lat"]


@pytest.mark.parametrize(
    ("attributes", "roles", "message"),
    [
        ({"month": "S"}, {"timezoneloc": "HASH"}, "not a declared attribute"),
        ({"month": "N"}, {"month": "HASH"}, "not a column of type"),
        ({"month": "S"}, {"month": "RANGE"}, "exactly one HASH"),
        ({"month": "S"}, {"month": "SORT"}, "HASH or RANGE"),
    ],
)
def test_inconsistent_key_specs_are_rejected(tmp_path, attributes, roles, message):
    with pytest.raises(ValueError, match=message):
        load_key_from_config(tmp_path, attributes, roles)
