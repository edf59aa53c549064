"""Tests for shuffle counts, skew handling and per-task data volume."""

import re
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hourvane.functions.clock import HOUR
from hourvane.models import offsets
from hourvane.operators import batches, ordering
from hourvane.plans.catalogue import get_plans
from hourvane.plans.sql import load_statements
from hourvane.schemas import LONG, TEXT
from hourvane.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_table, run_sql
from tests.tables import (
    arrow_table,
    row_multiset,
    create_dataframe,
    make_response,
    write_tables,
)

PLANS = get_plans()

# Each plan is paired with a column that appears only in its unaggregated readings.
SINGLE_SHUFFLE_CASES = [
    ("neighbor_check", "temp"),
    ("backfill_by_site", "pressure"),
    ("replay_write_tokens", "pressure"),
    ("homogenize_zone_series", "reading_id"),
    ("daily_stats_as_written", "pressure"),
    ("screened_monthly_peaks", "reading_id"),
    ("zone_hour_stats", "pressure"),
    ("publish_daily_stats", "pressure"),
    ("deduplicate_archive", "pressure"),
    ("run_sql_file", "pressure"),
    ("land_in_atomic_batches", "position"),
]

PLANS_WITH_SKEWED_GROUPS = [
    "neighbor_check",
    "backfill_by_site",
    "replay_write_tokens",
    "daily_stats_as_written",
    "screened_monthly_peaks",
    "deduplicate_archive",
]

# Plans that load an entire input split into task memory.
SPLIT_BOUNDED_PLANS = [
    "predict_rain",
    "preview_rows",
    "stream_latest_conditions",
    "approx_temp_percentiles",
]


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    """Write synthetic readings for nearby sites across midnight, with duplicates, revisions and a rerun."""
    readings = [
        {
            "timezoneloc": "A",
            "lat": site / 9,
            "lon": 0.0,
            "dt": hour * HOUR,
            "pressure": 1000,
        }
        | {"temp": 280.0 + (site + 1) * hour % 23}
        for site in range(12)
        for hour in range(-1, 24)
        if (site + hour) % 7
    ]
    revised = [
        row | {"temp": 300.0, "load_id": 2, "job_id": "other"} for row in readings[::20]
    ]
    rerun = [row | {"load_id": 3} for row in readings[:30]]
    rows = [
        row | {"reading_id": 50 * n}
        for n, row in enumerate([*readings, *revised, *rerun], -9)
    ]
    responses = [make_response("A", *({"dt": hour * HOUR} for hour in range(30)))]
    data_dir = tmp_path_factory.mktemp("town")
    return write_tables(
        data_dir, hourly_readings=rows + rows[::100], api_responses=responses
    )


def explained(rows) -> str:
    return rows._sc._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(("name", "column"), SINGLE_SHUFFLE_CASES)
def test_readings_are_shuffled_once_by_bundle_key(
    spark, town_dir, monkeypatch, name, column
):
    query_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        query_plans.append(explained(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    query_plans.append(explained(PLANS[name](spark, town_dir)))
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", "".join(query_plans)
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", partitioning)
        for input_columns, partitioning in shuffles
        if re.search(rf"\b{column}#", input_columns)
    ]
    assert shuffle_keys == [["_bundle"]]


@pytest.mark.parametrize("name", PLANS_WITH_SKEWED_GROUPS)
def test_results_match_sql_with_skewed_groups(spark, town_dir, monkeypatch, name):
    monkeypatch.setattr("hourvane.operators.bundles.MAX_BUNDLE_ROWS", 20)
    assert_same_table(
        PLANS[name](spark, town_dir).toArrow(),
        run_sql(load_statements()[name], town_dir),
    )


def test_backfill_inserts_only_missing_keys_with_skewed_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hourvane.operators.bundles.MAX_BUNDLE_ROWS", 3)
    for temp, hours in ((1.0, [0, 24]), (2.0, [24, 0, 0, 1, 1, 25])):
        base_row = {"timezoneloc": "A", "lat": 1.0, "lon": 1.0, "temp": temp}
        rows = [base_row | {"dt": hour * HOUR} for hour in hours]
        data_dir = write_tables(tmp_path / str(temp), hourly_readings=rows)
        PLANS["backfill_by_site"](spark, data_dir, f"{tmp_path}/out")
    stored_df = KeyedTable.open(spark, f"{tmp_path}/out/landing_by_site").read()
    expected = [(0, 1, 1), (HOUR, 2, 2), (24 * HOUR, 1, 1), (25 * HOUR, 2, 1)]
    assert row_multiset(stored_df, "dt", "temp", "n_offers") == dict.fromkeys(
        expected, 1
    )


def test_interleaved_loads_insert_missing_readings_with_their_tokens(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hourvane.operators.bundles.MAX_BUNDLE_ROWS", 9)
    attempts = [{"load_id": n, "job_id": job, "dt": 0} for n, job in enumerate("aba")]
    rows = [attempts[n % 3] | {"reading_id": 300 * n} for n in range(18)]
    schema = {"reading_id": LONG, "token": TEXT}
    table = KeyedTable.create(spark, f"{tmp_path}/rows", schema, ["reading_id"])
    ledger = KeyedTable.create(
        spark, f"{tmp_path}/ledger", batches.TOKEN_LEDGER_SCHEMA, ["token"]
    )
    table.append(spark.sql("SELECT 1800L AS reading_id, 'a_1' AS token"))
    batches.load_with_tokens(
        create_dataframe(spark, "hourly_readings", rows + rows[:1] * 9),
        table,
        ledger,
        2,
    )
    expected = [(300 * n, f"{'ab'[n % 3]}_{n // 6}") for n in range(18) if n % 3 < 2]
    assert row_multiset(table.read()) == dict.fromkeys(expected, 1)


def test_only_items_with_potential_duplicate_ids_are_shuffled(spark, town_dir):
    with patch.object(
        ordering, "first_per_key", wraps=ordering.first_per_key
    ) as first_per_key_spy:
        items = PLANS["encode_decimal_items"](spark, town_dir).toArrow()
    assert_same_table(
        items, run_sql(load_statements()["encode_decimal_items"], town_dir)
    )
    assert first_per_key_spy.call_args.args[0].count() < items.num_rows / 10


def test_offset_iteration_drops_converged_zones_and_their_site_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("hourvane.operators.bundles.MAX_BUNDLE_ROWS", 4)
    constant_rows = [("level", site, 0, 280.0) for site in range(6)]
    chained_rows = [
        ("chain", site, dt, 280.0 + 3 * site)
        for dt in range(3)
        for site in (dt, dt + 1)
    ]
    rows = [
        dict(zip(("timezoneloc", "lat", "dt", "temp"), row), lon=0.0)
        for row in constant_rows + chained_rows
    ]
    with patch.object(
        offsets, "_with_effect", wraps=offsets._with_effect
    ) as with_effect_spy:
        offsets_df = offsets.site_offsets(
            create_dataframe(spark, "hourly_readings", rows)
        )
    actual = [row.temp_offset for row in sorted(offsets_df.collect())]
    assert actual == pytest.approx([-4.5, -1.5, 1.5, 4.5, *[0] * 6], abs=1e-9)
    assert row_multiset(with_effect_spy.call_args.args[1], "timezoneloc") == {
        ("chain",): 4
    }


@pytest.mark.parametrize("name", SPLIT_BOUNDED_PLANS)
def test_large_archive_is_split_despite_low_parallelism(spark, tmp_path, name):
    # Random descriptions pad the file to 40 MB.
    padding = (Random(n).randbytes(1 << 20).hex() for n in range(20))
    base_row = {"lat": 1.0, "lon": 1.0, "temp": 280.0}
    rows = [
        base_row | {"dt": n * HOUR, "weather_description": text}
        for n, text in enumerate(padding)
    ]
    path = tmp_path / "hourly_readings.parquet"
    pq.write_table(
        arrow_table("hourly_readings", rows), path, row_group_size=1, compression=None
    )
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    try:
        PLANS[name](session, str(tmp_path)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    scan_stage_id = min(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(name))).stageIds
    )
    assert tracker.getStageInfo(scan_stage_id).numTasks == 3


def test_oversized_run_preserves_batch_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hourvane.operators.bundles.MAX_BUNDLE_ROWS", 30)
    readings = [{"dt": hour * HOUR} for hour in range(55)]
    responses = [
        *[make_response("A", *readings[:30])] * 2,
        make_response("A", *readings[28:], run_id=2),
    ]
    batch_status_df = PLANS["land_in_atomic_batches"](
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert sorted(row_multiset(batch_status_df).elements()) == [
        (1, 0, 25, "committed"),
        (1, 1, 5, "committed"),
        (2, 0, 25, "conflict"),
        (2, 1, 2, "committed"),
    ]


def test_daily_extremes_avoid_sort_aggregate(spark, town_dir):
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        extremes_df = PLANS["daily_extreme_locations"](spark, town_dir)
    dataframes = [extremes_df, *(call.args[0]._df for call in write_spy.call_args_list)]
    assert "SortAggregate" not in "".join(map(explained, dataframes))
