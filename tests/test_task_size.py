"""Check that task size stays bounded as the archive grows, for any shuffle partition count."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from hourvane.functions.clock import DAY, HOUR, MAX_EPOCH_SECONDS, utc_day, year_month
from hourvane.operators import bundles, ordering, reports, sketches
from hourvane.plans.catalogue import get_plans
from hourvane.plans.sql import load_statements
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_readings
from hourvane.streaming.files import Feed
from tests.comparison import assert_same_table, run_sql
from tests.tables import row_multiset, write_tables

PLANS = get_plans()
N_READINGS = 2000


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    """Write synthetic twice-daily readings for four sites and loads, with some duplicates."""
    rows = [
        {
            "reading_id": 700 * n,
            "load_id": n % 4,
            "timezoneloc": "AB"[n % 2],
            "lat": n % 4 / 2,
        }
        | {"lon": 0.0, "dt": n // 8 * DAY + n // 4 % 2 * HOUR, "temp": 270.0 + n % 31}
        | {"weather_main": "Rain"}
        for n in range(N_READINGS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("archive"), hourly_readings=rows + rows[::9]
    )


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with one shuffle partition and a target of 100 rows per task."""
    monkeypatch.setattr(bundles, "TASK_ROWS", 100, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, plan_name: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(load_statements()[plan_name], data_dir))


def max_partition_fraction(df) -> float:
    partition_sizes = row_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_duplicate_id_count_scales_partitions_with_input(cramped, archive_dir):
    with patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        deduplicated_df = ordering.deduplicate_wide_rows(
            read_readings(cramped, archive_dir), "reading_id"
        )
    assert row_multiset(deduplicated_df, "reading_id") == {
        (700 * n,): 1 for n in range(N_READINGS)
    }
    assert max_partition_fraction(materialize_spy.call_args.args[0]) < 0.2


def test_zone_hour_stats_deduplicate_and_aggregate_in_one_shuffle(spark, archive_dir):
    stats_df = PLANS["zone_hour_stats"](spark, archive_dir)
    assert get_physical_plan(stats_df).count("Exchange") == 1
    assert_matches_sql(stats_df, "zone_hour_stats", archive_dir)


@pytest.mark.parametrize("max_bundle_rows", [1, 100])
def test_out_of_range_timestamps_group_into_one_null_hour(
    spark, tmp_path, monkeypatch, max_bundle_rows
):
    monkeypatch.setattr(bundles, "MAX_BUNDLE_ROWS", max_bundle_rows)
    rows = [
        {"timezoneloc": "A", "dt": dt}
        for dt in (0, MAX_EPOCH_SECONDS + 1, MAX_EPOCH_SECONDS + 9 * DAY)
    ]
    stats_df = PLANS["zone_hour_stats"](
        spark, write_tables(tmp_path, hourly_readings=rows)
    )
    expected = [("1970-01-01 00:00:00", 1), (None, 2)]
    assert row_multiset(stats_df, "locationtime", "n_observations") == dict.fromkeys(
        expected, 1
    )


def test_daily_stats_scale_partitions_with_input(cramped, archive_dir):
    with patch.object(
        reports, "daily_stats", wraps=reports.daily_stats
    ) as daily_stats_spy:
        stats_df = PLANS["publish_daily_stats"](cramped, archive_dir)
    assert_matches_sql(stats_df, "publish_daily_stats", archive_dir)
    assert max_partition_fraction(daily_stats_spy.call_args.args[0]) < 0.2


def test_archive_deduplication_scales_partitions_with_input(cramped, archive_dir):
    observations_df = PLANS["deduplicate_archive"](cramped, archive_dir)
    assert_matches_sql(observations_df, "deduplicate_archive", archive_dir)
    assert max_partition_fraction(observations_df) < 0.2


def test_sql_report_scales_partitions_with_input(cramped, archive_dir):
    assert_matches_sql(
        PLANS["run_sql_file"](cramped, archive_dir), "run_sql_file", archive_dir
    )
    assert max_partition_fraction(cramped.table("df")) < 0.2


def test_preview_prunes_readings_before_sorting(spark, archive_dir):
    with patch.object(ordering, "contenders", wraps=ordering.contenders) as ranking_spy:
        preview_df = PLANS["preview_rows"](spark, archive_dir)
    assert_matches_sql(preview_df, "preview_rows", archive_dir)
    assert ranking_spy.call_args.args[0].count() < N_READINGS / 20


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_top_n_per_key_preserves_small_groups_and_nulls(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_CUTOFFS", max_broadcast, raising=False)
    large_group_rows = [(key, n) for key in ("long", None) for n in range(-9, 40)]
    df = spark.createDataFrame(
        [*large_group_rows, ("long", None), ("short", 7)] * 2, "key string, n long"
    )
    top_values = {"long": [None, -9, -8], None: [-9, -8, -7], "short": [7]}
    expected = [
        (key, n, index)
        for key, values in top_values.items()
        for index, n in enumerate(values)
    ]
    assert row_multiset(
        ordering.top_n_per_key(df, ["key"], "n", 3, "index")
    ) == dict.fromkeys(expected, 1)


def test_latest_conditions_upsert_only_latest_hours(spark, archive_dir, monkeypatch):
    upserted_times = []
    original_upsert = KeyedTable.upsert_newest

    def upsert_spy(table, rows, version):
        upserted_times.extend(row_multiset(rows, "dt"))
        original_upsert(table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert_newest", upsert_spy)
    latest_df = PLANS["stream_latest_conditions"](spark, archive_dir)
    assert_matches_sql(latest_df, "stream_latest_conditions", archive_dir)
    assert upserted_times == [(249 * DAY + HOUR,)]


def test_feed_splits_batches_without_sorting_and_overwrites_partial_output(
    spark, tmp_path
):
    spark.range(5).write.parquet(f"{tmp_path}/pending/instalment=2")
    partition_by = DataFrameWriter.partitionBy
    with patch.object(
        DataFrameWriter, "partitionBy", autospec=True, side_effect=partition_by
    ) as partition_by_spy:
        feed = Feed.of(spark.range(30), col("id") % 2, str(tmp_path))
    for index in range(feed.instalments):
        feed.deliver(index)
    delivered_df = spark.read.parquet(f"{tmp_path}/inbox", recursiveFileLookup=True)
    assert row_multiset(delivered_df) == row_multiset(spark.range(30))
    assert not any(call.args[1:] for call in partition_by_spy.call_args_list)


def test_percentiles_repartition_oversized_splits_before_aggregating(
    cramped, archive_dir, monkeypatch
):
    monkeypatch.setattr(sketches, "MAX_SPLIT_ROWS", 400, raising=False)
    percentiles_df = PLANS["approx_temp_percentiles"](cramped, archive_dir)
    first_stage = get_physical_plan(percentiles_df).rpartition("Exchange")[2]
    assert "Aggregate" not in first_stage
    assert "REPARTITION_BY_NUM" in first_stage
    readings_df = read_readings(cramped, archive_dir).distinct()
    temps = sorted(
        row_multiset(
            readings_df, "timezoneloc", year_month(utc_day("dt")), "temp"
        ).elements()
    )
    monthly_rows = percentiles_df.collect()
    assert sum(row.n_readings for row in monthly_rows) == N_READINGS
    for row in monthly_rows:
        group_temps = [
            temp
            for *group_key, temp in temps
            if group_key == [row.timezoneloc, row.year_month]
        ]
        assert row.n_readings == len(group_temps)
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank for rank, temp in enumerate(group_temps, 1) if temp == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(group_temps)) for rank in ranks)
                <= 0.01 * len(group_temps) + 1
            )
