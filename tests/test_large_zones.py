"""Data skew tests: deduplication cost per reading must not grow with a zone's site count."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from hourvane.functions.clock import DAY, HOUR, MAX_EPOCH_SECONDS
from hourvane.operators import bundles
from hourvane.plans.catalogue import get_plans
from hourvane.plans.sql import load_statements
from tests.comparison import assert_same_table, run_sql
from tests.tables import row_multiset, write_tables

PLANS = get_plans()


@pytest.fixture(scope="module")
def city_dir(tmp_path_factory):
    """Write synthetic readings for a 30-site and a 2-site zone, with duplicates and revisions."""
    rows = [
        {"timezoneloc": "AB"[site // 30], "lat": site / 9, "lon": 0.0, "pressure": 1000}
        | {
            "dt": day * DAY + hour * HOUR,
            "temp": 280.0 + (site + day) % 7,
            "weather_main": "Rain",
        }
        for site in range(32)
        for day in range(-8, 8)
        for hour in range(2)
    ]
    revised_rows = [row | {"temp": 300.0} for row in rows[::17]]
    data_dir = tmp_path_factory.mktemp("city")
    return write_tables(data_dir, hourly_readings=[*rows, *revised_rows, *rows[::9]])


@pytest.fixture
def crowded(spark, monkeypatch):
    """Return a session whose task row limits fit a site-month but not a day of the large zone."""
    monkeypatch.setattr(bundles, "MAX_BUNDLE_ROWS", 40)
    monkeypatch.setattr(bundles, "TASK_ROWS", 80)
    return spark


def get_reading_shuffle_keys(*dfs) -> list[list[str]]:
    """Return the partitioning keys of each shuffle whose input contains full reading rows."""
    explain = dfs[0]._sc._jvm.PythonSQLUtils.explainString
    plan_text = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan_text)
    return [
        re.findall(r"(\w+)#", partitioning)
        for inputs, partitioning in shuffles
        if "pressure#" in inputs
    ]


def run_and_verify_plan(spark, name: str, data_dir: str) -> list:
    """Check a plan against its reference SQL and return its result and the DataFrames it wrote."""
    real_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=real_write
    ) as write_spy:
        result_df = PLANS[name](spark, data_dir)
    assert_same_table(
        result_df.select("*").toArrow(), run_sql(load_statements()[name], data_dir)
    )
    return [result_df, *(call.args[0]._df for call in write_spy.call_args_list)]


def test_archive_deduplication_shuffles_once_by_bundle_under_skew(crowded, city_dir):
    dfs = run_and_verify_plan(crowded, "deduplicate_archive", city_dir)
    assert get_reading_shuffle_keys(*dfs) == [[bundles.BUNDLE_COLUMN]]


def test_sql_report_shuffles_once_by_bundle_under_skew(crowded, city_dir):
    assert get_reading_shuffle_keys(
        *run_and_verify_plan(crowded, "run_sql_file", city_dir)
    ) == [[bundles.BUNDLE_COLUMN]]


def test_sql_report_colocates_each_site_month_in_one_partition(
    spark, city_dir, monkeypatch
):
    monkeypatch.setattr(bundles, "TASK_ROWS", 80)
    PLANS["run_sql_file"](spark, city_dir)
    assignments = row_multiset(spark.table("df"), "lat", "month", spark_partition_id())
    assert len(assignments) == 32 * 2
    assert len({partition_id for *_, partition_id in assignments}) > 8


@pytest.mark.parametrize(
    "name", ["zone_hour_stats", "publish_daily_stats", "daily_stats_as_written"]
)
def test_skewed_zone_days_are_shuffled_by_bundle(crowded, city_dir, name):
    assert (
        get_reading_shuffle_keys(*run_and_verify_plan(crowded, name, city_dir))
        == [[bundles.BUNDLE_COLUMN]] * 2
    )


@pytest.mark.parametrize("max_bundle_rows", [1, 100])
def test_deduplicates_edge_case_coordinates_and_timestamps(
    spark, tmp_path, monkeypatch, max_bundle_rows
):
    monkeypatch.setattr(bundles, "MAX_BUNDLE_ROWS", max_bundle_rows)
    rows = [
        {"timezoneloc": zone, "lat": lat, "lon": lat, "dt": dt}
        for zone in ("A", None)
        for lat in (0.0, -0.0, float("nan"), -float("nan"), None, None)
        for dt in (0, MAX_EPOCH_SECONDS + 1)
    ]
    data_dir = write_tables(tmp_path, hourly_readings=rows)
    assert PLANS["deduplicate_archive"](spark, data_dir).count() == len(rows) // 2
