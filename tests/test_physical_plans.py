"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import least, lit

from hourvane.operators.normalize import unpack_responses, filter_valid_rows
from hourvane.operators.ordering import first_per_key
from hourvane.operators.reports import find_month_name_peak_candidates
from hourvane.operators.skew import skew_join
from hourvane.plans import (
    climate,
    edits,
    ingestion,
    landing,
    places,
    quality,
    reports,
    store,
)
from hourvane.sources.tables import read_readings, read_table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [
        ingestion.plan_requests,
        ingestion.audit_runs,
        landing.preview_rows,
        edits.lookup_as_of,
        reports.daily_stats_as_written,
        reports.temperature_rollup,
        quality.flag_suspect_temps,
        climate.local_day_stats,
        climate.rolling_day_stats,
        places.nearest_sites,
        places.city_monthly_peaks,
        places.grid_daily_temperature,
        store.resolve_wildcard_paths,
        store.file_inventory,
        store.list_committed_datasets,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, sample_dir, plan):
    physical_plan = get_physical_plan(plan(spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow", physical_plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    physical_plan = get_physical_plan(quality.coverage_gaps(spark, sample_dir))
    assert (
        "ReadSchema: struct<lat:double,lon:double,dt:bigint,temp:double>"
        in physical_plan
    )
    assert "PushedFilters: [IsNotNull(lat)" in physical_plan


def test_downstream_filters_do_not_reparse_json(spark, sample_dir):
    valid_df = filter_valid_rows(
        unpack_responses(read_table(spark, sample_dir, "api_responses"))
    )
    assert (
        get_physical_plan(valid_df.filter("timezoneloc <> '' AND lat > 0")).count(
            "from_json"
        )
        == 1
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark, sample_dir):
    deduplicated_df = first_per_key(
        read_readings(spark, sample_dir), ["lat", "lon"], ["reading_id"]
    )
    _, before_shuffle = get_physical_plan(deduplicated_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_maxima_are_not_broadcast_above_threshold(spark, sample_dir):
    readings_df = read_readings(spark, sample_dir)
    assert "BroadcastExchange" in get_physical_plan(
        find_month_name_peak_candidates(readings_df)
    )
    assert find_month_name_peak_candidates(readings_df, max_broadcast=1) is readings_df


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, 1, 8).withColumn("key", least("id", lit(100)))
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)
