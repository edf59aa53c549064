"""Tests for wildcard resolution when many patterns share one prefix."""

from datetime import datetime

from hourvane.plans.sql import load_statements
from hourvane.plans.store import resolve_wildcard_paths
from tests.comparison import assert_same_table, run_sql
from tests.tables import write_tables


def test_wildcard_resolution_with_skewed_prefix_matches_brute_force(spark, tmp_path):
    base_object = {
        "bucket_name": "b",
        "size_bytes": 1,
        "modified_at": datetime(2024, 1, 1),
    }
    keys = [f"runs/{n}-{n * 7 % 100:02d}/part{n % 60:02d}" for n in range(150)]
    patterns = [f"runs/*-{n:02d}/part{n % 3}" for n in range(100)]
    patterns += [f"*/part{n:02d}" for n in range(80)]
    data_dir = write_tables(
        tmp_path,
        store_objects=[base_object | {"object_key": key} for key in keys],
        path_requests=[{"url": f"store://b/{pattern}"} for pattern in patterns],
    )
    expected = run_sql(load_statements()["resolve_wildcard_paths"], data_dir)
    assert 100 < sum(map(bool, expected["resolved_url"].to_pylist())) < len(patterns)
    assert_same_table(resolve_wildcard_paths(spark, data_dir).toArrow(), expected)
