"""Tests for publishing, scanning and archiving Parquet datasets."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, current_timestamp

from hourvane.operators.listing import committed_datasets
from hourvane.session import run_concurrently
from hourvane.sources import datasets, exports, filesystem
from hourvane.sources.archive import archive_responses, read_archive
from hourvane.sources.monthly import publish_by_month, republish_months
from hourvane.sources.object_store import list_objects
from hourvane.sources.scratch import (
    materialize,
    run_in_stages,
    create_scratch_folder,
    scratch_scope,
)
from tests.tables import row_multiset, get_parquet_mtimes, create_dataframe


def create_days_df(spark, *days):
    return spark.createDataFrame([(day,) for day in days], "day string")


def test_publish_replaces_stale_partitions_and_writes_success_marker(spark, tmp_path):
    path = str(tmp_path)
    publish_by_month(create_days_df(spark, "2023-01-05", "2024-02-01"), path, "day")
    assert row_multiset(
        publish_by_month(create_days_df(spark, "2024-02-09"), path, "day")
    ) == {("2024-02-09",): 1}
    assert [str(Path(name).parent) for name in get_parquet_mtimes(path)] == [
        "year=2024/month_of_year=02"
    ]
    assert datasets.is_committed(spark, path)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    publish_by_month(create_days_df(spark, "2023-01-05"), path, "day")
    failing_df = create_days_df(spark, "2024-02-09").filter(
        assert_true(col("day") == "").isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        publish_by_month(failing_df, path, "day")
    assert datasets.is_committed(spark, path)
    assert row_multiset(spark.read.parquet(path), "day") == {("2023-01-05",): 1}


def test_republish_does_not_rewrite_other_month_partitions(spark, tmp_path):
    path = str(tmp_path)
    publish_by_month(create_days_df(spark, "2023-01-05", "2024-02-01"), path, "day")
    mtimes_before = get_parquet_mtimes(f"{path}/year=2023")
    df = republish_months(create_days_df(spark, "2024-02-09"), path, "day")
    assert row_multiset(df) == {("2023-01-05",): 1, ("2024-02-09",): 1}
    assert get_parquet_mtimes(f"{path}/year=2023") == mtimes_before
    assert datasets.is_committed(spark, path)


def test_publish_does_not_overwrite_non_dataset_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            datasets.publish(create_days_df(spark, "x"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_exports_are_selected_by_glob_or_success_marker(spark, tmp_path):
    for reading_id, name in enumerate(["1-abc", "2 é+%3A[x]-abc", "3-xyz"]):
        reading = {"reading_id": reading_id, "dt": 0, "temp": 280.0}
        create_dataframe(spark, "hourly_readings", [reading]).write.parquet(
            str(tmp_path / name)
        )
    (tmp_path / "1-abc" / datasets.SUCCESS_MARKER).unlink()

    matched_df = exports.describe_exports(spark, str(tmp_path), "*-abc")
    assert sorted(row_multiset(matched_df, "scan", "folder", "min_reading_id")) == [
        ("committed", "2 é+%3A[x]-abc", 1),
        ("committed", "3-xyz", 2),
        ("first", "1-abc", 0),
        ("glob", "1-abc", 0),
        ("glob", "2 é+%3A[x]-abc", 1),
    ]
    unmatched_df = exports.describe_exports(spark, str(tmp_path), "*-none")
    assert row_multiset(unmatched_df, "scan") == {("committed",): 2}


def test_listing_includes_markers_and_empty_files(spark, tmp_path):
    sizes = {
        "top": 1,
        "a é/_SUCCESS": 0,
        "a é/m=1/part": 3,
        "a é/m=2/part": 0,
        "open/part": 2,
    }
    for key, size in sizes.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(bytes(size))
    (tmp_path / "vacant").mkdir()
    objects_df = list_objects(spark, {"local": tmp_path.as_uri()})
    assert row_multiset(objects_df, "object_key", "size_bytes") == dict.fromkeys(
        sizes.items(), 1
    )
    assert row_multiset(committed_datasets(objects_df).drop("n_newer")) == {
        ("local", "a é", 2, 3): 1
    }


def test_schema_drift_is_resolved_by_column_name(spark, tmp_path):
    spark.createDataFrame([(0, 280.0)], "dt long, temp double").write.parquet(
        f"{tmp_path}/a"
    )
    spark.createDataFrame([(3.0, 1)], "wind_speed double, dt long").write.parquet(
        f"{tmp_path}/b"
    )
    coverage_df = exports.compute_daily_column_coverage(spark, str(tmp_path))
    assert row_multiset(coverage_df) == {
        (date(1970, 1, 1), 2, 0, 1, 1, 0, 280.0, 3.0): 1
    }


def test_archive_overwrites_only_affected_day_partition(spark, tmp_path):
    root = str(tmp_path)
    year_end = datetime(2023, 12, 31, 23, 59)
    new_year = datetime(2024, 1, 1)
    rows = [
        {"received_at": year_end, "body": body} for body in (None, "", "two\nlines")
    ]
    archive_responses(
        create_dataframe(spark, "api_responses", [*rows, {"received_at": new_year}]),
        root,
    )
    mtimes_before = get_parquet_mtimes(f"{root}/2023/12/31")

    archive_responses(
        create_dataframe(
            spark, "api_responses", [{"received_at": new_year, "body": "x"}]
        ),
        root,
    )
    assert mtimes_before and get_parquet_mtimes(f"{root}/2023/12/31") == mtimes_before
    assert row_multiset(read_archive(spark, root), "day_label", "body") == {
        ("2023/12/31", None): 1,
        ("2023/12/31", ""): 1,
        ("2023/12/31", "two\nlines"): 1,
        ("2024/01/01", "x"): 1,
    }


def test_archive_writes_new_and_existing_partitions_together(spark, tmp_path):
    def archive_days(days: list[int], body: str) -> None:
        rows = [{"received_at": datetime(2024, 1, day), "body": body} for day in days]
        archive_responses(create_dataframe(spark, "api_responses", rows), str(tmp_path))

    archive_days([1, 2], "first")
    archive_days([1, 2, 3], "second")
    days = ["2024/01/01", "2024/01/02", "2024/01/03"]
    actual = row_multiset(read_archive(spark, str(tmp_path)), "day_label", "body")
    assert actual == {(day, "second"): 1 for day in days}
    assert all((tmp_path / day / "_SUCCESS").exists() for day in days)
    assert [entry.name for entry in tmp_path.iterdir()] == ["2024"]


def test_materialized_dataframe_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).select(current_timestamp()).toDF("at"), "test"
    )
    assert row_multiset(materialized_df) == row_multiset(materialized_df)


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test")
        )
        assert filesystem.exists(spark, scoped_dir)
    assert filesystem.exists(spark, unscoped_dir) and not filesystem.exists(
        spark, scoped_dir
    )


def test_run_in_stages_deletes_only_intermediate_files(spark):
    def double_ids(df):
        doubled_df = materialize(df.select((col("id") * 2).alias("id")), "helper")
        files_read.extend(df.inputFiles() + doubled_df.inputFiles())
        return doubled_df

    files_read = []
    input_df = materialize(spark.range(3), "given")
    result_df = run_in_stages(input_df, [("doubled", double_ids)] * 3)
    assert row_multiset(result_df) == {(0,): 1, (8,): 1, (16,): 1}
    assert {path for path in files_read if filesystem.exists(spark, path)} == set(
        input_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
