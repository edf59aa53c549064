"""Tests for streaming jobs under failures, batch replay and out-of-order data."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hourvane.plans import streams
from hourvane.plans.sql import load_statements
from hourvane.schemas import TABLE_SCHEMAS, struct_of
from hourvane.sources.keyed_table import PERIOD_COLUMN, KeyedTable
from hourvane.sources.tables import read_readings
from hourvane.streaming import dedup, files, reports
from hourvane.streaming.runs import RUN_SALTS, match_responses, compute_run_progress
from tests.comparison import assert_same_table, run_sql
from tests.tables import row_multiset, get_parquet_mtimes, epoch, create_dataframe


class FileStreamSource:
    """An input directory that tests append rows to, and the file stream that reads it."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.spark = spark
        self.path = base_dir / table
        self.table = table
        self.path.mkdir()
        self.stream = files.read_file_stream(
            spark, str(self.path), struct_of(TABLE_SCHEMAS[table])
        )

    def drop(self, *rows: dict) -> None:
        create_dataframe(self.spark, self.table, list(rows)).write.parquet(
            str(self.path), mode="append"
        )


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_land_responses,
        streams.stream_upserts,
        streams.stream_distinct_readings,
        streams.stream_daily_stats,
        streams.stream_monthly_peaks,
        streams.stream_latest_conditions,
        streams.stream_frost_spells,
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, plan):
    plan(spark, awkward_dir, str(tmp_path))
    # Delete the last commit file so Spark treats that batch as incomplete and replays it.
    (commit_file,) = tmp_path.glob(f"*/checkpoint/commits/{files.NUM_BATCHES - 1}")
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
    result = plan(spark, awkward_dir, str(tmp_path)).toArrow()
    assert commit_file.exists()
    assert_same_table(result, run_sql(load_statements()[plan.__name__], awkward_dir))


def test_frost_spells_handle_out_of_order_data_and_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_append(table, rows):
        raise OSError("the cluster went away")

    readings_df = read_readings(spark, awkward_dir)
    feed = files.Feed.of(
        readings_df, F.hash("reading_id"), f"{tmp_path}/feed", instalments=4
    )
    writer = reports.maintain_frost_spells(
        feed.stream(), f"{tmp_path}/spells", f"{tmp_path}/state"
    )
    feed.deliver(3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(KeyedTable, "append", fail_append)
        files.run_available_now(writer, f"{tmp_path}/checkpoint")
    files.replay(writer, [feed], f"{tmp_path}/checkpoint")

    spells_df = (
        KeyedTable.open(spark, f"{tmp_path}/spells")
        .read()
        .drop("start_day", "batch_id")
    )
    assert_same_table(
        spells_df.toArrow(),
        run_sql(load_statements()["stream_frost_spells"], awkward_dir),
    )


def test_late_reading_merges_frost_spells_across_month_boundary(spark, tmp_path):
    def process_batch(*timestamps):
        source.drop(
            *[
                {"lat": 1.0, "lon": 1.0, "dt": epoch(ts), "temp": 270.0}
                for ts in timestamps
            ]
        )
        files.run_available_now(writer, f"{tmp_path}/checkpoint")
        return row_multiset(
            KeyedTable.open(spark, f"{tmp_path}/spells").read(), "n_times"
        )

    source = FileStreamSource(spark, tmp_path, "hourly_readings")
    writer = reports.maintain_frost_spells(
        source.stream, f"{tmp_path}/spells", f"{tmp_path}/state"
    )
    assert process_batch(
        "2023-12-01 00:00", "2024-01-31 22:00", "2024-02-01 02:00"
    ) == {(1,): 3}
    december_mtimes = get_parquet_mtimes(f"{tmp_path}/spells/{PERIOD_COLUMN}=2023-12")
    assert process_batch("2024-02-01 00:00") == {(1,): 1, (3,): 1}
    assert process_batch("2023-02-01 00:00", "2024-02-01 04:00") == {(1,): 2, (4,): 1}
    assert (
        december_mtimes
        and get_parquet_mtimes(f"{tmp_path}/spells/{PERIOD_COLUMN}=2023-12")
        == december_mtimes
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        files.run_available_now(writer, f"{tmp_path}/new_checkpoint")


def test_deduplication_quarantines_late_rows_and_skips_data_outside_lookback(
    spark, tmp_path
):
    def make_reading(event_time, arrival_time, lat=0.0):
        return {
            "dt": epoch(event_time),
            "arrived_at": datetime.fromisoformat(arrival_time),
            "lat": lat,
        }

    def process_batch(*rows):
        source.drop(*rows)
        files.run_available_now(writer, f"{tmp_path}/checkpoint")

    source = FileStreamSource(spark, tmp_path, "hourly_readings")
    table = dedup.open_readings_table(spark, f"{tmp_path}/distinct")
    writer = dedup.write_distinct_readings(source.stream, table, f"{tmp_path}/late")
    process_batch(
        make_reading("2024-01-01", "2024-01-01"),
        make_reading("2030-01-01", "2024-01-06"),
    )
    process_batch(
        make_reading("2024-01-01", "2024-01-06", lat=-0.0),
        make_reading("2024-01-02", "2024-01-06"),
    )

    # Add a corrupt file so the next batch fails if it scans the January partition.
    corrupt_file = Path(table.path, f"{PERIOD_COLUMN}=2024-01", "part-broken.parquet")
    corrupt_file.write_text("not Parquet")
    process_batch(
        make_reading("2024-01-01", "2024-01-06 00:00:01"),
        make_reading("2030-01-01", "2024-03-01"),
    )
    corrupt_file.unlink()

    expected = [(epoch(day),) for day in ("2024-01-01", "2024-01-02", "2030-01-01")]
    assert row_multiset(table.read(), "dt") == dict.fromkeys(expected, 1)
    assert row_multiset(spark.read.parquet(f"{tmp_path}/late"), "dt") == {
        expected[0]: 1
    }


def test_uses_rocksdb_state_store_even_for_small_state(spark, awkward_dir, tmp_path):
    result = streams.stream_run_progress(spark, awkward_dir, str(tmp_path)).toArrow()
    assert any(tmp_path.rglob("*.changelog"))
    assert_same_table(
        result, run_sql(load_statements()["stream_run_progress"], awkward_dir)
    )


def test_stream_join_buffers_responses_for_late_run_then_evicts_state(spark, tmp_path):
    start = datetime(2024, 3, 10, 2, 30)
    runs, responses = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("ingest_runs", "api_responses")
    )
    joined_df = match_responses(runs.stream, responses.stream)
    writer = joined_df.writeStream.option("path", f"{tmp_path}/out")

    runs.drop({"run_id": 2, "started_at": start - timedelta(days=1)})
    responses.drop(
        *[{"received_at": start + timedelta(hours=hours)} for hours in (0, 1, 2, 500)]
    )
    files.run_available_now(writer, f"{tmp_path}/checkpoint")
    runs.drop({"run_id": 1, "started_at": start})
    files.run_available_now(writer, f"{tmp_path}/checkpoint")

    progress_df = compute_run_progress(spark.read.parquet(f"{tmp_path}/out"))
    assert row_multiset(progress_df) == {(1, 2, 2, 2): 1, (2, 0, 0, None): 1}

    next_year = start + timedelta(days=365)
    runs.drop({"run_id": 3, "started_at": next_year})
    responses.drop({"response_id": 9, "run_id": 3, "received_at": next_year})
    (join_state,) = files.run_available_now(
        writer, f"{tmp_path}/checkpoint"
    ).lastProgress.stateOperators
    assert join_state.numRowsTotal == RUN_SALTS + 1


def test_late_response_within_watermark_delay_is_counted(spark, tmp_path):
    start = datetime(2024, 3, 1)
    runs, responses = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("ingest_runs", "api_responses")
    )
    joined_df = match_responses(runs.stream, responses.stream, delay=6 * 3600)
    writer = joined_df.writeStream.option("path", f"{tmp_path}/out")
    for response_id, hours in enumerate([0, 4, 5, 0]):
        event_time = start + timedelta(hours=hours)
        runs.drop({"run_id": hours, "started_at": event_time})
        responses.drop(
            {"response_id": response_id, "run_id": hours, "received_at": event_time}
        )
        files.run_available_now(writer, f"{tmp_path}/checkpoint")
    assert (0, 2, 2, 3) in row_multiset(
        compute_run_progress(spark.read.parquet(f"{tmp_path}/out"))
    )
