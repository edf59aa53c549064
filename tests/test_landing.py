"""Tests for landing table loads and edits: idempotency, restarts, batching and quarantine."""

import json
from collections import defaultdict
from datetime import datetime
from operator import itemgetter
from random import Random

import pyarrow.compute as pc
import pytest

from hourvane.jobs import run_job
from hourvane.operators import batches
from hourvane.operators.increments import IncrementalLoad
from hourvane.plans import edits, landing, reports, responses, streams
from hourvane.plans.sql import load_subquery
from hourvane.schemas import LANDING_KEY, LONG, TABLE_SCHEMAS, TEXT
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_table
from tests.comparison import assert_same_table, run_sql
from tests.tables import (
    row_multiset,
    get_parquet_mtimes,
    epoch,
    create_dataframe,
    make_response,
    write_tables,
)


def read_stored_table(spark, path):
    return KeyedTable.open(spark, path).read().toArrow()


@pytest.mark.parametrize(
    ("plan", "tables"),
    [
        (landing.land_new_fields, ["landing_dev"]),
        (landing.resume_ingestion, ["landing_dev", "increments/ledger"]),
        (landing.replay_write_tokens, ["applied_readings", "token_ledger"]),
        (landing.backfill_by_site, ["landing_by_site"]),
        (edits.upsert_by_key, ["landing_dev"]),
        (edits.update_field_by_key, ["landing_dev"]),
        (edits.apply_edit_log, ["landing_dev"]),
    ],
)
def test_plan_is_idempotent(spark, awkward_dir, tmp_path, plan, tables):
    plan(spark, awkward_dir, str(tmp_path))
    snapshots = [read_stored_table(spark, f"{tmp_path}/{name}") for name in tables]
    plan(spark, awkward_dir, str(tmp_path))
    for name, expected in zip(tables, snapshots):
        assert expected.num_rows
        assert_same_table(read_stored_table(spark, f"{tmp_path}/{name}"), expected)


def apply_batches_sequentially(keys_by_batch, existing_keys):
    """Apply batches of keys in order and return their outcomes. Mutates `existing_keys`."""
    outcomes = {}
    for batch_id, keys in sorted(keys_by_batch.items()):
        if not all(all(key) for key in keys):
            outcome = "bad_key"
        elif len(set(keys)) < len(keys):
            outcome = "repeated_key"
        elif existing_keys.intersection(keys):
            outcome = "conflict"
        else:
            outcome = "committed"
            existing_keys.update(keys)
        outcomes[(*batch_id, len(keys), outcome)] = 1
    return outcomes


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_atomic_batches_match_sequential_load(spark, request, warehouse, tables):
    data_dir = request.getfixturevalue(tables)
    elements = run_sql(load_subquery("elements"), data_dir).filter(
        pc.field("dt").is_valid()
    )
    rows_by_run = defaultdict(dict)
    for row in sorted(elements.to_pylist(), key=itemgetter("response_id", "position")):
        key = (row["locationtime"], row["timezoneloc"])
        rows_by_run[row["run_id"]].setdefault(
            (key, row["lat"], row["lon"], row["temp"]), key
        )
    keys_by_batch = {
        (run_id, start // 25): list(rows.values())[start : start + 25]
        for run_id, rows in rows_by_run.items()
        for start in range(0, len(rows), 25)
    }
    existing_keys = set(
        row_multiset(read_table(spark, data_dir, "landed_hours"), *LANDING_KEY)
    )

    expected = apply_batches_sequentially(keys_by_batch, existing_keys)
    assert (
        row_multiset(landing.land_in_atomic_batches(spark, data_dir, warehouse.root))
        == expected
    )
    table = KeyedTable.open(spark, warehouse.landing)
    assert row_multiset(table.read(), *LANDING_KEY) == dict.fromkeys(existing_keys, 1)
    quarantined_df = spark.read.parquet(f"{warehouse.root}/quarantine/batches")
    assert quarantined_df.count() == sum(
        n for *_, n, outcome in expected if outcome != "committed"
    )


def test_aborted_batch_does_not_block_later_batches(spark):
    rng = Random(3)
    chained_batches = {(n,): [(f"c{n}",), (f"c{n + 1}",)] for n in range(7)}
    random_batches = {
        (n,): [(f"t{rng.randrange(60)}",) for _ in range(3)] for n in range(10, 90)
    }
    keys_by_batch = (
        chained_batches
        | random_batches
        | {(-1,): [("c0",), ("",)], (-2,): [("c0",), (None,)]}
    )
    rows = [
        (*batch_id, *key) for batch_id, keys in keys_by_batch.items() for key in keys
    ]
    batches_df = spark.createDataFrame(rows, "n int, k string")
    existing_keys_df = spark.createDataFrame([("t1",)], "k string")
    outcomes_df = batches.resolve_batch_outcomes(
        batches_df, ["n"], ["k"], existing_keys_df
    )
    assert row_multiset(outcomes_df) == apply_batches_sequentially(
        keys_by_batch, {("t1",)}
    )


def test_token_ledger_takes_precedence_over_later_loads(spark, tmp_path):
    columns = {"reading_id": LONG, "token": TEXT}
    table = KeyedTable.create(spark, f"{tmp_path}/rows", columns, ["reading_id"])
    ledger = KeyedTable.create(
        spark, f"{tmp_path}/ledger", batches.TOKEN_LEDGER_SCHEMA, ["token"]
    )

    def run_load(load_id, values, column="temp"):
        rows = [
            {"reading_id": load_id * 10 + n, "load_id": load_id, "dt": n, column: value}
            for n, value in enumerate(values)
        ]
        outcomes_df = batches.load_with_tokens(
            create_dataframe(spark, "hourly_readings", rows), table, ledger, 2
        )
        return sorted(row_multiset(outcomes_df, "token", "outcome"))

    nan = float("nan")
    assert run_load(5, [nan, 0.0, None, 2.0]) == [
        ("job_0", "applied"),
        ("job_1", "applied"),
    ]
    assert run_load(1, [nan, -0.0, nan, 2.0, 3.0]) == [
        ("job_0", "replayed"),
        ("job_1", "mismatch"),
        ("job_2", "applied"),
    ]
    assert run_load(7, [nan, 0.0], column="lon") == [("job_0", "mismatch")]
    assert sorted(row.reading_id for row in table.read().collect()) == [
        14,
        50,
        51,
        52,
        53,
    ]


def test_restart_skips_checkpointed_days_and_reprocesses_interrupted_day(
    spark, warehouse
):
    def make_daily_response(day, *hours):
        hourly = [{"dt": hour * 3600, "temp": day} for hour in hours]
        return make_response("A", *hourly, received_at=datetime(2024, 1, day))

    responses_df = create_dataframe(
        spark,
        "api_responses",
        [
            make_daily_response(3, 2, 3),
            make_daily_response(2, 1, 2),
            make_daily_response(1, 1),
        ],
    )
    load = IncrementalLoad.open(
        run_job(spark, "create", warehouse), f"{warehouse.root}/progress"
    )
    days = load.pending_days(responses_df)
    staged = load.stage(responses_df, days)
    load.store(staged, days[0])
    load.record(days[0])
    load.store(staged, days[1])

    assert load.pending_days(responses_df) == days[1:]
    load.run(responses_df)
    assert load.pending_days(responses_df) == []
    assert row_multiset(load.table.read(), "dt", "temp") == {
        (3600, 1): 1,
        (7200, 2): 1,
        (10800, 3): 1,
    }


def test_rejected_edits_are_quarantined_with_reason(spark, warehouse, tmp_path):
    edit = {"issued_at": datetime(2024, 1, 1), "locationtime": "t", "timezoneloc": "A"}
    data_dir = write_tables(
        tmp_path,
        item_puts=[edit, edit | {"timezoneloc": ""}],
        field_updates=[
            edit,
            edit | {"field_name": "Temp"},
            edit | {"locationtime": None},
        ],
    )
    assert row_multiset(
        edits.apply_edit_log(spark, data_dir, warehouse.root), "n_edits"
    ) == {(1,): 1}
    reasons = {
        kind: row_multiset(
            spark.read.parquet(f"{warehouse.root}/quarantine/{kind}"), "reason"
        )
        for kind in ("puts", "updates")
    }
    assert reasons == {
        "puts": {("no_key",): 1},
        "updates": {("unknown_field",): 2, ("no_key",): 1},
    }


def test_quarantined_responses_preserve_body_and_verdict(spark, warehouse, tmp_path):
    rows = [
        make_response("A", {"dt": 1}),
        make_response("", {"dt": 1}),
        {"body": "<html>"},
    ]
    data_dir = write_tables(tmp_path, api_responses=rows)
    responses.quarantine_responses(spark, data_dir, warehouse.root)
    output_dir = f"{warehouse.root}/validated"
    assert row_multiset(
        spark.read.parquet(f"{output_dir}/status=accepted"), "response_id"
    ) == {(1,): 1}
    assert row_multiset(
        spark.read.parquet(f"{output_dir}/status=quarantined"), "body", "verdict"
    ) == {
        (rows[1]["body"], "no_zone"): 1,
        ("<html>", "malformed"): 1,
    }


def test_refresh_rewrites_only_months_with_new_rows(spark, warehouse, tmp_path):
    times = ["2024-01-01 00:00:00", "2024-02-01 00:00:00"]
    landed = [
        {"locationtime": time, "timezoneloc": "A", "temp": 270.0} for time in times
    ]
    incoming = [
        {"dt": epoch(times[0]), "temp": 300},
        {"dt": epoch(times[1]) + 3600, "temp": 280},
    ]
    data_dir = write_tables(tmp_path, landed_hours=landed)
    reports.refresh_touched_months(spark, data_dir, warehouse.root)
    january_partition = (
        f"{warehouse.report('monthly_peaks')}/year=2024/month_of_year=01"
    )
    mtimes_before = get_parquet_mtimes(january_partition)

    data_dir = write_tables(
        tmp_path, landed_hours=landed, api_responses=[make_response("A", *incoming)]
    )
    refreshed_df = reports.refresh_touched_months(spark, data_dir, warehouse.root)
    assert row_multiset(refreshed_df, "max_temperature", "rewritten") == {
        (270, False): 1,
        (280, True): 1,
    }
    assert mtimes_before and get_parquet_mtimes(january_partition) == mtimes_before


def test_backfill_key_is_configurable(spark, tmp_path):
    rows = [
        {"timezoneloc": "A", "lat": lat, "lon": 0.0, "dt": 0}
        for lat in (None, 1.0, 2.0)
    ]
    data_dir = write_tables(tmp_path, hourly_readings=rows)
    by_zone_df = landing.backfill_by_site(spark, data_dir, key=LANDING_KEY)
    assert row_multiset(by_zone_df, "reading_id", "n_offers") == {(1, 3): 1}


def test_items_are_encoded_with_decimals_and_explicit_nulls(spark, warehouse, tmp_path):
    reading = {"reading_id": 1, "dt": 0, "temp": 281.15, "lat": float("nan")}
    data_dir = write_tables(tmp_path, hourly_readings=[reading, reading])
    landing.encode_decimal_items(spark, data_dir, warehouse.root)
    (line,) = spark.read.text(f"{warehouse.root}/items").collect()
    item = json.loads(line.value, parse_float=str)
    assert list(item) == list(TABLE_SCHEMAS["hourly_readings"])
    assert (item["temp"], item["lat"], item["clouds"]) == ("281.1500000000", None, None)


def test_json_injection_into_parser_wrapper_is_rejected(spark, tmp_path):
    valid_body = make_response("A", {"dt": 1})["body"]
    # These suffixes deliberately make the body malformed.
    suffixes = [
        ",null]} <html>",
        ',null],"x":[1',
        f'],"values":[null,{valid_body}',
        f",{valid_body}",
        "]}",
    ]
    data_dir = write_tables(
        tmp_path, api_responses=[{"body": valid_body + suffix} for suffix in suffixes]
    )
    assert row_multiset(responses.quarantine_responses(spark, data_dir), "verdict") == {
        ("malformed",): 5
    }
    assert landing.land_new_hours(spark, data_dir).isEmpty()


def test_schema_evolution_handles_many_fields_and_internal_names(spark, warehouse):
    names = ["table_period", "_group_0", "new_numbers", *(f"f{n}" for n in range(1001))]
    values = {name: float(index) for index, name in enumerate(names)}
    responses_df = create_dataframe(
        spark, "api_responses", [make_response("A", {"dt": 1, **values})]
    )
    run_job(spark, "create", warehouse)
    run_job(
        spark, "ingest", warehouse, job_id="wide", answers=responses_df, new_fields=True
    )
    assert read_stored_table(spark, warehouse.landing).select(names).to_pylist() == [
        values
    ]


@pytest.mark.parametrize(
    ("plan", "reasons"),
    [
        (responses.normalize_responses, ["malformed", "no_dt"]),
        (streams.stream_land_responses, ["malformed", "no_dt", "no_key"]),
        (streams.stream_upserts, ["no_key"]),
        (landing.backfill_by_site, ["no_key", "no_key"]),
    ],
)
def test_rejected_rows_are_readable_from_quarantine(
    spark, warehouse, tmp_path, plan, reasons
):
    put = {"issued_at": datetime(2024, 1, 1), "locationtime": "t", "timezoneloc": "A"}
    reading = {"timezoneloc": "A", "lat": 1.0, "lon": 1.0, "dt": 0}
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            make_response("A", {"dt": 1}, {}),
            make_response("", {"dt": 1}),
            {"body": "<html>"},
        ],
        item_puts=[put, put | {"timezoneloc": None}],
        hourly_readings=[
            reading,
            reading | {"lat": None},
            reading | {"timezoneloc": ""},
        ],
    )
    plan(spark, data_dir, warehouse.root)
    quarantined_df = spark.read.parquet(
        f"{warehouse.root}/quarantine", recursiveFileLookup=True
    )
    assert sorted(row.reason for row in quarantined_df.collect()) == reasons
