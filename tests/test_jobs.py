"""End-to-end tests for the scheduled jobs, using an in-process fake of the weather API."""

import json
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from hourvane.cli import main
from hourvane.jobs import run_job
from hourvane.operators.landing import land_responses
from hourvane.operators.reports import landed_daily_stats, landed_monthly_peaks
from hourvane.plans.catalogue import get_plans
from hourvane.schemas import LANDING_KEY, LANDING_ROW
from hourvane.settings import DEFAULT_SETTINGS_FILE, SqlReport, Warehouse, load_settings
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.tables import read_catalog_files
from hourvane.sources.transport import HttpTransport
from tests.tables import (
    row_multiset,
    get_parquet_mtimes,
    epoch,
    create_dataframe,
    make_response,
)

JOB_ID = "2022-02-01 02:00:00 [*]/.."

TIMES = [
    "2022-01-31 22:00:00",
    "2022-01-31 23:00:00",
    "2022-02-01 00:00:00",
    "2022-02-01 01:00:00",
]


def make_hourly_elements(*temps):
    return [
        {"dt": epoch(time), "temp": temp} for time, temp in zip(TIMES, temps) if temp
    ]


# Covers a month boundary, two sites in one zone, duplicate and missing readings, and an API error.
API_RESPONSES = [
    make_response("A", *make_hourly_elements(290, 288, 288, 287), lat=1),
    make_response("A", *make_hourly_elements(290), lat=1),
    make_response("B", *make_hourly_elements(None, 284, 292), lat=2),
    make_response("B", *make_hourly_elements(None, 292, 287), lat=3),
    make_response("C", *make_hourly_elements(None, 275, "n/a"), lat=4),
    {"body": '{"message": "request refused"}'},
]


@pytest.fixture
def catalogs(spark, tmp_path):
    places = {
        f"City {n}": {"Position": {"Latitude": n, "Longitude": 0.0001}}
        for n in range(6)
    }
    catalog_dir = tmp_path / "catalogs"
    catalog_dir.mkdir()
    (catalog_dir / "places.json").write_text(json.dumps(places, indent=2))
    (catalog_dir / "cut.json").write_text(json.dumps(places)[:-1])
    return read_catalog_files(spark, str(catalog_dir))


def make_fake_transport(**options) -> HttpTransport:
    bodies = [response["body"] for response in API_RESPONSES]

    def fake_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        return (
            (200, bodies[int(float(query["lat"]))])
            if query["lon"] == "0.0001"
            else (400, "")
        )

    return HttpTransport(get=fake_get, pause_seconds=0, **options)


def test_ingest_with_site_key_publishes_both_reports(spark, tmp_path, catalogs):
    conf_dir = Path(shutil.copytree(DEFAULT_SETTINGS_FILE.parent, tmp_path / "conf"))
    settings = load_settings("prod", conf_dir / "settings.toml")
    for file, entry in [
        (settings.attributes_file, {"AttributeName": "lat", "AttributeType": "N"}),
        (settings.key_file, {"AttributeName": "lat", "KeyType": "RANGE"}),
    ]:
        file.write_text(json.dumps([*json.loads(file.read_text()), entry]))
    warehouse = Warehouse(str(tmp_path / "warehouse"), settings)

    table = run_job(spark, "create", warehouse)
    job_args = {
        "job_id": JOB_ID,
        "catalogs": catalogs,
        "days": 2,
        "transport": make_fake_transport(),
    }
    published = run_job(spark, "ingest", warehouse, **job_args)

    assert table.read().count() == 10
    assert sorted(row_multiset(published["monthly_peaks"]).elements()) == [
        (TIMES[0], "A", 290),
        (TIMES[1], "B", 292),
        (TIMES[1], "C", 275),
        (TIMES[2], "A", 288),
        (TIMES[2], "B", 292),
    ]
    assert sorted(row_multiset(published["daily_stats"]).elements()) == [
        ("2022-01-31", 285.8, 275, "B", "C"),
        ("2022-02-01", 288.5, 287, "B", "A"),
    ]
    for kind, reasons in {
        "catalogs": {("malformed",): 1},
        "rows": {("no_hourly",): 2},
    }.items():
        assert (
            row_multiset(
                spark.read.parquet(warehouse.quarantine(kind, JOB_ID)), "reason"
            )
            == reasons
        )


def test_ingest_rerun_is_idempotent_and_skips_fetch(spark, warehouse, catalogs):
    def fail_on_fetch(requests):
        raise AssertionError("a rerun must not fetch")

    run_job(spark, "create", warehouse)
    job_args = {"job_id": JOB_ID, "catalogs": catalogs}
    first_run = run_job(
        spark, "ingest", warehouse, transport=make_fake_transport(), **job_args
    )
    stats = row_multiset(first_run["daily_stats"])
    mtimes = get_parquet_mtimes(warehouse.landing)
    rerun = run_job(spark, "ingest", warehouse, transport=fail_on_fetch, **job_args)
    assert get_parquet_mtimes(warehouse.landing) == mtimes
    assert row_multiset(rerun["daily_stats"]) == stats


def test_as_written_reports_include_rows_rejected_by_landing(spark, warehouse):
    table = run_job(spark, "create", warehouse)
    responses_df = create_dataframe(spark, "api_responses", API_RESPONSES)
    exported = run_job(
        spark, "ingest-as-written", warehouse, job_id=JOB_ID, answers=responses_df
    )

    assert list(row_multiset(table.read(), *LANDING_KEY).values()) == [1] * 8
    assert row_multiset(exported["monthly_peaks_as_written"]) == {
        (TIMES[0], "A", 290): 1,
        (TIMES[1], "A", 288): 1,
        (TIMES[2], "A", 288): 1,
        (TIMES[1], "B", 292): 2,
        (TIMES[2], "B", 292): 2,
        (TIMES[1], "C", 275): 1,
    }
    assert row_multiset(
        exported["daily_stats_as_written"].filter("min_loc <> 'A'")
    ) == {
        (TIMES[1], 288, 284, "B", "B"): 2,
        (TIMES[2], 289.5, 287, "B", "B"): 2,
        (TIMES[1], 275, 275, "C", "C"): 1,
        (TIMES[2], None, None, "C", "C"): 1,
    }
    assert (
        len(
            list(
                Path(warehouse.report("daily_stats_as_written")).glob("locationtime=*")
            )
        )
        == 4
    )


def test_failed_requests_are_retried_and_quarantined_without_api_key(
    spark, warehouse, catalogs
):
    called_urls = []

    def flaky_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        called_urls.append(url)
        if query["lat"] == "0.0":
            raise TimeoutError(url)
        if query["lat"] == "1.0":
            return 404, f"asked {called_urls.count(url)} time"
        return (
            (200, "{}")
            if called_urls.count(url) == 3 and query["appid"]
            else (429, "slow down")
        )

    # Any environment variable that is always set on executors can supply the dummy API key.
    transport = HttpTransport("PYTHONHASHSEED", get=flaky_get, pause_seconds=0)
    job_args = {
        "job_id": JOB_ID,
        "catalogs": catalogs,
        "days": 1,
        "transport": transport,
    }
    responses_df = run_job(spark, "fetch", warehouse, **job_args)

    expected = {(None, None): 1, (404, "asked 1 time"): 1, (200, "{}"): 4}
    assert row_multiset(responses_df, "http_status", "body") == expected
    failed_df = spark.read.parquet(warehouse.quarantine("requests", JOB_ID))
    assert row_multiset(failed_df, "reason") == {("no_answer",): 1, ("http_error",): 1}
    assert "appid" not in str(responses_df.collect() + failed_df.collect())
    with pytest.raises(ConnectionError, match="2 of 6 requests failed"):
        run_job(spark, "fetch", warehouse, max_failed_share=0.25, **job_args)


def test_retry_after_outage_refetches_only_failed_requests(spark, warehouse, catalogs):
    def simulate_outage(url, timeout):
        return (200, "first") if "lat=0.0" in url else (503, "")

    job_args = {
        "job_id": JOB_ID,
        "catalogs": catalogs,
        "days": 3,
        "max_failed_share": 0.5,
    }
    with pytest.raises(ConnectionError, match="15 of 18"):
        failing_transport = HttpTransport(get=simulate_outage, pause_seconds=0)
        run_job(spark, "fetch", warehouse, transport=failing_transport, **job_args)
    healthy_transport = HttpTransport(get=lambda url, timeout: (200, "second"))
    responses_df = run_job(
        spark, "fetch", warehouse, transport=healthy_transport, **job_args
    )
    assert row_multiset(responses_df, "body") == {("first",): 3, ("second",): 15}

    # Response IDs are contiguous per site, so sites sort in the same order for every day.
    sites = [row.req_lat for row in responses_df.orderBy("response_id").collect()]
    assert sites == [site for site in sites[::3] for _ in range(3)]


def test_ingest_republishes_only_changed_months(spark, warehouse):
    def make_responses_df(*times):
        hourly = [{"dt": epoch(time), "temp": 280 + int(time[-2:])} for time in times]
        return create_dataframe(spark, "api_responses", [make_response("A", *hourly)])

    def get_january_mtimes():
        mtimes = get_parquet_mtimes(f"{warehouse.root}/reports")
        return {
            path: mtime for path, mtime in mtimes.items() if "month_of_year=01" in path
        }

    table = run_job(spark, "create", warehouse)
    run_job(
        spark,
        "ingest",
        warehouse,
        job_id="1",
        answers=make_responses_df("2024-01-01", "2024-02-01"),
    )
    mtimes_before = get_january_mtimes()
    # Simulate a run interrupted after landing but before publishing.
    land_responses(
        make_responses_df("2024-02-09"), table, warehouse.quarantine("rows", "2")
    )
    overlapping_df = make_responses_df("2024-01-01", "2024-03-01")
    published = run_job(spark, "ingest", warehouse, job_id="3", answers=overlapping_df)
    assert len(mtimes_before) == 2 and get_january_mtimes() == mtimes_before
    assert row_multiset(published["monthly_peaks"]) == row_multiset(
        landed_monthly_peaks(table.read())
    )
    assert row_multiset(published["daily_stats"]) == row_multiset(
        landed_daily_stats(table.read())
    )


def test_all_fields_option_ingests_nested_and_string_fields(spark, warehouse):
    hourly = [
        {"dt": 0, "snow": {"1h": 0.4}, "alerts": [{"tag": "ice"}], "night": True},
        {"dt": 1},
    ]
    duplicate_key_response = make_response("A", {"dt": 0, "unseen": 1})
    responses_df = create_dataframe(
        spark, "api_responses", [make_response("A", *hourly), duplicate_key_response]
    )
    run_job(spark, "create", warehouse)
    run_job(
        spark, "ingest", warehouse, job_id=JOB_ID, answers=responses_df, all_fields=True
    )
    new_fields_df = KeyedTable.open(spark, warehouse.landing).read().drop(*LANDING_ROW)
    assert new_fields_df.columns == ["alerts_tag", "night", "snow1h"]
    assert row_multiset(new_fields_df) == {
        ("ice", "true", 0.4): 1,
        (None, None, None): 1,
    }


def test_put_update_and_get_rows_by_key(spark, warehouse, tmp_path):
    def run_cli_job(job, requests_df):
        requests_df.write.parquet(f"{tmp_path}/{job}")
        cli_args = ["--warehouse", warehouse.root, "--requests", f"{tmp_path}/{job}"]
        main([job, *cli_args, "--job-id", JOB_ID])

    def refresh_peak_dates():
        return row_multiset(
            run_job(spark, "refresh", warehouse)["monthly_peaks"], "date"
        )

    run_job(spark, "create", warehouse)
    base_row = {"timezoneloc": "A", "issued_at": datetime(2024, 1, 1), "temp": 280.0}
    january, february = (
        base_row | {"locationtime": time} for time in (TIMES[0], TIMES[2])
    )
    run_cli_job(
        "put",
        create_dataframe(spark, "item_puts", [january, february]).withColumn(
            "uvi", lit(3.0)
        ),
    )
    assert refresh_peak_dates() == {(TIMES[0],): 1, (TIMES[2],): 1}
    updates = [
        january | {"field_name": "temp"},
        february | {"field_name": "uvi", "new_value": 4.0},
    ]
    run_cli_job("update", create_dataframe(spark, "field_updates", updates))
    assert refresh_peak_dates() == {(TIMES[2],): 1}

    # This deliberately corrupt file fails the lookup unless the January partition is pruned.
    next(Path(warehouse.landing).glob("*=2022-01")).joinpath(
        "part-broken.parquet"
    ).write_text("x")
    run_cli_job(
        "get",
        create_dataframe(
            spark, "key_lookups", [february, february | {"timezoneloc": "B"}]
        ),
    )
    lookups_df = spark.read.parquet(warehouse.lookups(JOB_ID))
    assert row_multiset(lookups_df, "found", "temp", "uvi") == {
        (True, 280, 4): 1,
        (False, None, None): 1,
    }


def test_list_store_reports_committed_datasets(spark, warehouse, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/store/exports/done")
    main(["list-store", "--warehouse", warehouse.root, f"main={tmp_path}/store"])
    (dataset,) = spark.read.parquet(warehouse.report("committed_datasets")).collect()
    assert dataset.bucket_name == "main" and "exports/done" in str(dataset)


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    table = run_job(spark, "create", warehouse)
    for time in TIMES:
        table.append(
            create_dataframe(
                spark, "landed_hours", [{"locationtime": time, "timezoneloc": "A"}]
            )
        )
    main(["compact", "--warehouse", warehouse.root, "2022-01"])
    assert len(get_parquet_mtimes(warehouse.landing)) == 3
    assert sorted(row.locationtime for row in table.read().collect()) == TIMES


def test_invalid_arguments_and_missing_table_raise_errors(spark, warehouse, catalogs):
    with pytest.raises(ValueError, match="unknown job"):
        run_job(spark, "dance", warehouse)
    with pytest.raises(ValueError, match="unknown environment"):
        load_settings("staging")
    with pytest.raises(ValueError, match="1 to 5 days"):
        run_job(spark, "fetch", warehouse, job_id=JOB_ID, catalogs=catalogs, days=6)
    with pytest.raises(FileNotFoundError, match="no keyed table"):
        run_job(spark, "ingest", warehouse, job_id=JOB_ID, catalogs=catalogs)


def test_custom_report_runs_from_sql_file(spark, warehouse, tmp_path):
    sql_file = tmp_path / "mine.sql"
    settings = replace(warehouse.settings, reports={"mine": SqlReport(sql_file, [])})

    def run_report():
        custom_warehouse = replace(warehouse, settings=settings)
        return run_job(
            spark, "report", custom_warehouse, name="mine", observations=spark.range(4)
        )

    with pytest.raises(FileNotFoundError):
        run_report()
    sql_file.write_text(
        "SELECT sum(id) AS total -- a comment {\nFROM\ndf; -- the end\n"
    )
    assert row_multiset(run_report()) == {(6,): 1}
    sql_file.write_text("SELECT nothing FROM df")
    with pytest.raises(AnalysisException):
        run_report()
    assert row_multiset(spark.read.parquet(warehouse.report("mine"))) == {(6,): 1}


def test_cli_replays_recorded_runs(spark, sample_dir, tmp_path):
    cli_args = ["--warehouse", str(tmp_path), "--env", "prod"]
    main(["create", *cli_args])
    main(
        [
            "ingest",
            *cli_args,
            "--job-id",
            JOB_ID,
            "--recorded",
            sample_dir,
            "--new-fields",
        ]
    )
    main(["report", *cli_args, "conditions_by_month"])
    landed_df = (
        KeyedTable.open(spark, f"{tmp_path}/landing")
        .read()
        .filter("weather_main IS NOT NULL")
    )
    conditions_df = spark.read.parquet(f"{tmp_path}/reports/conditions_by_month")
    assert sum(row.n_rows for row in conditions_df.collect()) == landed_df.count() > 0
    assert len(landed_df.columns) > len(LANDING_ROW)


def test_cli_lists_and_runs_plans(spark, sample_dir, tmp_path, capsys):
    main(["plans"])
    assert "record_highs" in capsys.readouterr().out
    for name in ("record_highs", "publish_monthly_peaks"):
        main(["plan", name, "--data", sample_dir, "--out", str(tmp_path)])
        assert not spark.read.parquet(f"{tmp_path}/results/{name}").isEmpty()
    assert get_parquet_mtimes(f"{tmp_path}/reports/monthly_peaks")


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_plans() if f"| `{name}` |" not in readme] == []
