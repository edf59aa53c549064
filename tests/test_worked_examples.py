"""Boundary tests for each rule, with hand-computed expected results."""

from datetime import date

import pytest

from hourvane.functions.clock import DAY, HOUR
from hourvane.plans import climate, edits, quality, reports
from tests.tables import row_multiset, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on readings (one site by default) and return the selected columns as sorted rows."""

    def run_plan(plan, readings, *columns):
        rows = [
            {"timezoneloc": "A", "lat": 1.0, "lon": 1.0} | reading
            for reading in readings
        ]
        result_df = plan(spark, write_tables(tmp_path, hourly_readings=rows))
        return sorted(row_multiset(result_df, *columns).elements())

    return run_plan


def make_hourly_readings(*values, measure="temp", **columns):
    """Build one reading per hour starting at the Unix epoch, skipping hours whose value is None."""
    hourly_values = (
        (hour, value) for hour, value in enumerate(values) if value is not None
    )
    return [
        {"dt": hour * HOUR, measure: float(value), **columns}
        for hour, value in hourly_values
    ]


def test_screening_checks_every_revision_of_a_reading(run):
    def make_zone_readings(zone, *temps):
        return make_hourly_readings(*temps, timezoneloc=zone, lat=float(len(zone)))

    readings = [
        *make_zone_readings("revised", 299, 322, 300),
        *make_zone_readings("revised", None, 321),
        *make_zone_readings("corrected", 299, 322, 300),
        *make_zone_readings("corrected", None, 302),
        *make_zone_readings("late", 299, 301, 300),
        *make_zone_readings("late", None, 325),
        *make_zone_readings("stuck", *[305] * 6, 300),
        *make_zone_readings("unplaced", 280),
        *make_hourly_readings(281, 336, timezoneloc="unplaced", lat=None),
    ]
    peaks = run(
        reports.screened_monthly_peaks, readings, "timezoneloc", "max_temperature"
    )
    expected = {
        "revised": 300,
        "corrected": 302,
        "late": 301,
        "stuck": 300,
        "unplaced": 281,
    }
    assert peaks == sorted(expected.items())


def test_quality_flags_respect_threshold_boundaries(run):
    series = [
        [180, None, 335, None, 179.9, None, 335.1],
        [280, 290, 280, 290.1, 280, 269.9, 280],
        [280, None, 300, 280],
        [*[280] * 5, *[281] * 6],
    ]
    readings = [
        row
        for lat, temps in enumerate(series)
        for row in make_hourly_readings(*temps, lat=float(lat))
    ]
    flagged = run(
        quality.flag_suspect_temps, readings, "temp", "out_of_range", "spike", "stuck"
    )
    assert flagged == [
        (179.9, True, False, False),
        (269.9, False, True, False),
        *[(281, False, False, True)] * 6,
        (290.1, False, True, False),
        (335.1, True, False, False),
    ]


def test_wind_sectors_are_centred_on_compass_points(run):
    winds = [
        (22, 1.0),
        (338, 3.0),
        (360, 2.0),
        (23, 0.5),
        (337, 4.0),
        (90, 0.4),
        (None, 0.0),
    ]
    winds += [(180, 6.0), (None, 5.0), (0, -1.0)]
    readings = [
        {"dt": n, "wind_deg": deg, "wind_speed": speed}
        for n, (deg, speed) in enumerate(winds)
    ]
    assert run(
        climate.wind_roses, readings, "sector", "n_readings", "avg_speed", "share"
    ) == [
        ("N", 3, 2, 3 / 8),
        ("NE", 1, 0.5, 1 / 8),
        ("NW", 1, 4, 1 / 8),
        ("S", 1, 6, 1 / 8),
        ("calm", 2, 0.2, 2 / 8),
    ]


def test_deduplicates_observations_but_preserves_revisions(run):
    readings = (
        make_hourly_readings(280) * 3
        + make_hourly_readings(281)
        + make_hourly_readings(285, lat=2.0)
        + make_hourly_readings(9, timezoneloc=None)
    )
    deduplicated = run(
        reports.deduplicate_archive, readings, "temp", "locationtime", "month"
    )
    assert deduplicated == [
        (temp, "1970-01-01 00:00:00", "January") for temp in (9, 280, 281, 285)
    ]
    readings += make_hourly_readings("nan") + [{"dt": 0}]
    stats = run(reports.zone_hour_stats, readings)
    assert stats == [("1970-01-01 00:00:00", "A", 4, 285, 280, 282)]


def test_heat_wave_requires_three_consecutive_days_at_or_above_30c(run):
    daily_highs = [303.15, 305, 305, 303.14, 310, 310, None, 310]
    readings = [
        row | {"dt": row["dt"] * 24} for row in make_hourly_readings(*daily_highs)
    ]
    heat_waves = run(
        climate.heat_waves, readings, "first_day", "n_days", "peak_temp", "peak_dt"
    )
    assert heat_waves == [(date(1970, 1, 1), 3, 305, DAY)]


def test_rain_readings_three_hours_apart_form_one_event(run):
    readings = make_hourly_readings(1, 0, None, 2.5, None, 0, None, 4, measure="rain1h")
    events = run(
        climate.rain_events, readings, "start_dt", "end_dt", "n_wet", "total_mm"
    )
    assert events == [(0, 3 * HOUR, 2, 3.5), (7 * HOUR, 7 * HOUR, 1, 4)]


def test_rolling_24h_window_excludes_lower_bound(run):
    readings = make_hourly_readings(270, 280, *[None] * 22, 290, None, 300)
    columns = ("dt", "n_readings", "avg_temp", "min_temp", "temp_day_before")
    assert run(climate.rolling_day_stats, readings, *columns) == [
        (0, 1, 270, 270, None),
        (HOUR, 2, 275, 270, None),
        (DAY, 2, 285, 280, 270),
        (DAY + 2 * HOUR, 2, 295, 290, None),
    ]


def test_as_of_lookup_returns_latest_temperature_at_or_before_lookup_time(
    spark, tmp_path
):
    def make_row(time, zone="A", **columns):
        return {"locationtime": f"2024-{time}", "timezoneloc": zone, **columns}

    landed_rows = [
        make_row("01-01 10:00:00", temp=280.0),
        make_row("01-01 11:00:00", temp=float("nan")),
    ]
    lookup_rows = [
        make_row("01-01 09:59:59"),
        make_row("01-01 10:00:00"),
        make_row("04-10 10:00:01"),
    ]
    lookup_rows += [make_row("01-01 10:00:00", "B")]
    data_dir = write_tables(tmp_path, landed_hours=landed_rows, key_lookups=lookup_rows)
    result_df = edits.lookup_as_of(spark, data_dir)
    assert sorted(row_multiset(result_df, "lookup_id", "temp", "age_seconds")) == [
        (1, None, None),
        (2, 280, 0),
        (3, 280, 100 * DAY + 1),
        (4, None, None),
    ]
