"""Tests for models and approximations: holdout accuracy, error bounds and invariants."""

import math
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from hourvane.functions.clock import DAY, HOUR
from hourvane.models import climates, daily_cycle, forecasts, offsets
from hourvane.plans import models, reports
from hourvane.plans.sql import load_subquery
from hourvane.sources.tables import read_readings
from tests.comparison import assert_same_table, run_sql
from tests.tables import row_multiset, epoch, create_dataframe, write_tables

NEW_YEAR = epoch("2024-01-01")
IS_HELD_OUT = pc.field("dt") >= NEW_YEAR


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_temperature_forecasts_cover_all_targets_and_beat_persistence(
    spark, data_dir, sample_dir
):
    targets = run_sql(load_subquery("temperature_targets"), data_dir).filter(
        IS_HELD_OUT
    )
    result = models.forecast_temperature(spark, data_dir).toArrow()
    assert_same_table(result.drop_columns("predicted_temp"), targets)
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted_temp).all()
    if data_dir == sample_dir:
        mae = pdf.sub(pdf.actual_temp, axis=0).abs().mean()
        assert mae.predicted_temp <= 0.5 * mae.baseline_temp


def test_rain_forecasts_cover_all_targets_and_beat_base_rate(
    spark, data_dir, sample_dir
):
    targets = run_sql(load_subquery("rain_targets"), data_dir)
    train_targets = targets.filter(~IS_HELD_OUT)
    test_targets = targets.filter(IS_HELD_OUT)
    result = models.predict_rain(spark, data_dir).toArrow()
    assert_same_table(result.drop_columns("probability"), test_targets)
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        base_rate = train_targets.to_pandas().rained.mean()
        brier_score = ((pdf.probability - pdf.rained) ** 2).mean()
        assert brier_score <= 0.7 * ((base_rate - pdf.rained) ** 2).mean()


@pytest.mark.parametrize(
    ("examples", "lead"),
    [
        (forecasts.temperature_examples, forecasts.TEMPERATURE_LEAD),
        (forecasts.rain_examples, forecasts.RAIN_LEAD),
    ],
)
def test_features_do_not_leak_future_data(spark, examples, lead):
    target_dt = 2 * DAY

    def build_features(change_dt):
        rows = [
            {
                "lat": 1.0,
                "lon": 1.0,
                "dt": dt,
                "temp": 280 + delta,
                "rain1h": delta,
                "clouds": delta,
            }
            for dt in range(0, 3 * DAY, HOUR)
            for delta in [5 * (dt >= change_dt)]
        ]
        examples_df = examples(create_dataframe(spark, "hourly_readings", rows))
        return examples_df.where(col("dt") == target_dt).first().features

    assert (
        build_features(math.inf)
        == build_features(target_dt - lead + 1)
        != build_features(target_dt - lead)
    )


def test_models_are_saved_and_fall_back_without_training_data(spark, tmp_path):
    def make_readings(start):
        times = range(start, NEW_YEAR + DAY, 3 * HOUR)
        return [
            {"lat": 1.0, "lon": 1.0, "dt": dt, "temp": 280.0, "rain1h": dt % 7}
            for dt in times
        ]

    holdout_only_dir = write_tables(
        tmp_path / "late", hourly_readings=make_readings(NEW_YEAR)
    )
    assert set(
        row_multiset(
            models.forecast_temperature(spark, holdout_only_dir), "predicted_temp"
        )
    ) == {(280,)}
    assert set(
        row_multiset(models.predict_rain(spark, holdout_only_dir), "probability")
    ) == {(0.5,)}

    with_training_dir = write_tables(
        tmp_path / "early", hourly_readings=make_readings(NEW_YEAR - DAY)
    )
    forecast_df = models.forecast_temperature(spark, with_training_dir, str(tmp_path))
    assert set(row_multiset(forecast_df, "predicted_temp")) == {(280,)}
    assert list(Path(tmp_path, "models", "temperature").glob("*/metadata"))


def test_daily_cycle_fit_recovers_exact_sinusoid(spark):
    def make_reading(lat, dt):
        phase = 2 * math.pi * dt / DAY
        return {
            "lat": lat,
            "lon": 0.0,
            "dt": dt,
            "temp": 280 + 3 * math.cos(phase) - 2 * math.sin(phase),
        }

    rows = [make_reading(1.0, hour * HOUR) for hour in range(31)]
    rows += [make_reading(2.0, hour * HOUR) for hour in range(23)]
    fits_df = daily_cycle.fit_daily_cycles(
        create_dataframe(spark, "hourly_readings", rows)
    )
    assert row_multiset(fits_df) == {(1, 0, "1970-01", 31, 280, 3, -2, 0): 1}


def test_climate_clusters_are_a_stable_k_means_solution(spark, data_dir, sample_dir):
    result = models.cluster_site_climates(spark, data_dir).toArrow()
    assert_same_table(
        result.select(range(4)), run_sql(load_subquery("site_profiles"), data_dir)
    )

    pdf = result.to_pandas()
    points = pdf[["mean_temp", "std_temp"]]
    centroids = pdf.groupby("cluster")[["center_mean", "center_std"]].first()
    assert (
        list(centroids.index) == list(range(5))
        and centroids.center_mean.is_monotonic_increasing
    )
    assert (
        np.abs(
            points.groupby(pdf.cluster).mean().to_numpy() - centroids.to_numpy()
        ).max()
        < 0.03
    )
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == pdf.cluster).all()
    if data_dir == sample_dir:
        assert (
            sq_distances.min(axis=1).sum()
            <= ((points - points.mean()) ** 2).sum().sum() / 4
        )

    repartitioned_df = read_readings(spark, data_dir).repartition(3, "dt")
    assert_same_table(climates.cluster_climates(repartitioned_df).toArrow(), result)


@pytest.mark.parametrize(
    ("temps", "sizes"),
    [
        ([280.0] * 3, [3]),
        ([280.0] * 200 + [280.001, 280.002, 280.003, 1e6], [200, 1, 1, 1, 1]),
        ([-1e300, 280.0, 280.0, 1e300], [1, 2, 1]),
    ],
)
def test_up_to_k_distinct_points_get_one_cluster_each(spark, temps, sizes):
    rows = [{"lat": n, "lon": 0, "dt": 0, "temp": temp} for n, temp in enumerate(temps)]
    clusters = row_multiset(
        climates.cluster_climates(create_dataframe(spark, "hourly_readings", rows)),
        "cluster",
    )
    assert clusters == {(cluster,): size for cluster, size in enumerate(sizes)}


def test_site_offsets_solve_least_squares_problem(spark, data_dir):
    site_key = ["timezoneloc", "lat", "lon"]
    offsets_pdf = offsets.site_offsets(read_readings(spark, data_dir)).toPandas()
    pdf = (
        run_sql(load_subquery("zone_site_temps"), data_dir)
        .to_pandas()
        .merge(offsets_pdf, "outer", site_key)
    )

    assert (pdf.groupby(site_key).dt.transform("count") == pdf.n_readings).all()
    pdf["adjusted"] = pdf.temp - pdf.temp_offset
    zone_hour_means = pdf.groupby(["timezoneloc", "dt"]).adjusted.transform("mean")
    pdf["residual"] = pdf.adjusted - zone_hour_means
    assert (pdf.groupby(site_key).residual.mean().abs() < 0.003).all()
    assert (pdf.groupby("timezoneloc").temp_offset.mean().abs() < 1e-6).all()


def test_homogenization_removes_level_shift_between_sites(spark, tmp_path):
    def make_reading(lat, hour):
        time = f"1970-01-01 {hour:02d}:00:00"
        site = {"timezoneloc": "A", "lat": lat, "lon": 0.0}
        return site | {
            "locationtime": time,
            "dt": hour * HOUR,
            "temp": 280.0 + hour + 4 * lat,
        }

    landed = [
        make_reading(0, 0),
        make_reading(1, 1),
        make_reading(1, 2),
        make_reading(0, 3),
        make_reading(9, 4),
    ]
    archive = [make_reading(lat, hour) for lat in (0, 1) for hour in range(4)]
    data_dir = write_tables(tmp_path, landed_hours=landed, hourly_readings=archive)
    series_df = models.homogenize_zone_series(spark, data_dir).orderBy("locationtime")
    assert series_df.select(
        "homogenized_temp", "site_changed", "level_shift"
    ).collect() == [
        (282, False, None),
        (283, True, 4),
        (284, False, None),
        (285, True, -4),
        (320, True, None),
    ]


def test_homogenization_preserves_all_landed_rows(spark, data_dir):
    keys_df = models.homogenize_zone_series(spark, data_dir).select(
        "locationtime", "timezoneloc"
    )
    expected = run_sql("SELECT locationtime, timezoneloc FROM landed_hours", data_dir)
    assert_same_table(keys_df.toArrow(), expected)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    readings_pdf = run_sql(load_subquery("zone_temps"), data_dir).to_pandas()
    sorted_temps = readings_pdf.groupby(["timezoneloc", "year_month"]).temp.apply(
        sorted
    )
    rows = reports.approx_temp_percentiles(spark, data_dir).collect()
    assert len(rows) == len(sorted_temps)
    for row in rows:
        temps = sorted_temps[row.timezoneloc, row.year_month]
        n = len(temps)
        assert row.n_readings == n and row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            within_tolerance = [
                t
                for rank, t in enumerate(temps, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
            assert estimate in within_tolerance


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    counts = run_sql(load_subquery("exact_coverage"), data_dir)
    exact = [tuple(row.values()) for row in counts.to_pylist()]
    estimated = sorted(reports.approx_coverage(spark, data_dir).collect())
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
