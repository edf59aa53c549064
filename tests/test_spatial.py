"""Compare grid-based spatial plans with brute-force SQL on edge-case site layouts."""

from random import Random

import pytest

from hourvane.plans import places
from hourvane.plans.sql import load_statements
from tests.comparison import assert_same_table, run_sql
from tests.tables import write_tables


def crowd_and_loners():
    rng = Random(5)

    def sample_points(count, lat, lon, spread):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    sites = [
        *sample_points(300, 48.0, 11.0, 0.01),
        *sample_points(12, 48.0, 11.0, 1e-7),
        *sample_points(300, -20.0, 180.0, 0.9),
        *sample_points(30, 0.0, 0.0, 89.0),
        *[(89.93, lon) for lon in range(-180, 180, 40)],
        *[(row / 8, 50 + column / 8) for row in range(-2, 3) for column in range(4)],
    ]
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in sites]


LAYOUTS = {
    "crowd_and_loners": crowd_and_loners(),
    "antipodes": [(0.0, 0.0), (0.0, 180.0)],
    "alone": [(1.0, 2.0)],
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "plan",
    [
        places.nearest_sites,
        places.merge_nearby_sites,
        places.neighbor_check,
        places.grid_daily_temperature,
    ],
)
def test_plan_matches_brute_force(spark, tmp_path, plan, layout):
    readings = [
        {"lat": lat, "lon": lon, "dt": index % 2, "temp": 270 + index * 7 % 31}
        for index, (lat, lon) in enumerate(LAYOUTS[layout])
    ]
    data_dir = write_tables(tmp_path, hourly_readings=readings)
    expected = run_sql(load_statements()[plan.__name__], data_dir)
    assert_same_table(plan(spark, data_dir).toArrow(), expected)
