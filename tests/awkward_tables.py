"""Small input tables with many edge cases.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from hourvane.functions.clock import DAY, HOUR
from hourvane.operators.series import BLOCK_SECONDS
from tests.tables import epoch

ZONES = [
    "North/A",
    "North/A",
    "North/B",
    "north/a",
    "North/A ",
    "Süd/😀",
    "Süd/￮",
    "all",
]

SITES = [
    *[(10.0, 179.99), (10.02, -179.98), (10.0, 180.0), (10.0, -180.0)],
    *[(90.0, 0.0), (89.95, 120.0), (-89.7, -3.0)],
    *[(45.0, 7.0 + step / 10) for step in range(4)],
    *[(0.0, 0.0004), (-0.0, 0.0004), (-33.5, 151.0)],
    *[(91.0, 0.0), (None, 1.0), (nan, 1.0), (1.0, inf)],
]

# Three-day ranges covering a leap day, the same dates a year earlier, a DST transition,
# a year boundary, the Unix epoch, and a time block boundary.
TIME_RANGE_STARTS = [
    *map(epoch, ["2024-02-28", "2023-02-27", "2023-03-11", "2023-12-30", "1969-12-30"]),
    615 * BLOCK_SECONDS - 36 * HOUR,
]

RECENT_EPOCH = epoch("2024-02-29 18:00")

BROKEN_JSON = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    "{}",
    "<html>\n</html>",
    '{"hourly": null}',
    '{"hourly": {"dt": 1}}',
    '{"Hourly": [{"dt": 1}], "timezone": "North/A"}',
    "{'hourly': [{'dt': 1}], 'timezone': 'North/A'}",
    '{"hourly": [{"dt": 1}], "timezone": "North/A"} and more',
    '{"hourly": [{"dt": 1}], "timezone": "North/A"},{}',
    '{"hourly": [{"dt": 1}], "timezone": "North/A"}]}',
    '[{"hourly": [{"dt": 1}], "timezone": "North/A"}]',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    runs = _generate_runs(rng)
    landed_by_key = {
        (r["locationtime"], r["timezoneloc"]): r
        for r in _generate_landing_rows(rng, 150)
    }
    objects = _generate_objects(rng)
    return {
        "location_catalogs": _generate_catalogs(),
        "ingest_runs": runs,
        "api_responses": _add_ids_and_duplicates(
            rng, "response_id", _generate_responses(rng, runs)
        ),
        "hourly_readings": _add_ids_and_duplicates(
            rng, "reading_id", _generate_readings(rng)
        ),
        "landed_hours": [row for key, row in landed_by_key.items() if None not in key],
        "item_puts": _add_ids_and_duplicates(
            rng, "put_id", _generate_landing_rows(rng, 200)
        ),
        "field_updates": _add_ids_and_duplicates(
            rng, "update_id", _generate_updates(rng)
        ),
        "key_lookups": _generate_landing_rows(rng, 200),
        "store_objects": objects,
        "path_requests": [{"url": url} for url in _generate_urls(rng, objects)],
    }


def _to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_ids_and_duplicates(
    rng: Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Assign non-contiguous IDs, add exact duplicates of some rows, and shuffle."""
    rows_with_ids = [
        row | {id_column: index * 97 - 500} for index, row in enumerate(rows)
    ]
    rows_with_ids += rng.choices(rows_with_ids, k=len(rows) // 10)
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_measures(rng: Random, temp: float) -> dict:
    return {
        "temp": _maybe_edge_case(
            rng, temp, None, nan, inf, -inf, 0.0, temp + 10, temp + 60, share=0.06
        ),
        "pressure": _maybe_edge_case(rng, 1013, None, 0),
        "humidity": rng.choice([None, 0, 50]),
        "clouds": rng.choice([None, 0, 100]),
        "wind_speed": _maybe_edge_case(rng, 2.5, None, nan, 0.0, 1e30, 0.00000000005),
        "wind_deg": rng.choice([None, 0, 22, 23, 337, 338, 360, -90]),
        "weather_main": rng.choice([None, "", "Rain", "rain", "Clear"]),
        "weather_description": rng.choice([None, "", " ", "two\nlines"]),
        "rain1h": _maybe_edge_case(
            rng, None, 0.0, 0.25, 1.5, -1.0, nan, inf, share=0.6
        ),
    }


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for lat, lon in SITES:
        zone = rng.choice(ZONES)
        for start in TIME_RANGE_STARTS:
            temp = rng.choice([272.15, 290.15, 303.15])
            for hour in range(72):
                temp = round(temp + _maybe_edge_case(rng, 0, -1, 1, share=0.3), 2)
                dt = start + hour * HOUR + _maybe_edge_case(rng, 0, 1, 1800, share=0.03)
                for _ in range(_maybe_edge_case(rng, 1, 0, 0, 2, 4, share=0.15)):
                    delay = rng.choice(
                        [HOUR, 5 * DAY, 5 * DAY + 0.5, 40 * DAY, -400 * DAY]
                    )
                    row = {
                        "lat": lat,
                        "lon": lon,
                        "dt": dt,
                        "arrived_at": _to_datetime(dt + delay),
                    }
                    row["timezoneloc"] = _maybe_edge_case(rng, zone, None, "", *ZONES)
                    row |= {"load_id": rng.randrange(-2, 4), "job_id": rng.choice("ab")}
                    rows.append(
                        row
                        | _generate_measures(
                            rng, _maybe_edge_case(rng, temp, temp + 0.5)
                        )
                    )
    rng.shuffle(rows)
    return rows + [row | {"load_id": 9} for row in rows[:1200] if row["load_id"] == -2]


def _generate_catalogs() -> list[dict]:
    def make_position(lat: object, lon: object) -> dict:
        return {"Longitude": lon, "note": [1], "Latitude": lat}

    documents = [
        {
            "St. Été": {
                "Position": make_position(45, 7.00004),
                "Port": make_position(45.0, 7.1),
                "Same": make_position(45, 7.1),
            },
            "st. été": {
                "Position": make_position(45.00007, 7),
                "": make_position(0, 0.0004),
            },
            "Far": {
                "Position": make_position(91, 0),
                "Text": make_position("1", 2),
                "Half": {"Latitude": 3},
                "None": {},
            },
        },
        {
            "A": {
                "x": make_position(10, 180),
                "y": None,
                "z": [make_position(1, 1)],
                "w": make_position(True, 1),
            },
            "B": {},
            "C": 5,
        },
    ]
    bodies = [
        json.dumps(documents[0], indent=2),
        json.dumps(documents[1], ensure_ascii=False),
    ]
    return [
        {"body": body}
        for body in [*bodies, bodies[0][:-3], bodies[1] + "}", "", "[]", "{}"]
    ]


def _generate_runs(rng: Random) -> list[dict]:
    lookbacks = [None, 2, 7, 1, 5, 0, -1, 5, 5]
    return [
        {
            "run_id": run_id,
            "job_id": rng.choice(["2024-03-01 10:00", "other", "Other"]),
            "catalog_id": [1, 2, 1, 2, 1, 1, 2, 3, 99][run_id],
            "lookback_days": lookback,
            "started_at": _to_datetime(RECENT_EPOCH + run_id // 2 * 9 * HOUR + 0.75),
        }
        for run_id, lookback in enumerate(lookbacks)
    ]


def _generate_element(rng: Random) -> object:
    dt = RECENT_EPOCH + rng.randrange(-6, 18) * HOUR
    weather = {"id": 5, "main": "Rain", "description": 'a "wet" ⚠', "icon": "10d"}
    malformed_weather = {"id": rng.choice([6, "6"]), "main": 7, "icon": None}
    element = {
        "dt": _maybe_edge_case(rng, dt, None, str(dt), float(dt), dt + 1, True, [dt]),
        "temp": _maybe_edge_case(
            rng, rng.choice([280, 280.5, 281.25]), None, "281", "NaN", {}, 0
        ),
        "pressure": _maybe_edge_case(rng, 1000, 1000.5, "1000", False),
        "wind_speed": _maybe_edge_case(rng, 1e-05, 3, ""),
        "weather": _maybe_edge_case(
            rng,
            [weather],
            [],
            weather,
            [weather, malformed_weather],
            [weather, 4, None],
            share=0.3,
        ),
        "rain": rng.choice([{"1h": 0.5}, {"1h": "x"}, {}, None, 2]),
        "gust_2": rng.choice([1, 2.5, "3", None]),
        "Glare": 1,
        "position": 4,
        "air": {
            "dust": {"fine": 1, "Fine": "a", "": 3},
            "probes": [{"ok": True}, {"ok": None}],
        },
        "tags": rng.choice([["é", "z"], [[1], [2, 3]], [False], [[], {}]]),
    }
    sampled_fields = {
        name: value for name, value in element.items() if rng.random() < 0.9
    }
    return _maybe_edge_case(rng, sampled_fields, None, 3, [sampled_fields], share=0.05)


def _generate_body(rng: Random) -> str | None:
    valid_hourly = [
        {"dt": RECENT_EPOCH + hour * HOUR, "temp": 280 + hour % 3}
        for hour in range(-20, 8)
    ]
    document = {
        "lat": _maybe_edge_case(rng, rng.choice([1, 2.5]), None, "1"),
        "lon": 3,
        "timezone": _maybe_edge_case(
            rng, rng.choice(ZONES), None, "", 5, "5", ["North/A"], share=0.2
        ),
        "timezone_offset": _maybe_edge_case(
            rng, rng.choice([0, -12600, 20700]), None, 1.5
        ),
        "hourly": _maybe_edge_case(
            rng,
            [_generate_element(rng) for _ in range(12)],
            [],
            valid_hourly,
            share=0.3,
        ),
    }
    text = json.dumps(document, indent=rng.choice([None, 1]))
    return _maybe_edge_case(rng, text, text[:-1], text[: len(text) // 2])


def _generate_responses(rng: Random, runs: list[dict]) -> list[dict]:
    rows = []
    for body in [*BROKEN_JSON, *(_generate_body(rng) for _ in range(120))]:
        run = rng.choice(runs[:6])
        start = (run["started_at"] - _to_datetime(0)).total_seconds()
        lat, lon = rng.choice(
            [(45.0, 7.1), (45.0, 7.00004), (10.0, 180.0), (91.0, 0.0)]
        )
        rows.append(
            {
                "run_id": _maybe_edge_case(rng, run["run_id"], 77),
                "req_lat": lat,
                "req_lon": lon,
                "req_dt": int(start) - rng.randrange(3) * DAY,
                "received_at": _to_datetime(
                    start + rng.choice([-0.5, 0, 9, HOUR, HOUR + 0.001, DAY])
                ),
                "latency_ms": rng.randrange(12),
                "http_status": _maybe_edge_case(rng, 200, None, 429, 500, share=0.4),
                "body": body,
            }
        )
    return rng.sample(rows, len(rows))


def _generate_landing_rows(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        dt = RECENT_EPOCH + _maybe_edge_case(
            rng, rng.randrange(12) * HOUR, -90 * DAY, -400 * DAY
        )
        timestamp = str(_to_datetime(dt))
        malformed_timestamps = [
            None,
            "",
            timestamp.replace(" ", "T"),
            f" {timestamp}",
            "2024-02-30 00:00:00",
            "a/b=c",
        ]
        row = {
            "locationtime": _maybe_edge_case(
                rng, timestamp, *malformed_timestamps, share=0.15
            ),
            "timezoneloc": _maybe_edge_case(rng, rng.choice(ZONES), None, ""),
            "month": rng.choice([None, "", "February"]),
            "dt": _maybe_edge_case(rng, dt, None, 0),
            "issued_at": _to_datetime(RECENT_EPOCH + rng.randrange(3)),
        }
        site = dict(zip(("lat", "lon"), rng.choice(SITES)))
        rows.append(
            row | site | _generate_measures(rng, rng.choice([280.0, 281.25, 283.0]))
        )
    return rows


def _generate_updates(rng: Random) -> list[dict]:
    fields = ["temp", "temp", "wind_speed", "rain1h", "snow1h", "Temp", "lat", None]
    return [
        row
        | {
            "field_name": rng.choice(fields),
            "new_value": rng.choice([None, 0, 7.5, nan]),
        }
        for row in _generate_landing_rows(rng, 400)
    ]


def _generate_objects(rng: Random) -> list[dict]:
    folders = [
        "a",
        "a_old",
        "1-ab",
        "12-ab",
        "2-é 😀",
        "x%3A",
        "_tmp",
        "",
        "*",
        "two\nlines",
    ]
    file_names = [
        "_SUCCESS",
        "_SUCCESS",
        "_success",
        ".crc",
        "f",
        "f.parquet",
        "*.parquet",
        "",
        "ab",
    ]
    paths = {
        (
            rng.choice(["one", "one-2"]),
            "/".join(
                [*rng.choices(folders, k=rng.randrange(4)), rng.choice(file_names)]
            ),
        )
        for _ in range(900)
    }
    return [
        {
            "bucket_name": bucket,
            "object_key": key,
            "size_bytes": rng.randrange(4),
            "modified_at": _to_datetime(RECENT_EPOCH + rng.randrange(3)),
        }
        for bucket, key in sorted(paths)
    ]


def _generate_urls(rng: Random, objects: list[dict]) -> list[str | None]:
    urls = [None, "", "*", "one/a/*", "store://one", "store://one/"]
    urls += ["store://on*/a", "store://unknown/*"]
    for obj in rng.sample(objects, 150):
        base_url, key = f"store://{obj['bucket_name']}/", obj["object_key"]
        wildcards = ["*", "*-ab", "1*-ab", "*-", "a*"]
        pattern = "/".join(
            _maybe_edge_case(rng, part, *wildcards, share=0.4)
            for part in key.split("/")
        )
        prefix = key[: rng.randrange(len(key) + 1)]
        urls += [
            base_url + key,
            base_url + prefix,
            base_url + key.rpartition("/")[0],
            base_url + pattern,
        ]
    return urls
