"""Tests for column expressions, using the Python standard library as a reference."""

import json
import struct
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from math import inf, isfinite, nan
from random import Random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, to_json
from pyspark.sql.types import ArrayType, StructType

from hourvane.functions import clock, geo, numbers
from hourvane.functions.nested import prune_empty
from hourvane.functions.strict_json import parse_json, cast_variant_strict
from hourvane.operators.normalize import flatten_columns
from hourvane.schemas import ANY_JSON, CATALOG, DOUBLE, LONG, TEXT, struct_of
from tests.tables import epoch


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row.asDict(True)["r"] for row in df.select(expression.alias("r")).collect()]


def generate_doubles():
    rng = Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    short_decimals = [
        float(f"{rng.randrange(-(10**7), 10**7)}e{e}") for e in range(-20, 30)
    ]
    edge_cases = [
        0.0,
        -0.0,
        4.0,
        -0.0004,
        100.0,
        1e7,
        2e23,
        281.15,
        5e-11,
        -5e-11,
        9.999e27,
        1e28,
    ]
    return [
        *filter(isfinite, random_doubles),
        *short_decimals,
        *edge_cases,
        0.1 + 0.2,
        123456.78901234567,
    ]


def test_format_plain_decimal_uses_shortest_repr_without_exponent(spark):
    expected = [
        np.format_float_positional(value, trim="0") for value in generate_doubles()
    ]
    assert (
        evaluate(spark, numbers.format_plain_decimal("v"), generate_doubles(), "double")
        == expected
    )


def test_to_store_decimal_rounds_shortest_repr(spark):
    def to_expected_decimal(value):
        if value is None or not abs(value) < 1e28:
            return None
        return Decimal(repr(value)).quantize(
            Decimal("1e-10"), ROUND_HALF_UP, Context(prec=38)
        )

    values = [*generate_doubles(), None, nan, inf, -inf]
    actual = evaluate(spark, numbers.to_store_decimal("v"), values, "double")
    assert actual == list(map(to_expected_decimal, values))


def test_time_labels_use_utc_regardless_of_session_timezone(spark):
    # 02:30 on 10 March 2024 falls in a DST gap in the session time zone.
    texts = ["2024-03-10 02:30:00", "2024-03-01 00:00:00", "1969-12-31 23:59:59"]
    seconds = list(map(epoch, texts))
    labels = array(
        clock.format_utc_timestamp("v"),
        clock.month_name("v"),
        clock.day_label(clock.utc_day("v")),
    )
    assert evaluate(spark, labels, [*seconds, 10**15], "bigint") == [
        [texts[0], "March", "2024/03/10"],
        [texts[1], "March", "2024/03/01"],
        [texts[2], "December", "1969/12/31"],
        [None, None, None],
    ]
    assert evaluate(spark, clock.parse_utc_timestamp("v"), texts, "string") == seconds
    timestamps = [
        datetime.fromisoformat(text) + timedelta(seconds=0.9) for text in texts
    ]
    assert (
        evaluate(spark, clock.epoch_seconds("v"), timestamps, "timestamp_ntz")
        == seconds
    )


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    texts = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    texts += [
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:60",
        "2024-1-01 00:00:00",
        "",
        None,
    ]
    assert set(evaluate(spark, clock.parse_utc_timestamp("v"), texts, "string")) == {
        None
    }


def test_previous_month_handles_year_boundary_and_short_months(spark):
    days = [date(2024, 1, 1), date(2024, 3, 31)]
    assert evaluate(spark, clock.previous_month_label("v"), days, "date") == [
        "2023/12",
        "2024/02",
    ]


def test_distance_handles_antimeridian_crossing(spark):
    distance_expr = geo.distance_km(lit(0.0), lit(179.5), lit(0.0), "v")
    distances = evaluate(spark, distance_expr, [-179.5, -0.5], "double")
    assert distances == pytest.approx([111.19493, 20015.087])


DOCUMENT_SCHEMA = struct_of(
    {"n": LONG, "x": DOUBLE, "items": ArrayType(struct_of({"s": LONG, "x": DOUBLE}))}
)

SCALARS = st.sampled_from(
    [None, True, 0, -3, 2.0, 1e-7, "", "7", "NaN", "true", "04d", "{", "é"]
)
FIELD_NAMES = st.sampled_from(["n", "x", "s", "S", "items"])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(FIELD_NAMES, children),
    max_leaves=6,
)
ITEMS = st.lists(st.dictionaries(FIELD_NAMES, SCALARS) | VALUES, max_size=3)
DOCUMENTS = (
    st.fixed_dictionaries({"items": ITEMS}, optional={"n": SCALARS, "x": SCALARS})
    | VALUES
)


def conform_to_type(value, data_type):
    if isinstance(data_type, StructType):
        fields = data_type.fields if type(value) is dict else None
        return fields and {
            f.name: conform_to_type(value.get(f.name), f.dataType) for f in fields
        }
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_type(v, data_type.elementType) for v in value]
            if type(value) is list
            else None
        )
    accepted_types = {LONG: [int], DOUBLE: [int, float]}[data_type]
    return value if type(value) in accepted_types else None


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DOCUMENTS, min_size=60, max_size=60))
def test_type_mismatch_nulls_only_affected_value(spark, documents):
    parsed = evaluate(
        spark, parse_json("v", DOCUMENT_SCHEMA), map(json.dumps, documents), "string"
    )
    assert parsed == [
        conform_to_type(document, DOCUMENT_SCHEMA) for document in documents
    ]


def test_malformed_json_parses_to_null(spark):
    # Synthetic JSON, deliberately corrupted for this test.
    valid = '{"n": 1, "n": 2, "other": ["a", {"b": 1.5}]}'
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        valid + suffix for suffix in ("x", "}", "]}", ",", ",{}", ",null", valid)
    ]
    malformed += [
        '{"x": NaN}',
        '{"n": 01}',
        "{'n': 1}",
        '{"other": "\n"}',
        '{"other": [1,]}',
        None,
    ]
    parsed = evaluate(
        spark, parse_json("v", DOCUMENT_SCHEMA), [f" {valid}\n", *malformed], "string"
    )
    assert parsed == [{"n": 2, "x": None, "items": None}, *[None] * len(malformed)]


def test_strict_text_cast_accepts_only_json_strings(spark):
    cast_expr = cast_variant_strict(
        parse_json("v", struct_of({"s": ANY_JSON}))["s"], TEXT
    )
    texts = [json.dumps({"s": s}) for s in ("7", "", 7, True, None, ["a"], {})]
    assert evaluate(spark, cast_expr, texts, "string") == ["7", "", *[None] * 5]
    with pytest.raises(ValueError, match="ANY_JSON"):
        parse_json("v", struct_of({"s": TEXT}))


def test_duplicate_map_keys_keep_last_value(spark):
    texts = [
        '{"a": {"x": {"Latitude": 1}}, "a": {"y": {"Latitude": 2}}}',
        '{"a": {"y": {"Latitude": 1}, "y": {"Latitude": 2}}}',
    ]
    parsed = evaluate(spark, to_json(parse_json("v", CATALOG)), texts, "string")
    assert parsed == ['{"a":{"y":{"Latitude":2.0}}}'] * 2


def test_parse_json_ignores_lateral_column_alias(spark):
    df = spark.createDataFrame([('{"n": 1, "x": "text"}',)], "v string")
    assert (
        df.select(lit("{}").alias("v"), parse_json("v", DOCUMENT_SCHEMA)["n"]).first()[
            1
        ]
        == 1
    )


def test_flatten_names_leaf_columns_and_keeps_last_non_null_value(spark):
    schema = """weather array<struct<id:int, icon:string>>, rain struct<`1h`:double, skip:int>,
        a struct<b:struct<c:int>, d:array<struct<c:int>>>, tags array<string>, `x.y` string"""
    populated_row = ([(1, "x"), (2, None)], (0.5, 9), ((3,), [(4,)]), ["p", "q"], "hi")
    empty_row = ([], None, None, [], None)
    flattened_df = flatten_columns(
        spark.createDataFrame([populated_row, empty_row], schema), exclude=["skip"]
    )
    assert flattened_df.columns == [
        "weather_id",
        "weather_icon",
        "rain1h",
        "ab_c",
        "ad__c",
        "tags",
        "x.y",
    ]
    assert list(map(tuple, flattened_df.collect())) == [
        (2, "x", 0.5, 3, 4, "q", "hi"),
        (None,) * 7,
    ]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="rain1h"):
        flatten_columns(
            spark.createDataFrame([], "rain struct<`1h`:double>, rain1h double")
        )


def test_typed_column_is_pruned_bottom_up(spark):
    schema = "v struct<a:int, c:array<array<int>>, d:map<string,string>, f:boolean, g:string>"
    values = [
        (0, [[0, 1], [0], []], {"e": None, "k": " "}, False, "0"),
        (0, [[0]], {}, None, ""),
    ]
    df = spark.createDataFrame([(value,) for value in values], schema)
    pruned = df.select(prune_empty(col("v"), df.schema["v"].dataType)).collect()
    assert [row[0] for row in pruned] == [(None, [[1]], {"k": " "}, None, "0"), None]
