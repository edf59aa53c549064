"""Tests for pruning, flattening and profiling schemaless JSON."""

import json
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct, to_json

from hourvane.functions import json_walk
from hourvane.operators import documents
from hourvane.plans import responses
from hourvane.schemas import LONG
from hourvane.sources.tables import read_table
from tests.tables import row_multiset, create_dataframe, make_response

SCALARS = st.sampled_from([None, False, True, 0, 0.0, -0.0, 1, "", "0", " "])
FIELD_NAMES = st.sampled_from(["", "a", "b"])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(FIELD_NAMES, children),
)


def pruned(value):
    if isinstance(value, dict):
        return {
            key: pruned_child for key in value if (pruned_child := pruned(value[key]))
        }
    return list(filter(None, map(pruned, value))) if isinstance(value, list) else value


def count_scalars_and_containers(value):
    """Recursively count the scalars and containers in a JSON value."""
    if not isinstance(value, dict | list):
        return 1, 0
    child_counts = [
        count_scalars_and_containers(child)
        for child in (value.values() if isinstance(value, dict) else value)
    ]
    return sum(scalars for scalars, _ in child_counts), 1 + sum(
        containers for _, containers in child_counts
    )


@given(st.dictionaries(FIELD_NAMES, VALUES))
def test_in_place_pruning_matches_recursive_pruning(document):
    document_copy = json.loads(json.dumps(document))
    containers = json_walk.collect_containers(document_copy)
    assert (
        json_walk.count_scalars(containers),
        len(containers),
    ) == count_scalars_and_containers(document)
    json_walk.prune_in_place(containers)
    assert document_copy == pruned(document) == pruned(document_copy)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_json_object_body_is_pruned_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for row in read_table(spark, data_dir, "api_responses").collect():
        try:
            document = json.loads(row.body or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            pruned_document = pruned(document)
            expected[row.response_id] = (
                count_scalars_and_containers(document)[0],
                *count_scalars_and_containers(pruned_document),
                pruned_document,
            )

    rows = responses.prune_empty_values(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {
        row[0]: (*row[1:4], json.loads(row.pruned_body)) for row in rows
    } == expected


def test_handles_deep_nesting_and_edge_case_values(spark):
    nested_body = '{"hourly":[{"a":' + "[" * 900 + "1" + "]" * 900 + "}]}"
    edge_case_body = '{"hourly":[{"\\ud800":{"huge":1e999,"text":"Infinity"}}]}'
    df = create_dataframe(
        spark,
        "api_responses",
        [{"body": body} for body in (nested_body, edge_case_body, '{"a":NaN}')],
    )
    assert row_multiset(documents.prune_bodies(df), "pruned_body") == {
        (nested_body,): 1,
        (edge_case_body,): 1,
    }
    assert documents.profile_fields(df).count() == 901 + 3


def test_flatten_creates_one_column_per_field_and_preserves_values(spark):
    first = {"dt": 1, "temp": 280, "rain1h": 9, "rain": {"1h": 0.5, "3h": 1}}
    first["a.b"] = {"X": 1, "x": 2}
    second = {"dt": 2, "temp": "n/a", "tags": ["p", None], "position": True}
    df = create_dataframe(
        spark, "api_responses", [make_response("A", first, None, second)]
    )
    flattened = documents.flatten_bodies(df, exclude=["3h"])

    renamed = {"a.bx": "a.bx_2", "rain1h": "rain1h_2"}
    assert flattened.leaf_columns == {"a.bX": "a.bX", "tags": "tags", **renamed}
    json_rows = (
        flattened.rows.drop("response_id").select(to_json(struct("*"))).collect()
    )
    assert [json.loads(row[0]) for row in json_rows] == [
        {
            "position": 0,
            "dt": 1,
            "temp": 280,
            "rain1h": 9,
            "rain1h_2": 0.5,
            "a.bX": 1,
            "a.bx_2": 2,
        },
        {"position": 2, "dt": 2, "temp": "n/a", "position_2": True},
    ]


def test_flatten_handles_very_wide_documents(spark):
    values_by_id = {str(number): number for number in range(10_001)}
    flattened = documents.flatten_bodies(
        create_dataframe(
            spark, "api_responses", [make_response("A", {"id": values_by_id})]
        )
    )
    assert len(flattened.rows.columns) == 2 + len(values_by_id)
    sums = row_multiset(
        documents.summarize_leaves(flattened), "leaf_name", "number_sum"
    )
    assert sums == {(f"id{name}", number): 1 for name, number in values_by_id.items()}


def test_body_with_very_large_integer_is_preserved(spark):
    body = '{"hourly":[{"a":{"b":' + "7" * 5000 + "}}]}"
    df = create_dataframe(spark, "api_responses", [{"body": body}])
    assert row_multiset(documents.prune_bodies(df), "pruned_body") == {(body,): 1}
    assert ("a.b", "number") in row_multiset(
        documents.profile_fields(df), "path", "json_type"
    )
    assert row_multiset(documents.flatten_bodies(df).rows, "ab") == {(float("inf"),): 1}


def test_parser_accepts_deep_nesting_but_rejects_malformed_json():
    def make_nested_json(payload):
        return '{"a":[' * 30_000 + payload + '],"]":"{"}' * 30_000

    assert json_walk.dump(
        json_walk.parse_object(make_nested_json("1,{},[]"))
    ) == make_nested_json("1,{},[]")
    for malformed in (
        make_nested_json("NaN"),
        make_nested_json("1,"),
        make_nested_json("[}"),
        make_nested_json("1")[:-1],
        make_nested_json("1") + "}",
    ):
        assert json_walk.parse_object(malformed) is None


def test_batch_of_large_bodies_is_processed_in_chunks(spark):
    lengths = [600_000, 600_000, 3_000_000, 5]
    rows = [{"body": None}, *({"body": json.dumps({"text": "x" * n})} for n in lengths)]
    bodies_df = create_dataframe(spark, "api_responses", rows).select(
        "response_id", "body"
    )
    with patch.object(
        bodies_df, "mapInArrow", wraps=bodies_df.mapInArrow
    ) as map_in_arrow_spy:
        mapped_df = documents.map_documents(
            bodies_df, lambda body: [(len(body["text"]),)], {"n": LONG}
        )
    input_batches = bodies_df.toArrow().combine_chunks().to_batches()
    assert [
        chunk.num_rows
        for chunk in map_in_arrow_spy.call_args.args[0](iter(input_batches))
    ] == [3, 1, 1]
    assert row_multiset(mapped_df) == dict.fromkeys(enumerate(lengths, start=2), 1)
