"""Profile, flatten and prune response bodies without a declared schema."""

import math
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, from_json, inline, to_date
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DataType

from hourvane.functions import json_walk
from hourvane.operators.ordering import deduplicate_by_id
from hourvane.schemas import ANY_JSON, DOUBLE, INT, LONG, TEXT, struct_of
from hourvane.sources.scratch import materialize

# Prefixes that distinguish a top-level scalar field from a nested leaf with the same name.
_SCALAR, _LEAF = "=", "*"

_COLUMN_TYPES = {
    "bigint": LONG,
    "double": DOUBLE,
    "string": TEXT,
    "boolean": BooleanType(),
}

# Long-form schema for non-null values. Both `number` and `text` are null for booleans.
_VALUE_COLUMNS = {"position": INT, "name": TEXT, "number": DOUBLE, "text": TEXT}

# Bytes of JSON processed per chunk. The resulting Python objects use many times more memory.
_CHUNK_BYTES = 1 << 20


def map_documents(
    responses: DataFrame,
    map_func: Callable[[dict], Iterable[tuple]],
    columns: dict[str, DataType],
) -> DataFrame:
    """Apply `map_func` to every body that is a JSON object, deduplicating by `response_id`.

    Each returned tuple populates `columns` in one row, alongside the response's other columns.
    Bodies are processed map-side, so only the results are shuffled for deduplication.
    """
    passthrough_columns = {
        field.name: field.dataType for field in responses.schema if field.name != "body"
    }
    records_type = ArrayType(struct_of(columns))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            documents = (json_walk.parse_object(body.as_py()) for body in batch["body"])
            records = [
                [] if document is None else list(map_func(document))
                for document in documents
            ]
            passthrough_batch = batch.select(list(passthrough_columns))
            yield passthrough_batch.append_column(
                "records", pa.array(records, to_arrow_type(records_type))
            )

    mapped = responses.mapInArrow(
        map_batches, struct_of(passthrough_columns | {"records": records_type})
    )
    return deduplicate_by_id(mapped, "response_id").select(
        *passthrough_columns, inline("records")
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks, ending each chunk once its bodies reach `_CHUNK_BYTES`."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(
            pc.binary_length(batch["body"]).to_pylist(), start=1
        ):
            size += length or 0
            if size >= _CHUNK_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, size = end, 0


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the frequency and date range of each path and JSON type in the hourly elements."""

    def profile_document(document: dict) -> Iterator[tuple]:
        counts = json_walk.count_paths(
            json_walk.extract_hourly_objects(document).values()
        )
        return (
            (_sanitize_surrogates(path), json_type, n)
            for (path, json_type), n in counts.items()
        )

    dated = responses.select("response_id", to_date("received_at").alias("day"), "body")
    per_response = map_documents(
        dated, profile_document, {"path": TEXT, "json_type": TEXT, "n": LONG}
    )
    return per_response.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_responses"),
        F.min("response_id").alias("first_response_id"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def prune_bodies(responses: DataFrame) -> DataFrame:
    """Remove empty values at any depth and return each body with before and after counts."""

    def prune_document(document: dict) -> list[tuple]:
        containers = json_walk.collect_containers(document)
        n_leaves_before = json_walk.count_scalars(containers)
        json_walk.prune_in_place(containers)
        remaining = json_walk.collect_containers(document)
        return [
            (
                n_leaves_before,
                json_walk.count_scalars(remaining),
                len(remaining),
                json_walk.dump(document),
            )
        ]

    count_columns = dict.fromkeys(
        ["n_leaves_before", "n_leaves_after", "n_containers_after"], LONG
    )
    bodies = responses.select("response_id", "body")
    return map_documents(bodies, prune_document, count_columns | {"pruned_body": TEXT})


def extract_element_values(
    responses: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Extract the hourly elements' scalar fields and nested leaves in long form, omitting `skip`.

    Each row has `response_id`, `position`, `name`, and either `number` or `text`. Booleans are
    returned as text. A nested leaf takes precedence over a scalar field with the same name.
    """

    def extract_values(document: dict) -> Iterator[tuple]:
        for position, element in json_walk.extract_hourly_objects(document).items():
            scalars, leaves = json_walk.split_leaves(element, ())
            fields = {
                name: (
                    str(value).lower()
                    if type(value) is bool
                    else _coerce_oversized_int(value)
                )
                for name, value in (scalars | leaves).items()
                if name not in skip
            }
            yield from _to_long_form(position, fields)

    return map_documents(
        responses.select("response_id", "body"), extract_values, _VALUE_COLUMNS
    )


@dataclass(frozen=True)
class FlatElements:
    """Flattened hourly elements, a leaf-to-column name mapping, and the leaves in long form."""

    rows: DataFrame
    leaf_columns: dict[str, str]
    leaves: DataFrame


def flatten_bodies(responses: DataFrame, exclude: Collection[str] = ()) -> FlatElements:
    """Flatten bodies to one row per hourly element and one column per scalar field or nested leaf.

    The schema is inferred from the data. A field with a single JSON type gets that type, and a
    mixed-type field becomes a VARIANT to preserve its values. If names differ only in case, or a
    leaf's name collides with a scalar field's, the later column gets a numeric suffix.
    """

    def flatten_document(document: dict) -> list[tuple]:
        flat_rows, leaf_values = [], []
        for position, element in json_walk.extract_hourly_objects(document).items():
            scalars, leaves = json_walk.split_leaves(element, exclude)
            leaves = {
                name: _coerce_oversized_int(value) for name, value in leaves.items()
            }
            row = {
                _SCALAR + name: _coerce_oversized_int(value)
                for name, value in scalars.items()
            }
            row.update(
                {_LEAF + name: value for name, value in leaves.items()},
                position=position,
            )
            flat_rows.append(row)
            leaf_values += _to_long_form(position, leaves)
        observed_types = {
            (field, _get_json_type(value))
            for row in flat_rows
            for field, value in row.items()
        }
        fields = [
            (_sanitize_surrogates(field), json_type)
            for field, json_type in observed_types
        ]
        return [(json_walk.dump(flat_rows), fields, leaf_values)]

    output_columns = {
        "flat": TEXT,
        "fields": ArrayType(struct_of({"field": TEXT, "kind": TEXT})),
        "leaves": ArrayType(struct_of(_VALUE_COLUMNS)),
    }
    bodies = responses.select("response_id", "body")
    flattened = materialize(
        map_documents(bodies, flatten_document, output_columns), "flat"
    )
    field_types = _infer_field_types(flattened)
    column_names = _assign_unique_names(field_types, taken={"response_id", "position"})
    element_schema = struct_of({"position": INT} | field_types)
    elements = flattened.select(
        "response_id", inline(from_json("flat", ArrayType(element_schema)))
    )
    return FlatElements(
        elements.toDF("response_id", "position", *column_names.values()),
        {
            field[1:]: name
            for field, name in column_names.items()
            if field.startswith(_LEAF)
        },
        flattened.select("response_id", inline("leaves")),
    )


def summarize_leaves(flat: FlatElements) -> DataFrame:
    """Return the count, numeric sum and maximum text of non-null values per response and leaf."""
    return flat.leaves.groupBy("response_id", col("name").alias("leaf_name")).agg(
        F.count("*").alias("n_values"),
        F.sum("number").alias("number_sum"),
        F.max("text").alias("max_text"),
    )


def _coerce_oversized_int(value: object) -> object:
    """Convert an integer that overflows bigint to the nearest double; pass other values through."""
    if type(value) is not int or value.bit_length() < 64:
        return value
    if abs(value) > sys.float_info.max:
        return math.inf if value > 0 else -math.inf
    return float(value)


def _to_long_form(position: int, fields: dict) -> Iterator[tuple]:
    for name, value in fields.items():
        if value is not None:
            number = float(value) if type(value) in (int, float) else None
            text = _sanitize_surrogates(value) if type(value) is str else None
            yield position, _sanitize_surrogates(name), number, text


def _infer_field_types(flattened: DataFrame) -> dict[str, DataType]:
    """Infer each field's column type from its observed JSON types, listing scalar fields first."""
    field_rows = (
        flattened.select(inline("fields"))
        .where(col("field") != "position")
        .distinct()
        .groupBy("field")
        .agg(collect_set("kind").alias("kinds"))
        .collect()
    )

    def resolve_column_type(json_types: set[str]) -> DataType:
        if json_types == {"bigint", "double"}:
            return DOUBLE
        return (
            ANY_JSON
            if len(json_types) > 1
            else _COLUMN_TYPES[min(json_types, default="string")]
        )

    field_rows.sort(key=lambda row: (row.field.startswith(_LEAF), row.field))
    return {row.field: resolve_column_type(set(row.kinds)) for row in field_rows}


def _assign_unique_names(fields: Iterable[str], taken: set[str]) -> dict[str, str]:
    names = {}
    for field in fields:
        candidates = (field[1:] if n == 1 else f"{field[1:]}_{n}" for n in count(1))
        names[field] = next(name for name in candidates if name.lower() not in taken)
        taken.add(names[field].lower())
    return names


def _get_json_type(value: object) -> str | None:
    value_type = type(value)
    if value_type is int:
        return "bigint"
    if value_type is float:
        return "double"
    return None if value is None else json_walk.JSON_TYPES[value_type]


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
