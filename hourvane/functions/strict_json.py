"""Strict JSON parsing against a declared schema.

The entire document must be valid JSON. Values that do not match their declared JSON type become
null without affecting other values. `from_json` alone guarantees none of this: it ignores trailing
text, coerces numbers to strings, and discards an entire array if one element has the wrong type.
"""

from functools import lru_cache
from secrets import randbits

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from hourvane.functions.columns import ColumnOrName, any_of, as_column, let
from hourvane.schemas import ANY_JSON, DOUBLE, LONG, TEXT, struct_of

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "defect",
}


def parse_json(text: str, data_type: StructType | MapType) -> Column:
    """Parse the column named by `text` as `data_type`; null if it is not a valid JSON object.

    Missing or mistyped values become null. Field names are case-sensitive. Declare string fields
    as `ANY_JSON` and convert them with `cast_variant_strict` afterwards.

    `from_json` is several times faster than parsing via VARIANT, so it runs on every document
    first. Only corrupt records and documents with duplicate map keys fall back to VARIANT.
    """
    return _build_parse_expr(
        text, data_type, SparkSession.active().sparkContext.applicationId
    )


@lru_cache
def _build_parse_expr(
    text: str, data_type: StructType | MapType, application_id: str
) -> Column:
    """Build the parse expression. Cached per application, as it takes thousands of JVM calls."""
    is_map = isinstance(data_type, MapType)
    sentinel_key = f"seal{randbits(128):x}"
    element_type = (
        data_type
        if is_map
        else StructType([*data_type, *struct_of({sentinel_key: LONG})])
    )
    envelope_fields = {"values": ArrayType(element_type)}

    def parse_envelope(envelope_json: Column) -> Column:
        variant_struct = try_parse_json(envelope_json).try_cast(
            _with_variant_leaves(struct_of(envelope_fields))
        )
        strict_values = _cast_variant_leaves(
            variant_struct["values"], envelope_fields["values"]
        )

        def apply_fallback(parsed: Column) -> Column:
            has_duplicates = _has_duplicate_keys(
                parsed["values"], envelope_fields["values"]
            )
            return when(
                parsed["defect"].isNotNull() | has_duplicates, strict_values
            ).otherwise(parsed["values"])

        permissive_schema = struct_of(envelope_fields | {"defect": TEXT})
        return let(
            from_json(envelope_json, permissive_schema, _OPTIONS), apply_fallback
        )

    def is_sentinel(value: Column) -> Column:
        return (
            map_contains_key(value, sentinel_key)
            if is_map
            else value[sentinel_key].isNotNull()
        )

    def extract_payload(values: Column) -> Column:
        is_valid = (
            (array_size(values) == 3)
            & is_sentinel(get(values, 0))
            & is_sentinel(get(values, 2))
        )
        return when(
            is_valid, values[1] if is_map else values[1].dropFields(sentinel_key)
        )

    # Both parsers stop after the first value, so wrap the input in an array. Unguessable sentinels
    # on either side detect input that closes the array or opens another.
    sentinel_json = f'{{"{sentinel_key}":{"null" if is_map else 1}}}'
    envelope_json = concat(
        lit(f'{{"values":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )
    return let(let(envelope_json, parse_envelope), extract_payload)


def cast_variant_strict(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast a VARIANT to bigint, double, string or boolean; null on a JSON type mismatch.

    Double accepts any number; bigint accepts only literals without a fraction or exponent.
    """
    json_type = schema_of_variant(value)
    if data_type == DOUBLE:
        type_matches = ~json_type.isin("STRING", "BOOLEAN")
    else:
        type_matches = json_type == data_type.simpleString().upper()
    return when(type_matches, as_column(value).try_cast(data_type))


def _has_duplicate_keys(value: Column, data_type: DataType) -> Column:
    """Check for duplicate map keys at any depth. `from_json` keeps all, but the last should win."""
    if "map<" not in data_type.simpleString():
        return lit(False)
    if isinstance(data_type, StructType):
        return any_of(_has_duplicate_keys(value[f.name], f.dataType) for f in data_type)
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _has_duplicate_keys(element, data_type.elementType)
        )
    has_duplicates = size(array_distinct(map_keys(value))) < size(value)
    return has_duplicates | _has_duplicate_keys(
        map_values(value), ArrayType(data_type.valueType)
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct_of(
            {field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(TEXT, _with_variant_leaves(data_type.valueType))
    if data_type == TEXT:
        raise ValueError(
            "declare text as ANY_JSON, since from_json takes any value for a string"
        )
    return ANY_JSON


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_variant_leaves(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, v: _cast_variant_leaves(v, data_type.valueType)
        )
    return value if data_type == ANY_JSON else cast_variant_strict(value, data_type)
