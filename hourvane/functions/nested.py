"""Flatten and prune nested columns with a known schema.

`json_walk` applies the same rules to JSON with an unknown schema.
"""

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    lit,
    map_filter,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from hourvane.functions.columns import all_of, named

_Getter = Callable[[Column], Column]


def leaf_columns(
    name: str, data_type: StructType | ArrayType, exclude: Collection[str] = ()
) -> list[tuple[str, Column]]:
    """Flatten a struct or array column into one (name, expression) pair per leaf.

    To build a name, each struct field appends its key and '_', each array appends '_', and the
    last character is dropped. For example, an array of structs gives `weather_id` and a struct
    gives `rain1h`. For arrays, each leaf takes its last non-null value. Fields listed in
    `exclude` are skipped at every depth.
    """
    return [
        (name + path[:-1], getter(named(name)))
        for path, getter in _iter_leaf_paths(data_type, exclude)
    ]


def _iter_leaf_paths(
    data_type: DataType, exclude: Collection[str]
) -> Iterator[tuple[str, _Getter]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            if field.name and field.name not in exclude:
                for path, getter in _iter_leaf_paths(field.dataType, exclude):
                    yield f"{field.name}_{path}", _field_getter(field.name, getter)
    elif isinstance(data_type, ArrayType):
        for path, getter in _iter_leaf_paths(data_type.elementType, exclude):
            yield f"_{path}", _last_entry_getter(getter)
    else:
        yield "", lambda value: value


def _field_getter(name: str, getter: _Getter) -> _Getter:
    return lambda value: getter(value.getField(name))


def _last_entry_getter(getter: _Getter) -> _Getter:
    def get_last_non_null(array: Column) -> Column:
        non_null = array_compact(transform(array, getter))
        last_index = lit(-1)
        # Fast path: the last element almost always has the leaf, which avoids scanning the array.
        return coalesce(
            getter(try_element_at(array, last_index)),
            try_element_at(non_null, last_index),
        )

    return get_last_non_null


def prune_empty(value: Column, data_type: DataType) -> Column:
    """Recursively remove false, zero, empty strings and empty containers.

    Matching array elements and map entries are dropped; struct fields and top-level values become
    null. Whitespace and NaN are preserved.
    """
    if isinstance(data_type, StructType):
        fields = {
            f.name: prune_empty(value.getField(f.name), f.dataType) for f in data_type
        }
        all_null = all_of(field.isNull() for field in fields.values())
        return when(
            ~all_null, struct(*[field.alias(name) for name, field in fields.items()])
        )
    if isinstance(data_type, ArrayType):
        non_null = array_compact(
            transform(value, lambda v: prune_empty(v, data_type.elementType))
        )
        return when(size(non_null) > 0, non_null)
    if isinstance(data_type, MapType):
        pruned = transform_values(
            value, lambda _, v: prune_empty(v, data_type.valueType)
        )
        non_null = map_filter(pruned, lambda _, v: v.isNotNull())
        return when(size(non_null) > 0, non_null)
    if isinstance(data_type, BooleanType):
        return when(value, value)
    if isinstance(data_type, NumericType):
        return when(value != 0, value)
    if isinstance(data_type, StringType):
        return when(value != "", value)
    return value
