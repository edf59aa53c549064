"""Parse raw JSON responses and flatten them into hourly rows."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    map_filter,
    posexplode_outer,
    size,
    transform,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from hourvane.functions.columns import with_pushdown_barrier, named
from hourvane.functions.nested import leaf_columns
from hourvane.functions.strict_json import parse_json, cast_variant_strict
from hourvane.operators.ordering import deduplicate_by_id
from hourvane.operators.readings import with_time_labels
from hourvane.schemas import (
    ANY_JSON,
    DOUBLE,
    HOURLY_ELEMENT,
    LANDING_ROW,
    MEASURES,
    OBSERVATION,
    RESPONSE_HEADER,
    SITE_KEY,
    TEXT,
    ZONE,
    struct_of,
)

# Verdicts for response bodies that contain no hourly elements.
NO_ELEMENT_VERDICTS = ("no_body", "malformed", "no_hourly", "empty_hourly")

# Sort columns that put hourly elements in arrival order.
ARRIVAL_ORDER = ("response_id", "position")

# An undeclared field can become a column only if its name matches this pattern.
COLUMN_NAME_PATTERN = r"\A[a-z0-9_]+\z"

# The hourly fields needed for temperature-only processing.
TIME_AND_TEMP = ("dt", "temp")


def parse_bodies(
    responses: DataFrame, hourly_fields: Collection[str] = HOURLY_ELEMENT
) -> DataFrame:
    """Parse each body and add `lat`, `lon`, zone, `timezone_offset`, `hourly` and `verdict`.

    Only `hourly_fields` are read from the hourly elements. The verdict is the first match among
    'no_body', 'malformed' (the full body is not a JSON object), 'no_hourly', 'empty_hourly',
    'no_zone', 'no_position' and 'ok'. The HTTP status is ignored because the service also returns
    errors with status 200.
    """
    element_schema = struct_of({name: HOURLY_ELEMENT[name] for name in hourly_fields})
    document = parse_json(
        "body", struct_of(RESPONSE_HEADER | {"hourly": ArrayType(element_schema)})
    )
    verdict = (
        when(_is_blank("body"), "no_body")
        .when(col("document").isNull(), "malformed")
        .when(col("hourly").isNull(), "no_hourly")
        .when(size("hourly") == 0, "empty_hourly")
        .when(_is_blank(ZONE), "no_zone")
        .when(col("lat").isNull() | col("lon").isNull(), "no_position")
        .otherwise("ok")
    )
    return (
        responses.withColumn("document", with_pushdown_barrier(document))
        .select("*", "document.*")
        .withColumn(ZONE, cast_variant_strict("timezone", TEXT))
        .withColumn("verdict", verdict)
        .drop("document", "timezone")
    )


def validate_bodies(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add each one's `verdict`, element count and data quality counts."""
    parsed = parse_bodies(deduplicate_by_id(responses, "response_id"), TIME_AND_TEMP)
    non_null_values = {
        "times": array_compact("hourly.dt"),
        "temps": array_compact("hourly.temp"),
    }
    counts = {
        "n_elements": array_size("hourly"),
        "n_without_dt": array_size("hourly") - array_size("times"),
        "n_without_temp": array_size("hourly") - array_size("temps"),
        "n_repeated_dt": array_size("times") - array_size(array_distinct("times")),
    }
    return parsed.withColumns(non_null_values).select(
        *responses.columns,
        "verdict",
        *[coalesce(count, lit(0)).alias(name) for name, count in counts.items()],
    )


def flatten_columns(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Flatten every struct and array column into leaf columns; see `leaf_columns` for the rules."""
    columns = []
    for field in df.schema:
        if isinstance(field.dataType, StructType | ArrayType):
            columns += leaf_columns(field.name, field.dataType, exclude)
        else:
            columns.append((field.name, named(field.name)))
    duplicate_names = [
        name
        for name, n in Counter(name.lower() for name, _ in columns).items()
        if n > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"flattening gives several columns the same name: {duplicate_names}"
        )
    return df.select(*[value.alias(name) for name, value in columns])


def unpack_responses(
    responses: DataFrame,
    carry: Sequence[str] = (),
    hourly_fields: Collection[str] = HOURLY_ELEMENT,
    new_numbers: bool = False,
) -> DataFrame:
    """Explode responses into one flat row per hourly element, or one row if a body has none.

    Each row has `response_id`, the `carry` columns passed through from `parse_bodies`, zone, site,
    the element's `position` and its flattened `hourly_fields`. Missing and mistyped values are
    null. `reason` is null for valid rows, 'no_dt' for an element without an integer timestamp, and
    the verdict for a body without elements, whose raw text is kept in `body`. This lets a single
    parse feed both the load and the quarantine.

    If `new_numbers` is set, a map of that name holds the numeric fields with no landing column.
    """
    has_no_elements = col("verdict").isin(*NO_ELEMENT_VERDICTS)
    hourly = col("hourly")
    if new_numbers:
        hourly = zip_with(
            hourly,
            _extract_new_numeric_fields(),
            lambda e, new_fields: e.withField("new_numbers", new_fields),
        )
    parsed = parse_bodies(responses, hourly_fields).select(
        "response_id",
        *carry,
        when(has_no_elements, col("verdict")).alias("reason"),
        when(has_no_elements, col("body")).alias("body"),
        ZONE,
        *SITE_KEY,
        hourly.alias("hourly"),
    )
    exploded = parsed.select(
        "*", posexplode_outer("hourly").alias("position", "element")
    )
    flattened = flatten_columns(
        exploded.select("*", "element.*").drop("hourly", "element")
    )
    variant_columns = [
        field.name for field in flattened.schema if field.dataType == ANY_JSON
    ]
    reason = coalesce("reason", when(col("dt").isNull(), "no_dt"))
    return flattened.withColumns(
        {"reason": reason}
        | {n: cast_variant_strict(n, MEASURES[n]) for n in variant_columns}
    )


def filter_valid_rows(unpacked: DataFrame) -> DataFrame:
    """Return the rows from `unpack_responses` that have no rejection reason."""
    return unpacked.filter(col("reason").isNull()).drop("reason", "body")


def filter_rejected_rows(unpacked: DataFrame) -> DataFrame:
    """Return the rows from `unpack_responses` that should be quarantined."""
    return unpacked.filter(col("reason").isNotNull())


def normalize_observations(unpacked: DataFrame) -> DataFrame:
    """Return the distinct observations that have a timestamp, in the landing table schema."""
    timestamped = unpacked.filter(col("dt").isNotNull())
    return with_time_labels(timestamped.select(*OBSERVATION).distinct()).select(
        *LANDING_ROW
    )


def _is_blank(name: str) -> Column:
    return col(name).isNull() | (col(name) == "")


def _extract_new_numeric_fields() -> Column:
    """Extract a map per hourly element of the numeric fields eligible to become new columns."""

    def is_new_field(name: Column, _: Column) -> Column:
        return ~name.isin(*LANDING_ROW) & name.rlike(COLUMN_NAME_PATTERN)

    def extract_numeric_fields(element: Column) -> Column:
        new_fields = transform_values(
            map_filter(element, is_new_field),
            lambda _, v: cast_variant_strict(v, DOUBLE),
        )
        return map_filter(new_fields, lambda _, v: v.isNotNull())

    variant_schema = struct_of({"hourly": ArrayType(MapType(TEXT, ANY_JSON))})
    return transform(
        parse_json("body", variant_schema)["hourly"], extract_numeric_fields
    )
