"""Finiteness checks, round-trip formatting and decimal conversion for doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    get,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    split,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

from hourvane.functions.columns import ColumnOrName, all_of, as_column, let

STORE_DECIMAL = DecimalType(38, 10)


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Uses a range filter for Parquet pushdown."""
    max_double = sys.float_info.max
    return all_of(as_column(value).between(-max_double, max_double) for value in values)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def floor_div(value: ColumnOrName, divisor: float | Column) -> Column:
    """Divide and round down, returning a bigint."""
    return floor(as_column(value) / divisor)


def format_shortest_double(value: ColumnOrName) -> Column:
    """Format a double with the fewest digits that round-trip, possibly in scientific notation.

    Before version 19, Java emits extra digits for some doubles (e.g. 1.9999999999999998E23 for
    2e23), so long results are retried with 15 to 17 significant digits.
    """

    def format_double(number: Column) -> Column:
        text = number.cast("string")
        candidates = [
            format_string(f"%.{digits - 1}E", number) for digits in (15, 16, 17)
        ]
        return coalesce(
            when(length(text) <= 16, text),
            *[
                when(candidate.try_cast("double") == number, candidate)
                for candidate in candidates
            ],
            text,
        )

    # Inlining this for several columns would make the generated method too large to JIT-compile.
    return let(as_column(value), format_double)


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string with no exponent, e.g. 4.0 or -0.0004."""
    number = as_column(value)

    def expand_exponent(text: Column) -> Column:
        mantissa = substring_index(text, "E", 1)
        exponent = coalesce(get(split(text, "E"), 1).cast("int"), lit(0))
        padding = repeat(lit("0"), F.abs(exponent) + 1)
        digits = concat(padding, replace(mantissa, lit(".")), padding)
        decimal_pos = F.abs(exponent) + instr(mantissa, ".") + exponent
        padded = concat(
            left(digits, decimal_pos), lit("."), substr(digits, decimal_pos + 1)
        )
        return regexp_replace(padded, r"^0+(?=\d)|(?<=\d)0+$", "")

    magnitude = let(format_shortest_double(F.abs(number)), expand_exponent)
    text = number.cast("string")
    sign = when(text.startswith("-"), "-").otherwise("")
    return when(is_finite(number), concat(sign, magnitude)).otherwise(text)


def fits_store_decimal(value: ColumnOrName) -> Column:
    """Check whether a value fits `STORE_DECIMAL`: finite, with a magnitude below 1e28."""
    return F.abs(value) < 1e28


def to_store_decimal(value: ColumnOrName) -> Column:
    """Round a double's shortest representation to scale 10 (HALF_UP); null if it does not fit."""
    number = as_column(value)
    # Below 1e5, an extra 17th digit falls beyond the 10th decimal place, so a direct cast is exact.
    return when(F.abs(number) < 1e5, number.cast(STORE_DECIMAL)).when(
        fits_store_decimal(number),
        format_shortest_double(number).try_cast(STORE_DECIMAL),
    )
