"""Convert epoch seconds to UTC dates and labels, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    split,
    substring,
    translate,
    trunc,
    try_element_at,
    when,
)

from hourvane.functions.columns import ColumnOrName, as_column
from hourvane.functions.numbers import floor_div

HOUR = 3600
DAY = 24 * HOUR

# Bitwise OR of `hour_bit` over all 24 hours.
WHOLE_DAY_MASK = (1 << 24) - 1

# Inclusive bounds of years 1 to 9999. Out-of-range values produce null dates and labels.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_MONTH_NAMES = "January February March April May June July August September October November December"


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall within the supported range (years 1 to 9999)."""
    return as_column(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def _valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    return when(is_valid_epoch(seconds), as_column(seconds))


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor_div(_valid_epoch_or_null(seconds), DAY).cast("int")
    )


def utc_month(seconds: ColumnOrName) -> Column:
    """Return the first day of the UTC month, a cheaper grouping key than the month label."""
    return trunc(utc_day(seconds), "month")


def format_utc_timestamp(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as 'YYYY-MM-DD HH:MM:SS'."""
    return (_epoch() + _valid_epoch_or_null(seconds).cast("interval second")).cast(
        "string"
    )


def month_name(seconds: ColumnOrName) -> Column:
    """Return the English month name for epoch seconds, without the year."""
    return try_element_at(split(lit(_MONTH_NAMES), " "), month(utc_day(seconds)))


def hour_bit(seconds: ColumnOrName) -> Column:
    """Return a single-bit mask for the UTC hour. Aggregate with `bit_or` to get a set of hours."""
    hour = floor_div(pmod(seconds, DAY), HOUR).cast("int")
    return call_function("shiftleft", lit(1), hour)


def fractional_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, keeping the fractional part."""
    return (as_column(timestamp) - _epoch()).cast("decimal(20,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, rounding down."""
    # The cast truncates towards zero, so measure from year 1 to keep the interval non-negative.
    elapsed = as_column(timestamp) - lit("0001-01-01").cast("timestamp_ntz")
    return elapsed.cast("bigint") + MIN_EPOCH_SECONDS


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse the exact `format_utc_timestamp` format to epoch seconds, or null if invalid."""
    text = as_column(text)
    well_formed = when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), text)
    return epoch_seconds(well_formed.try_cast("timestamp_ntz"))


def day_label(day: ColumnOrName) -> Column:
    """Format a date as 'YYYY/MM/DD'."""
    return translate(as_column(day).cast("string"), "-", "/")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as 'YYYY/MM'."""
    return substring(day_label(day), 1, 7)


def previous_month_label(day: ColumnOrName) -> Column:
    """Format the calendar month before a date as 'YYYY/MM'."""
    return month_label(add_months(day, -1))


def year_month(day: ColumnOrName) -> Column:
    """Extract the 'YYYY-MM' prefix from a date or timestamp string."""
    return substring(as_column(day).cast("string"), 1, 7)
