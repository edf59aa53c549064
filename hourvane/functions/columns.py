"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), function)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown.

    Otherwise Catalyst inlines the expression into every downstream filter that references it. For
    JSON parsing, this multiplies the cost of the whole job.
    """
    return explode(array(value))
