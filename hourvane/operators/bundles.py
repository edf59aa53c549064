"""Repartitioning that co-locates related rows.

Partitioning by a fine-grained key scatters similar rows, so both the shuffle data and the output
files compress poorly. A bundle is a coarser group, such as one day of a site, that stays in a
single partition. Any aggregation or window whose key includes `BUNDLE_COLUMN` then runs without
another shuffle.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    shiftright,
    when,
    xxhash64,
)

from hourvane.functions.clock import DAY
from hourvane.functions.columns import ColumnOrName
from hourvane.functions.numbers import floor_div

BUNDLE_COLUMN = "_bundle"

# A bundle with more rows than this is treated as skewed and is not sent to a single task.
MAX_BUNDLE_ROWS = 1 << 18

# This many full readings take about 250 MB in a task's hash tables.
TASK_ROWS = 1 << 19

Step = Callable[[DataFrame], DataFrame]


def day_bundle(*columns: str) -> Column:
    """Build a bundle key from the given columns and the UTC day of `dt`."""
    return xxhash64(*columns, floor_div("dt", DAY))


def id_bundle(ids: ColumnOrName) -> Column:
    """Build a bundle key that groups integer ids into ranges of 1,024."""
    return xxhash64(shiftright(ids, 10).cast("bigint"))


def apply_by_bundle(
    rows: DataFrame,
    bundle_key: Column,
    step: Step,
    skewed_step: Step | None = None,
    ranged: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Repartition the rows once by `bundle_key`, a non-null bigint, and apply `step`.

    The step receives the key in `BUNDLE_COLUMN`, must preserve that column, and must process each
    bundle independently. With `ranged`, range partitioning gives each task consecutive bundles.
    Skewed bundles are passed unshuffled to `skewed_step`, or by default to `step`, where Spark
    aggregates their rows map-side and distributes them by the full key.

    With `sized`, each task gets at most about `TASK_ROWS` rows, regardless of the session's shuffle
    partition count. A step that holds all its rows in memory would otherwise spill as data grows.

    Bundle sizes are counted eagerly, so `rows` should be cheap to scan.
    """
    keyed = rows.withColumn(BUNDLE_COLUMN, bundle_key)
    bundle_sizes = keyed.groupBy(BUNDLE_COLUMN).count()
    exceeds_limit = col("count") > MAX_BUNDLE_ROWS
    skewed_keys, n_regular_rows = bundle_sizes.agg(
        collect_list(when(exceeds_limit, col(BUNDLE_COLUMN))),
        coalesce(F.sum(when(~exceeds_limit, col("count"))), lit(0)),
    ).first()
    is_skewed = col(BUNDLE_COLUMN).isin(skewed_keys)
    regular_rows = keyed.filter(~is_skewed)
    repartition = (
        regular_rows.repartitionByRange if ranged else regular_rows.repartition
    )
    if sized and n_regular_rows > TASK_ROWS:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        result = step(
            repartition(
                max(parallelism, ceil(n_regular_rows / TASK_ROWS)), BUNDLE_COLUMN
            )
        )
    else:
        result = step(repartition(BUNDLE_COLUMN))
    if skewed_keys:
        result = result.unionByName((skewed_step or step)(keyed.filter(is_skewed)))
    return result.drop(BUNDLE_COLUMN)
