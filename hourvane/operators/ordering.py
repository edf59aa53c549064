"""Order-dependent operations that stay parallel under key skew.

A plain window sends all rows of a key to one task. These operators either aggregate before the
shuffle, or split each key into blocks by an integer position column and exchange one summary row
per block. The block-based operators require non-null key columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from hourvane.functions.numbers import floor_div
from hourvane.operators.bundles import BUNDLE_COLUMN, id_bundle, apply_by_bundle
from hourvane.operators.key_filter import split_by_bloom_filter
from hourvane.schemas import TEXT
from hourvane.sources.scratch import materialize

BLOCK_SIZE = 1 << 16

# Above this many keys, cutoffs are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_CUTOFFS = 2_000_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Tied rows must be exact duplicates.

    Spark applies this limit on both sides of the shuffle, so each input partition sends at most
    one row per key.
    """
    # Spark's sort prefix is the first bytes of the first column, which many zone names share.
    key_strings_last = sorted(key, key=lambda name: rows.schema[name].dataType == TEXT)
    rank = row_number().over(Window.partitionBy(*key_strings_last).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, treating null as the lowest value."""
    return first_per_key(rows, key, [desc(name) for name in order])


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID. Rows sharing an ID must be identical. Faster than `dropDuplicates`."""
    return first_per_key(rows, [id_column], [id_column])


def deduplicate_wide_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate like `deduplicate_by_id`, for wide rows with an integer ID that are cheap to rescan.

    Only the IDs are shuffled to find duplicates. Full rows are shuffled only if they match a Bloom
    filter of the duplicate IDs; all other rows stay in their input partitions.
    """

    def find_duplicate_ids(ids: DataFrame) -> DataFrame:
        return ids.groupBy(BUNDLE_COLUMN, id_column).count().filter(col("count") > 1)

    key = xxhash64(id_column)
    duplicate_keys = apply_by_bundle(
        rows, id_bundle(id_column), find_duplicate_ids, sized=True
    ).select(key.alias("key"))
    unique_rows, possible_duplicates = split_by_bloom_filter(
        rows, key, materialize(duplicate_keys, "repeated-ids")
    )
    return unique_rows.union(deduplicate_by_id(possible_duplicates, id_column))


def prefilter_top_n(
    rows: DataFrame, key: Sequence[str], order: Column, count: int = 1
) -> DataFrame:
    """Return a small superset of the rows with each key's `count` lowest `order` values.

    This avoids sorting all rows of a large key. Its values are hashed into a few buckets. The
    bucket minima are distinct, so the `count`-th smallest is a safe cutoff. A row is always kept
    if its key fills fewer than `count` buckets, its key contains a null, or its `order` is null.

    The cutoffs are computed eagerly, so the input should be cheap to rescan.
    """
    bucket = pmod(xxhash64(order), 2 * count - 1)
    bucket_minima = rows.groupBy(*key, bucket.alias("_lane")).agg(
        F.min(order).alias("_cutoff")
    )
    rank = row_number().over(
        Window.partitionBy(*key).orderBy(asc_nulls_last("_cutoff"))
    )
    ranked = bucket_minima.withColumn("_rank", rank).filter(col("_rank") == count)
    cutoffs = materialize(ranked.select(*key, "_cutoff"), "cutoffs")
    if cutoffs.count() <= MAX_BROADCAST_CUTOFFS:
        cutoffs = broadcast(cutoffs)
    within_cutoff = coalesce(order <= col("_cutoff"), lit(True))
    return (
        rows.join(cutoffs, list(key), "left")
        .filter(within_cutoff)
        .select(*rows.columns)
    )


def contenders(
    rows: DataFrame, key: Sequence[str], order: Column | str, count: int = 1
) -> DataFrame:
    """Return the rows with the first `count` values of `order` per key and input partition.

    These candidates include each key's global top rows and are the only rows shuffled. Ties and
    duplicates across partitions are not resolved.
    """
    partition_window = Window.partitionBy(*key, "_partition").orderBy(order)
    return (
        rows.withColumn("_partition", spark_partition_id())
        .withColumn("_rank", dense_rank().over(partition_window))
        .filter(col("_rank") <= count)
        .drop("_partition", "_rank")
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: str, count: int, name: str
) -> DataFrame:
    """Return the first `count` distinct rows per key by `order`, with a zero-based rank in `name`.

    Rows tied on `order` must be exact duplicates.
    """
    return (
        contenders(prefilter_top_n(rows, key, col(order), count), key, order, count)
        .distinct()
        .withColumn(name, row_number().over(Window.partitionBy(*key).orderBy(order)))
        .filter(col(name) <= count)
        .withColumn(name, col(name) - 1)
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a zero-based bigint row number per key as `name`. `order[0]` is the position column."""
    block_key = [*key, "_block"]
    block_rows = _with_block_id(rows, order[0], block_size)
    running_count = F.sum("count").over(Window.partitionBy(*key).orderBy("_block"))
    offsets = (
        block_rows.groupBy(*block_key)
        .count()
        .select(*block_key, (running_count - col("count")).alias(name))
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*block_key).orderBy(*order)) - 1
    )
    return block_rows.join(offsets, block_key).select(
        *rows.columns, (col(name) + index_in_block).alias(name)
    )


def with_previous_value(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the last non-null `value` from all preceding rows of the same key as `name`.

    `order[0]` is the position column. Within a key, it must be unique among rows with a value.
    """

    def previous_non_null(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_key = [*key, "_block"]
    block_rows = _with_block_id(rows, order[0], block_size)
    last_value = max_by(value, when(col(value).isNotNull(), col(order[0])))
    previous_block_values = (
        block_rows.groupBy(*block_key)
        .agg(last_value.alias(value))
        .select(*block_key, previous_non_null(key, ["_block"]).alias(name))
    )
    previous_value = coalesce(previous_non_null(block_key, order), col(name))
    return block_rows.join(previous_block_values, block_key).select(
        *rows.columns, previous_value.alias(name)
    )


def _with_block_id(rows: DataFrame, position: str, block_size: int) -> DataFrame:
    # A non-nullable block ID avoids a null filter on one side of the join, so both share a scan.
    return rows.withColumn("_block", coalesce(floor_div(position, block_size), lit(0)))
