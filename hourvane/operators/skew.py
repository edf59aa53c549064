"""Skew handling for joins between a large DataFrame and a per-key aggregate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def skew_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle. A summary already
    grouped by the join keys needs no further shuffle, which silently leaves the hot key in one
    task. Wrapping a key column in a no-op expression hides that partitioning from the planner.
    """
    return rows.join(
        summary.withColumn(keys[0], greatest(keys[0], keys[0])), list(keys), how
    )
