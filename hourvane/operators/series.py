"""Time series helpers that avoid processing a site's full history in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, sequence, when

from hourvane.functions.clock import DAY
from hourvane.functions.numbers import floor_div
from hourvane.schemas import SITE_KEY

BLOCK_SECONDS = 32 * DAY


def split_into_time_blocks(
    readings: DataFrame, look_back: int, look_ahead: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Split each site's series into time blocks and return the rows and a per-block window spec.

    Each block is padded with copies of the rows up to `look_back` seconds before it and
    `look_ahead` after it, so window functions within those bounds give the same result as over
    the full series. Filter on `is_own` afterwards to drop the padding.
    """
    dt = col("dt")
    block_ids = sequence(
        floor_div(dt - look_ahead, BLOCK_SECONDS),
        floor_div(dt + look_back, BLOCK_SECONDS),
    )
    rows = readings.withColumn("block", explode(block_ids))
    rows = rows.withColumn("is_own", col("block") == floor_div(dt, BLOCK_SECONDS))
    return rows, Window.partitionBy(*SITE_KEY, "block").orderBy("dt")


def lag_by_seconds(column: str, seconds: int, window: WindowSpec) -> Column:
    """Return the value of `column` exactly `seconds` earlier, or null if there is no such row."""
    return first(column).over(window.rangeBetween(-seconds, -seconds))


def merge_spans(
    spans: DataFrame, max_gap: int, aggregations: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Merge each site's spans [`start_dt`, `end_dt`] that overlap or are at most `max_gap` apart.

    `aggregations` maps each additional column to its aggregate function, such as `F.sum`. Spans
    are merged within time blocks first, so the input to the per-site pass is bounded by the time
    range: about one span per `max_gap`, regardless of the site's row count.
    """

    def merge(rows: DataFrame, partition_columns: Sequence[Column | str]) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy("start_dt")
        prior_max_end = F.max("end_dt").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = prior_max_end.isNull() | (
            col("start_dt") - prior_max_end > max_gap
        )
        return (
            rows.withColumn("opening", when(is_new_span, col("start_dt")))
            .withColumn("opened", F.max("opening").over(window))
            .groupBy(*SITE_KEY, col("opened").alias("start_dt"))
            .agg(
                F.max("end_dt").alias("end_dt"),
                *[
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ],
            )
        )

    with_block = spans.withColumn("block", floor_div("start_dt", BLOCK_SECONDS))
    return merge(merge(with_block, [*SITE_KEY, "block"]), SITE_KEY)


def to_spans(readings: DataFrame, **metrics: Column) -> DataFrame:
    """Convert each reading to a zero-length span with the `metrics` columns, for `merge_spans`."""
    return readings.select(
        *SITE_KEY,
        col("dt").alias("start_dt"),
        col("dt").alias("end_dt"),
        *[expr.alias(name) for name, expr in metrics.items()],
    )
