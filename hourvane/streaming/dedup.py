"""Streaming deduplication that writes each distinct reading exactly once.

The target table serves as the deduplication state. Each micro-batch is checked against only the
days it covers using a columnar anti-join, which is several times faster than per-row state store
lookups. There is no state to expire, and replaying a micro-batch adds no rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from hourvane.functions.clock import DAY, fractional_epoch_seconds, utc_day
from hourvane.functions.columns import all_of
from hourvane.operators.catalogs import MAX_LOOKBACK_DAYS
from hourvane.operators.readings import nullify_non_finite
from hourvane.schemas import OBSERVATION, SITE_KEY, ZONE
from hourvane.session import run_concurrently
from hourvane.sources.datasets import publish
from hourvane.sources.keyed_table import KeyedTable

READING_COLUMNS = (ZONE, *SITE_KEY, "dt", "temp")


def open_readings_table(
    spark: SparkSession, path: str, grain: str = "month"
) -> KeyedTable:
    """Create or open a table of distinct readings with `READING_COLUMNS` and a `day` column."""
    columns = {"day": DateType()} | {
        name: OBSERVATION[name] for name in READING_COLUMNS
    }
    return KeyedTable.create(spark, path, columns, list(columns), "day", grain)


def append_new_readings(table: KeyedTable, readings_df: DataFrame) -> list[date | None]:
    """Append readings not already in `table` and return all days present in the input.

    `table` comes from `open_readings_table`. Rows are compared using null-safe equality.
    """
    incoming_df = readings_df.select(utc_day("dt").alias("day"), *READING_COLUMNS)
    days = [row.day for row in incoming_df.select("day").distinct().collect()]
    existing_df = table.read_days(days)
    join_condition = all_of(
        incoming_df[name].eqNullSafe(existing_df[name]) for name in READING_COLUMNS
    )
    table.append(incoming_df.distinct().join(existing_df, join_condition, "left_anti"))
    return days


def write_distinct_readings(
    readings_df: DataFrame,
    table: KeyedTable,
    late_path: str,
    lookback: int = MAX_LOOKBACK_DAYS * DAY,
) -> DataStreamWriter:
    """Append distinct readings to a readings table, replacing non-finite numbers with null.

    Rows that arrive more than `lookback` seconds after their event time go to `late_path` instead,
    so no micro-batch checks hours outside the lookback window.
    """
    is_late = fractional_epoch_seconds("arrived_at") - col("dt") > lookback

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_readings(
                table, nullify_non_finite(batch_df.filter(~is_late))
            ),
            lambda: publish(batch_df.filter(is_late), f"{late_path}/batch={batch_id}"),
        )

    return readings_df.writeStream.foreachBatch(process_batch)
