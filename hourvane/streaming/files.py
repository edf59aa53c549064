"""File-based streaming sources, and utilities to replay a stored table as a file stream."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hourvane.sources import filesystem
from hourvane.sources.datasets import SUCCESS_MARKER, is_committed, publish
from hourvane.streaming.state import create_stateful_session

NUM_BATCHES = 3


def read_file_stream(
    spark: SparkSession, input_path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive under `input_path`, including its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


@dataclass(frozen=True)
class Feed:
    """A stored table split into batches, which are moved to an input folder one at a time."""

    spark: SparkSession
    folder: str
    schema: StructType
    instalments: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Column,
        folder: str,
        instalments: int = NUM_BATCHES,
    ) -> Self:
        """Split `df` into batches of similar size, by ascending numeric `order_by`."""
        feed = cls(df.sparkSession, folder, df.schema, instalments)
        if not is_committed(feed.spark, f"{folder}/pending"):
            probabilities = [index / instalments for index in range(1, instalments)]
            order_values_df = df.select(order_by.cast("double").alias("order"))
            bounds = order_values_df.approxQuantile("order", probabilities, 0.05)
            batch_index = sum(
                ((order_by > bound).cast("int") for bound in bounds), lit(0)
            )
            feed._store(df, batch_index)
        filesystem.make_folder(feed.spark, f"{folder}/inbox")
        return feed

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered batches."""
        return read_file_stream(self.spark, f"{self.folder}/inbox", self.schema)

    def deliver(self, index: int) -> None:
        """Move one batch to the input folder, unless it is empty or already delivered."""
        pending_path = self._pending(index)
        if filesystem.exists(self.spark, pending_path):
            filesystem.move(self.spark, pending_path, f"{self.folder}/inbox/{index}")

    def _pending(self, index: int) -> str:
        return f"{self.folder}/pending/instalment={index}"

    def _store(self, df: DataFrame, batch_index: Column) -> None:
        """Write each batch separately, because a partitioned write would sort each input split."""
        non_empty_batches = {
            row[0] for row in df.select(batch_index).distinct().collect()
        }
        for index in range(self.instalments):
            # Overwrite output from an interrupted attempt, even if the batch is now empty.
            if index in non_empty_batches or filesystem.exists(
                self.spark, self._pending(index)
            ):
                publish(df.filter(batch_index == index), self._pending(index))
        filesystem.create_text(
            self.spark, f"{self.folder}/pending/{SUCCESS_MARKER}", ""
        )


def open_stateful_streams(
    feeds: Sequence[Feed], num_partitions: int
) -> list[DataFrame]:
    """Open each feed's stream in one stateful session with `num_partitions` state partitions."""
    session = create_stateful_session(feeds[0].spark, num_partitions)
    return [replace(feed, spark=session).stream() for feed in feeds]


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    """Resume from the checkpoint, process all available data and return the terminated query."""
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_path)
    query.awaitTermination()
    return query


def replay(
    writer: DataStreamWriter, feeds: Sequence[Feed], checkpoint_path: str
) -> None:
    """Simulate scheduled runs by resuming and stopping the query once per batch of the feeds."""
    for index in range(max(feed.instalments for feed in feeds)):
        for feed in feeds:
            feed.deliver(index)
        run_available_now(writer, checkpoint_path)
