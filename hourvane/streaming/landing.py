"""Streaming writes to the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hourvane.operators.edits import PUT_ORDER, validate_puts
from hourvane.operators.landing import land_responses
from hourvane.schemas import LONG, UTC_TIME
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.scratch import scratch_scope


def land_response_stream(
    responses_df: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataStreamWriter:
    """Insert rows with new keys from each micro-batch, recording their source `response_id`."""
    table = table.add_columns({"response_id": LONG})

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_responses(batch_df, table, f"{quarantine_path}/batch={batch_id}")

    return responses_df.writeStream.foreachBatch(process_batch)


def upsert_put_stream(
    puts_df: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataStreamWriter:
    """Upsert puts that may arrive out of order.

    Each row records its source put, so a stale put never overwrites a newer one.
    """
    table = table.add_columns({"issued_at": UTC_TIME, "put_id": LONG})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = validate_puts(
            batch_df, table.key, f"{quarantine_path}/batch={batch_id}"
        )
        table.upsert_newest(valid_df, PUT_ORDER)

    return puts_df.writeStream.foreachBatch(process_batch)
