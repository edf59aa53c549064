"""Daily incremental loading that can resume from stored state after an interruption at any point."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import DateType

from hourvane.operators.landing import select_new_rows, stage_responses
from hourvane.operators.normalize import filter_rejected_rows
from hourvane.sources.datasets import replace_partitions
from hourvane.sources.keyed_table import KeyedTable

INCREMENT_COLUMN = "received_day"


@dataclass(frozen=True)
class IncrementalLoad:
    """Loads responses one UTC arrival day at a time, oldest first.

    A day is checkpointed in the ledger only after its rows are written, and writes are idempotent,
    so a restart neither loses nor duplicates rows. Load a day only after it has ended, because
    checkpointed days are never reprocessed.
    """

    table: KeyedTable
    ledger: KeyedTable
    quarantine_path: str

    @classmethod
    def open(cls, table: KeyedTable, state_dir: str) -> Self:
        """Start or resume a load into `table`, adding a column for each row's arrival day."""
        day_schema = {INCREMENT_COLUMN: DateType()}
        ledger = KeyedTable.create(
            table.spark, f"{state_dir}/ledger", day_schema, [INCREMENT_COLUMN]
        )
        return cls(table.add_columns(day_schema), ledger, f"{state_dir}/quarantine")

    def run(self, responses: DataFrame) -> None:
        """Load every day that is not yet in the ledger."""
        if days := self.pending_days(responses):
            staged = self.stage(responses, days)
            for day in days:
                self.store(staged, day)
                self.record(day)

    def pending_days(self, responses: DataFrame) -> list[date]:
        """Return the arrival days that are not yet in the ledger, oldest first."""
        days = responses.select(
            to_date("received_at").alias(INCREMENT_COLUMN)
        ).distinct()
        return sorted(row[0] for row in self.ledger.absent(days).collect())

    def stage(self, responses: DataFrame, days: list[date]) -> DataFrame:
        """Parse the responses for `days` in one scan and quarantine rejected rows."""
        dated = responses.withColumn(INCREMENT_COLUMN, to_date("received_at"))
        to_load = dated.filter(col(INCREMENT_COLUMN).isin(days))
        staged = stage_responses(
            to_load, self.table.key, partition_by=[INCREMENT_COLUMN]
        )
        replace_partitions(
            filter_rejected_rows(staged), self.quarantine_path, [INCREMENT_COLUMN]
        )
        return staged

    def store(self, staged: DataFrame, day: date) -> None:
        """Append one day's rows to the table, skipping existing keys."""
        self.table.append(
            select_new_rows(staged.filter(col(INCREMENT_COLUMN) == day), self.table)
        )

    def record(self, day: date) -> None:
        """Checkpoint a loaded day in the ledger."""
        self.ledger.append(
            self.table.spark.range(1).select(lit(day).alias(INCREMENT_COLUMN))
        )
