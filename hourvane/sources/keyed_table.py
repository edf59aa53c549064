"""A Parquet table whose writers maintain one row per key."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_substr, substring
from pyspark.sql.types import DataType, StructType

from hourvane.functions.columns import named
from hourvane.operators.ordering import last_per_key
from hourvane.schemas import TEXT, struct_of
from hourvane.sources import filesystem
from hourvane.sources.datasets import rebalance, replace_partitions

# The partition column. The hyphen prevents collisions with fields returned by the service.
PERIOD_COLUMN = "table-period"
# The partition column for tables whose layout metadata does not specify one.
_FALLBACK_PERIOD_COLUMN = "table_period"
UNDATED = "undated"

# Patterns that extract the partition value from the time column, cast to a string.
_GRAIN_PATTERNS = {"month": r"^\d{4}-[01]\d", "day": r"^\d{4}-[01]\d-[0-3]\d"}
_LAYOUT_FOLDER = "_layout"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned Parquet table with schema and key metadata stored alongside the data files.

    The table is partitioned by the month or day of `time_column`. That column is part of the key,
    so a write reads and rewrites only the affected partitions. The folder is readable by any
    Parquet reader. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: dict[str, DataType]
    key: list[str]
    time_column: str | None
    grain: str
    period_column: str = PERIOD_COLUMN

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        columns: dict[str, DataType],
        key: Sequence[str],
        time_column: str | None = None,
        grain: str = "month",
    ) -> Self:
        """Create an empty table, or open an existing one without changing its rows or key."""
        if not key or not set(key) <= set(columns):
            raise ValueError(f"the key {list(key)} must be made of the table's columns")
        if time_column is not None and time_column not in key:
            raise ValueError(f"the time column {time_column!r} must be part of the key")
        if grain not in _GRAIN_PATTERNS:
            raise ValueError(
                f"the grain must be one of {sorted(_GRAIN_PATTERNS)}, not {grain!r}"
            )
        if filesystem.read_latest_record(spark, f"{path}/{_LAYOUT_FOLDER}"):
            return cls.open(spark, path)
        return cls(
            spark, path, dict(columns), list(key), time_column, grain
        )._record_layout()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the layout metadata stored at `path`."""
        layout = filesystem.read_latest_record(spark, f"{path}/{_LAYOUT_FOLDER}")
        if not layout:
            raise FileNotFoundError(f"there is no keyed table at {path}")
        columns = {
            field.name: field.dataType
            for field in StructType.fromJson(layout["schema"])
        }
        table = cls(
            spark, path, columns, layout["key"], layout["time_column"], layout["grain"]
        )
        return replace(
            table, period_column=layout.get("period_column", _FALLBACK_PERIOD_COLUMN)
        )

    def add_columns(self, columns: dict[str, DataType]) -> Self:
        """Add columns without rewriting data. The new columns are null for existing rows."""
        new_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.columns
        }
        return (
            replace(self, columns=self.columns | new_columns)._record_layout()
            if new_columns
            else self
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read(self._stored_periods())

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` maps to, without listing files in any other partition.

        This eagerly evaluates the time column of `df`, so `df` should be cheap to scan.
        """
        return self._read(self._stored_periods_of(df))

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the rows for the given 'YYYY-MM' months."""
        return self._read(
            {period for period in self._stored_periods() if period[:7] in months}
        )

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the rows for the given days. The time column must be a date."""
        day_strings = [str(day or UNDATED) for day in days]
        periods = {
            p
            for p in self._stored_periods()
            if any(s.startswith(p) for s in day_strings)
        }
        day = named(self.time_column)
        return self._read(periods).filter(day.isin(*filter(None, days)) | day.isNull())

    def versions(self) -> dict[str, str]:
        """Return a fingerprint per partition that changes on every write. No files are opened."""
        return {
            p: filesystem.fingerprint_folder(self.spark, self._folder(p))
            for p in self._stored_periods()
        }

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table."""
        return df.join(self.read_periods_of(df), self.key, "left_anti")

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows. Their keys must be unique and not already in the table.

        Set `gather=False` to skip the shuffle when the input is already clustered by day.
        """
        output_df = self._arranged(df, gather)
        output_df.write.parquet(
            self.path, mode="append", partitionBy=self.period_column
        )

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. Input keys must be unique.

        This is idempotent, and a retry completes a partially applied insert.
        """
        self.append(self.absent(df))

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite the partitions that `df` maps to.

        If any task fails permanently, the table is left unchanged. On success, DataFrames
        previously read from those partitions become stale.
        """
        replace_partitions(self._arranged(df), self.path, [self.period_column])

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that `changes_df` maps to with `merge_fn(existing rows)`."""
        periods = self._stored_periods_of(changes_df)
        merged_df = self._arranged(merge_fn(self._read(periods)))
        replace_partitions(
            merged_df, self.path, [self.period_column], map(self._folder, periods)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace whole rows. Input keys must be unique."""
        self.merge(df, lambda existing_df: upsert_rows(existing_df, df, self.key))

    def upsert_newest(self, df: DataFrame, version_columns: Sequence[str]) -> None:
        """Keep the latest row per key by `version_columns`, across existing and incoming rows."""

        def get_latest_records(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(self._conform(df))
            return last_per_key(combined_df, self.key, version_columns)

        self.merge(df, get_latest_records)

    def _stored_periods(self) -> set[str]:
        entries = [
            name.partition("=")
            for name in filesystem.list_children(self.spark, self.path)
        ]
        return {value for name, _, value in entries if name == self.period_column}

    def _stored_periods_of(self, df: DataFrame) -> set[str]:
        periods = self._stored_periods()
        if periods and self.time_column is not None:
            periods &= {
                row[0] for row in df.select(self._period()).distinct().collect()
            }
        return periods

    def _folder(self, period: str) -> str:
        return f"{self.path}/{self.period_column}={period}"

    def _read(self, periods: set[str]) -> DataFrame:
        if not periods:
            # limit(0) lets the optimizer eliminate joins against the empty relation.
            return self._conform(self.spark.range(0).drop("id")).limit(0)
        folders = map(self._folder, sorted(periods))
        return self.spark.read.schema(struct_of(self.columns)).parquet(*folders)

    def _period(self) -> Column:
        if self.time_column is None:
            return lit(UNDATED)
        prefix = regexp_substr(
            named(self.time_column).cast(TEXT), lit(_GRAIN_PATTERNS[self.grain])
        )
        return coalesce(prefix, lit(UNDATED))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to the table schema, filling missing columns with null."""
        input_columns = set(df.columns)
        columns = [
            (named(name) if name in input_columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in self.columns.items()
        ]
        return df.select(*columns)

    def _arranged(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Conform `df` to the schema, add the partition column and optionally rebalance by day."""
        output_df = self._conform(df).withColumn(self.period_column, self._period())
        if self.time_column is None or not gather:
            return output_df
        return rebalance(
            output_df, substring(named(self.time_column).cast(TEXT), 1, 10)
        )

    def _record_layout(self) -> Self:
        if self.period_column in map(str.lower, self.columns):
            raise ValueError(
                f"the name {self.period_column!r} is reserved for the partition"
            )
        if len(set(map(str.lower, self.columns))) < len(self.columns):
            raise ValueError("column names must differ by more than their case")
        layout = {
            "schema": struct_of(self.columns).jsonValue(),
            "key": self.key,
            "time_column": self.time_column,
            "grain": self.grain,
            "period_column": self.period_column,
        }
        filesystem.append_record(self.spark, f"{self.path}/{_LAYOUT_FOLDER}", layout)
        return self


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert whole rows into `existing_df`. Columns missing or null in an update become null."""
    return existing_df.join(updates_df, list(key), "left_anti").unionByName(
        updates_df, allowMissingColumns=True
    )
