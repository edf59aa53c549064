"""Helpers for building small input tables and collecting results as Python values."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hourvane.schemas import TABLE_SCHEMAS, struct_of

_NOON = datetime(2024, 3, 1, 12)

# Default values for non-nullable columns, used unless a test overrides them.
_DEFAULTS = {
    "hourly_readings": {"load_id": 1, "job_id": "job", "arrived_at": _NOON},
    "api_responses": {
        "run_id": 1,
        "req_lat": 1.0,
        "req_lon": 1.0,
        "req_dt": 0,
        "received_at": _NOON,
        "latency_ms": 1,
        "http_status": 200,
    },
}


def epoch(text: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. An omitted leading ID is the 1-based row number."""
    first_column = next(iter(TABLE_SCHEMAS[table_name]))
    rows_with_defaults = [
        _DEFAULTS.get(table_name, {})
        | ({first_column: row_number} if first_column.endswith("_id") else {})
        | row
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(struct_of(TABLE_SCHEMAS[table_name]))
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the same schema and defaults as `arrow_table`."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), struct_of(TABLE_SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_response(
    timezone: str | None, *hourly: dict, lat: float = 1, **columns
) -> dict:
    """Build an API response row whose JSON body contains the given hourly records."""
    body = {"lat": lat, "lon": 1, "timezone": timezone, "hourly": hourly}
    return {"body": json.dumps(body), **columns}


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet part file under `directory` to its modification time."""
    files = Path(directory).rglob("part-*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}
