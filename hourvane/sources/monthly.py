"""Reports stored as Parquet partitioned by year and month."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, substring

from hourvane.sources import filesystem
from hourvane.sources.datasets import (
    rebalance,
    is_committed,
    publish,
    read_dataset,
    replace_partitions,
)
from hourvane.sources.keyed_table import UNDATED, KeyedTable

_PARTITION_COLUMNS = ("year", "month_of_year")


def publish_by_month(df: DataFrame, path: str, time_column: str) -> DataFrame:
    """Overwrite the full dataset and read it back.

    `time_column` is a date or a string starting with 'YYYY-MM'. Rows with any other value go to
    the null partition.
    """
    return publish(
        _with_partition_columns(df, time_column), path, _PARTITION_COLUMNS
    ).drop(*_PARTITION_COLUMNS)


def republish_months(
    df: DataFrame, path: str, time_column: str, months: Collection[str] = ()
) -> DataFrame:
    """Overwrite only the month partitions present in `df` and read back the full dataset.

    Any 'YYYY-MM' partition listed in `months` that has no rows in `df` is cleared.
    """
    folders = [f"{path}/year={month[:4]}/month_of_year={month[5:]}" for month in months]
    replace_partitions(
        _with_partition_columns(df, time_column), path, _PARTITION_COLUMNS, folders
    )
    return read_dataset(df.sparkSession, path, df.schema)


def keep_current(
    table: KeyedTable,
    report: Callable[[DataFrame], DataFrame],
    path: str,
    time_column: str,
) -> DataFrame:
    """Incrementally refresh a report whose months are independent, and return the full report.

    The source partition versions are stored with the report, and only months that have changed
    since are read and overwritten. This works regardless of who wrote to the table or where a
    previous run stopped. A report without version metadata gets a full refresh.
    """
    spark = table.spark
    versions_path = f"{path}/_sources"
    previous_versions = (
        filesystem.read_latest_record(spark, versions_path)
        if is_committed(spark, path)
        else None
    )
    current_versions = table.versions()
    changed_months = {
        period[:7]
        for period, _ in current_versions.items() ^ (previous_versions or {}).items()
    }
    if previous_versions is None or UNDATED in changed_months:
        published_df = publish_by_month(report(table.read()), path, time_column)
    elif changed_months:
        in_changed_months = substring(table.time_column, 1, 7).isin(changed_months)
        report_df = report(
            table.read_months({*changed_months, UNDATED}).filter(in_changed_months)
        )
        published_df = republish_months(report_df, path, time_column, changed_months)
    else:
        return read_dataset(spark, path, report(table.read_months(())).schema)
    filesystem.append_record(spark, versions_path, current_versions)
    return published_df


def _with_partition_columns(df: DataFrame, time_column: str) -> DataFrame:
    time_string = col(time_column).cast("string")
    year_and_month = [
        regexp_extract(time_string, r"^(\d{4})-(\d\d)", group) for group in (1, 2)
    ]
    rebalanced_df = rebalance(df, substring(time_string, 1, 10))
    return rebalanced_df.withColumns(dict(zip(_PARTITION_COLUMNS, year_and_month)))
