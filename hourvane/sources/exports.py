"""Profile readings that other jobs have exported as Parquet files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hourvane.functions.clock import utc_day
from hourvane.functions.numbers import finite_or_null
from hourvane.schemas import OBSERVATION, TABLE_SCHEMAS, ZONE, struct_of
from hourvane.sources.datasets import (
    read_with_merged_schema,
    scan_committed,
    scan_matching,
)


def describe_exports(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Summarize the exports under `root` by scan mode and directory.

    `scan` is 'glob' for all directories that match `pattern`, 'first' for the first match, and
    'committed' for every directory with a success marker, regardless of its name.
    """
    schema = struct_of(TABLE_SCHEMAS["hourly_readings"])
    scans = {
        "glob": scan_matching(spark, f"{root}/{pattern}", schema),
        "first": scan_matching(spark, f"{root}/{pattern}", schema, first_only=True),
        "committed": scan_committed(spark, f"{root}/*", schema),
    }
    combined_df = reduce(
        DataFrame.union,
        [df.withColumn("scan", lit(mode)) for mode, df in scans.items()],
    )
    return combined_df.groupBy("scan", "folder").agg(
        count("*").alias("n_rows"),
        F.min("reading_id").alias("min_reading_id"),
        F.max(finite_or_null("temp")).alias("max_temp"),
    )


def compute_daily_column_coverage(spark: SparkSession, *paths: str) -> DataFrame:
    """Count non-null values in the main columns per UTC day, across files with schema drift."""
    df = read_with_merged_schema(spark, *paths)
    missing_columns = OBSERVATION.keys() - df.columns
    df = df.withColumns(
        {name: lit(None).cast(OBSERVATION[name]) for name in missing_columns}
    )
    return df.groupBy(utc_day("dt").alias("day")).agg(
        count("*").alias("n_rows"),
        count(ZONE).alias("n_zone"),
        count("temp").alias("n_temp"),
        count("wind_speed").alias("n_wind"),
        count("rain1h").alias("n_rain"),
        F.max("temp").alias("max_temp"),
        F.max("wind_speed").alias("max_wind"),
    )
