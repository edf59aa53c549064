"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from hourvane.schemas import TABLE_SCHEMAS, struct_of
from hourvane.session import apply_session_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder) with its declared schema."""
    return (
        apply_session_defaults(spark)
        .read.schema(struct_of(TABLE_SCHEMAS[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of hourly readings, the input to most analyses."""
    return read_table(spark, data_dir, "hourly_readings")


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read location catalogs from JSON files, one document per file.

    `path` is a file, a folder or a glob. Each `catalog_id` is a hash of the file path.
    """
    files_df = apply_session_defaults(spark).read.text(path, wholetext=True)
    catalog_id = xxhash64("_metadata.file_path")
    return files_df.select(catalog_id.alias("catalog_id"), col("value").alias("body"))
