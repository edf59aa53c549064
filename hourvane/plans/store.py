"""Queries over the object store listing."""

from pyspark.sql import DataFrame, SparkSession

from hourvane.operators import listing
from hourvane.sources.tables import read_table


def resolve_wildcard_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each wildcard path to the first object that matches it."""
    return listing.resolve_wildcards(
        read_table(spark, data_dir, "path_requests"),
        read_table(spark, data_dir, "store_objects"),
    )


def list_committed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets that have a success marker, with their files and size."""
    return listing.committed_datasets(read_table(spark, data_dir, "store_objects"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a file or committed dataset exists at each path, and summarize its contents."""
    return listing.build_inventory(
        read_table(spark, data_dir, "path_requests"),
        read_table(spark, data_dir, "store_objects"),
    )
