"""Publish, discover and read Parquet datasets."""

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import element_at, lit, replace, split, url_decode
from pyspark.sql.types import StructType

from hourvane.functions.columns import named
from hourvane.sources import filesystem
from hourvane.sources.scratch import materialize, scratch_scope

SUCCESS_MARKER = "_SUCCESS"

# Valid top-level entries of a dataset: data files, partition directories, markers and metadata.
_DATASET_ENTRY_PATTERN = re.compile(
    r"part-.*|[^=]+=.*|_SUCCESS|_sources|_temporary|\.spark-staging-.*|\..*\.crc"
)

_JSON_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def rebalance(rows: DataFrame, *keys: Column) -> DataFrame:
    """Rebalance rows by `keys` before a partitioned write.

    A small partition then produces one file rather than one per task. Unlike `repartition`, this
    still splits a large partition across as many tasks as its size requires.
    """
    if not keys:
        return rows
    key_columns = {f"group_{uuid4().hex}": key for key in keys}
    return (
        rows.withColumns(key_columns).hint("rebalance", *key_columns).drop(*key_columns)
    )


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset, preserving the declared type and position of its partition columns."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*map(named, schema.names))


def _build_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Build a writer that overwrites `path`, raising if it contains anything but a dataset."""
    for name in filesystem.list_children(rows.sparkSession, path):
        if not _DATASET_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name!r}, so it is not a dataset to replace"
            )
    if is_committed(rows.sparkSession, path):
        rows = materialize(rows, "draft")
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


@scratch_scope()
def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite an entire dataset, including stale partitions, and read it back.

    The previous version is kept until all new rows are materialized elsewhere, so a failed query
    leaves it readable, and `rows` may be derived from it. The success marker is written last, so a
    dataset without one is incomplete. Call `rebalance` first if the rows span many partitions.
    """
    _build_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return read_dataset(rows.sparkSession, path, rows.schema)


@scratch_scope()
def publish_json(rows: DataFrame, path: str) -> None:
    """Overwrite a gzipped JSON Lines dataset, writing null fields explicitly."""
    _build_overwrite_writer(rows, path).options(**_JSON_OPTIONS).json(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partition_dirs: Iterable[str] = (),
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    The new files are staged and swapped in only after every task has succeeded, so `rows` may
    be computed from the partitions they replace and a failed job changes nothing. Any partition
    listed in `partition_dirs` that receives no rows is truncated.
    """
    spark = rows.sparkSession
    fingerprints = {
        folder: filesystem.fingerprint_folder(spark, folder)
        for folder in partition_dirs
    }
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    for folder, old_fingerprint in fingerprints.items():
        if (
            old_fingerprint
            and filesystem.fingerprint_folder(spark, folder) == old_fingerprint
        ):
            publish(rows.drop(*partition_by).limit(0), folder)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset at `path` has a success marker."""
    return filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")


def scan_matching(
    spark: SparkSession, pattern: str, schema: StructType, first_only: bool = False
) -> DataFrame:
    """Read the directories that match a glob, whether committed or not.

    With `first_only`, only the first match in sort order is read. The `folder` column holds each
    row's source directory name. Returns an empty DataFrame if nothing matches.
    """
    folders = filesystem.glob(spark, pattern)
    return _scan_folders(spark, folders[:1] if first_only else folders, schema)


def scan_committed(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Like `scan_matching`, but read only the directories that contain a success marker."""
    markers = filesystem.glob(spark, f"{pattern}/{SUCCESS_MARKER}")
    return _scan_folders(
        spark, [marker.rpartition("/")[0] for marker in markers], schema
    )


def _scan_folders(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).withColumn(
            "folder", lit(None).cast("string")
        )
    # All matches of a glob have the same depth. File paths are URIs, so '+' is not a space.
    depth = len(re.split("/+", folders[0]))
    segment = element_at(split("_metadata.file_path", "/+"), depth)
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) for folder in folders]
    df = spark.read.schema(schema).parquet(*escaped_paths, recursiveFileLookup=True)
    return df.withColumn("folder", url_decode(replace(segment, lit("+"), lit("%2B"))))


def read_with_merged_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with different schemas as one DataFrame, matching columns by name.

    Columns missing from a file are null in its rows. Merging the footers triggers a Spark job.
    """
    return spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
