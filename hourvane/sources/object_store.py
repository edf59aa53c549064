"""Distributed listing of a file system or object store, as input for `operators.listing`."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from hourvane.schemas import TABLE_SCHEMAS, struct_of
from hourvane.sources.scratch import materialize

_OBJECT_SCHEMA = struct_of(TABLE_SCHEMAS["store_objects"])


def list_objects(spark: SparkSession, buckets: Mapping[str, str]) -> DataFrame:
    """Recursively list all files under the given roots, using the `store_objects` schema.

    `buckets` maps a bucket name to a URI that PyArrow can open on the executors. Folders at the
    same depth are listed in parallel. Unlike Spark's file sources, this includes empty files and
    names starting with '_' or '.', such as success markers. If the store publishes an inventory,
    reading that is cheaper.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = {name: fs.FileSystem.from_uri(uri) for name, uri in buckets.items()}
        for batch in batches:
            for folder in batch.to_pylist():
                filesystem, root = roots[folder["bucket_name"]]
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder['object_key']}")
                )
                entries = [
                    folder | _to_object_record(folder["object_key"], info)
                    for info in file_infos
                ]
                yield pa.RecordBatch.from_pylist(
                    entries, to_arrow_schema(_OBJECT_SCHEMA)
                )

    is_folder = col("size_bytes").isNull()
    level_dfs = [
        spark.createDataFrame(
            [("", name, None, None) for name in buckets], _OBJECT_SCHEMA
        )
    ]
    while not level_dfs[-1].where(is_folder).isEmpty():
        folders_df = (
            level_dfs[-1]
            .where(is_folder)
            .repartition(spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            materialize(folders_df.mapInArrow(list_folders, _OBJECT_SCHEMA), "listing")
        )
    return reduce(DataFrame.union, level_dfs).where(~is_folder)


def _to_object_record(prefix: str, info: fs.FileInfo) -> dict:
    if info.type == fs.FileType.Directory:
        return {"object_key": f"{prefix}{info.base_name}/"}
    return {
        "object_key": prefix + info.base_name,
        "size_bytes": info.size,
        "modified_at": info.mtime.replace(tzinfo=None),
    }
