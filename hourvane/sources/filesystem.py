"""Metadata operations on Hadoop-compatible file systems. No table data is read or written."""

import json
import re
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Hash the names, sizes and modification times of a directory's immediate children.

    Uses a constant number of JVM calls, regardless of the number of entries.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return ""
    listing = spark._jvm.scala.Predef.genericWrapArray(
        fs.listStatus(hadoop_path)
    ).mkString("\n")
    normalized_entries = sorted(re.sub(r"access_time=\d+", "", listing).split("\n"))
    return sha256("\n".join(normalized_entries).encode()).hexdigest()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a path within one file system, raising FileExistsError if the target exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest record written to `folder` by `append_record`, or None if there is none."""
    names = _list_record_files(spark, folder)
    return json.loads(read_text(spark, f"{folder}/{names[-1]}")) if names else None


def append_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Write a record as the next numbered JSON file in `folder`, never modifying earlier ones."""
    sequence_number = len(_list_record_files(spark, folder)) + 1
    create_text(spark, f"{folder}/{sequence_number:06d}.json", json.dumps(record))


def _list_record_files(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_children(spark, folder) if name.endswith(".json")]
