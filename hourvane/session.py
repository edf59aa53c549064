"""Spark session configuration and concurrent execution of job steps."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Accept JSON documents with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Response bodies and readings compress about 20x, so even small inputs warrant several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, a broadcast uses far more memory than the planner's size estimate.
    "spark.sql.autoBroadcastJoinThreshold": "3m",
    # Likewise, Spark's default partition sizes would give a task gigabytes to sort, hash or cache.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_STARTUP_CONF = {
    # For user-written SQL reports; the library's own results do not depend on the time zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_session_defaults(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply default settings to a session without overriding explicitly set values."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 32) -> Iterator[None]:
    """Temporarily make partitioned writes keep one file open per partition instead of sorting.

    A task that writes more than `open_files` partitions falls back to sorting its remaining rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, open_files)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hourvane").config(
        map=_STARTUP_CONF | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return apply_session_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. All steps finish before the first failure is raised.
    """
    # Each thread gets its own copy of the caller's job group, scheduler pool and context.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
