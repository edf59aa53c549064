"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourvane.functions.columns import named
from hourvane.sources.filesystem import TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourvane-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_shared_root(spark), label)
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder scoped to the active `scratch_scope`, or else to the application."""
    return _create_temp_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Use in long-running processes."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. The copy is Parquet, so downstream
    steps benefit from column pruning and the planner has accurate size statistics.
    """
    path = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        materialized_df.select(*map(named, rows.columns))
        if partition_by
        else materialized_df
    )


def run_in_stages(
    rows: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run the labelled stages in order, materializing each output as the next stage's input.

    Once a stage's output is written, its scratch tables and the previous output are deleted, so
    at most two copies of the data exist at a time, regardless of the number of stages.
    """
    spark, previous_folder = rows.sparkSession, None
    for label, stage in stages:
        folder = _create_temp_folder(spark, label)
        path = f"{folder.path}/rows"
        with scratch_scope():
            result_df = stage(rows)
            result_df.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        rows = spark.read.schema(result_df.schema).parquet(path)
        previous_folder = folder
    return rows
