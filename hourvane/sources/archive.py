"""Archive of raw API responses: one Parquet dataset per day, in YYYY/MM/DD directories."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, to_date

from hourvane.functions.clock import day_label
from hourvane.operators.ordering import deduplicate_by_id
from hourvane.schemas import RESPONSE, struct_of
from hourvane.session import run_concurrently
from hourvane.sources import filesystem
from hourvane.sources.datasets import SUCCESS_MARKER, publish
from hourvane.sources.scratch import materialize


def archive_responses(responses: DataFrame, root: str) -> list[date]:
    """Deduplicate responses and archive them by the UTC day they were received.

    Only the days present in `responses` are overwritten. Returns those days in sorted order.
    Response bodies for new days are read and written once, regardless of the number of days.
    """
    spark = responses.sparkSession
    dated_df = responses.select(*RESPONSE, to_date("received_at").alias("day"))
    labels = (
        dated_df.select("day")
        .distinct()
        .withColumn("label", day_label("day"))
        .collect()
    )
    paths_by_day = {day: f"{root}/{label}" for day, label in labels}
    existing_days = {
        day: path
        for day, path in paths_by_day.items()
        if filesystem.exists(spark, path)
    }
    new_days = {
        day: path for day, path in paths_by_day.items() if day not in existing_days
    }
    filesystem.make_folder(spark, root)
    if new_days:
        _add_days(_deduplicate_responses(dated_df, new_days), new_days, root)
    if existing_days:
        _replace_days(_deduplicate_responses(dated_df, existing_days), existing_days)
    return sorted(paths_by_day)


def _deduplicate_responses(df: DataFrame, days: Iterable[date]) -> DataFrame:
    return deduplicate_by_id(df.filter(col("day").isin(*days)), "response_id")


def _add_days(df: DataFrame, paths_by_day: dict[date, str], root: str) -> None:
    """Write all days to a staging directory in one job, then move each partition into place."""
    spark = df.sparkSession
    staging = filesystem.TemporaryFolder(spark, root, "_staging")
    try:
        df.write.partitionBy("day").parquet(f"{staging.path}/days")
        for day, target_path in paths_by_day.items():
            staged_path = f"{staging.path}/days/day={day}"
            filesystem.create_text(spark, f"{staged_path}/{SUCCESS_MARKER}", "")
            filesystem.make_folder(spark, target_path.rpartition("/")[0])
            filesystem.move(spark, staged_path, target_path)
    finally:
        staging.remove()


def _replace_days(df: DataFrame, paths_by_day: dict[date, str]) -> None:
    if len(paths_by_day) > 1:
        df = materialize(df, "archive", partition_by=["day"])

    def write_day(day: date) -> None:
        publish(df.filter(col("day") == day).drop("day"), paths_by_day[day])

    run_concurrently(
        df.sparkSession, *[partial(write_day, day) for day in paths_by_day]
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived responses, adding a `day_label` column parsed from the file path."""
    df = spark.read.schema(struct_of(RESPONSE)).parquet(root, recursiveFileLookup=True)
    label_col = regexp_extract("_metadata.file_path", r"/(\d{4}/\d\d/\d\d)/[^/]+$", 1)
    return df.withColumn("day_label", label_col)
