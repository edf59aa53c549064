"""Setup of a plan's output warehouse and its working copy of the landing table."""

from pyspark.sql import SparkSession

from hourvane.jobs import run_job
from hourvane.settings import Warehouse, load_settings
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.scratch import create_scratch_folder
from hourvane.sources.tables import read_table

# Job id under which plans write raw responses and quarantined rows.
JOB_ID = "plan"

# Spark config key that selects which environment's settings the plans use.
ENVIRONMENT_OPTION = "spark.hourvane.environment"


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Return the session environment's warehouse, at `out_dir` or in a new scratch directory."""
    settings = load_settings(spark.conf.get(ENVIRONMENT_OPTION, "dev"))
    return Warehouse(out_dir or create_scratch_folder(spark, "warehouse"), settings)


def seeded_landing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> KeyedTable:
    """Return the warehouse's landing table, created if needed and seeded from `landed_hours`."""
    table = run_job(spark, "create", warehouse)
    table.insert_absent(read_table(spark, data_dir, "landed_hours"))
    return table
