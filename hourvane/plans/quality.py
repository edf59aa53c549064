"""Data quality plans for gaps, suspect values and revisions in the hourly archive."""

from pyspark.sql import DataFrame, SparkSession

from hourvane.operators import quality
from hourvane.sources.tables import read_readings


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each site's hourly series."""
    return quality.find_coverage_gaps(read_readings(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for gaps shorter than six hours, leaving longer gaps unfilled."""
    return quality.fill_short_gaps(read_readings(spark, data_dir))


def flag_suspect_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range, spiking and stuck temperatures before they are reported as extremes."""
    return quality.find_suspect_temps(read_readings(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history per site and hour, including later corrections that landing skips."""
    return quality.build_revision_history(read_readings(spark, data_dir))
