"""Spatial analyses of sites and their readings."""

from pyspark.sql import DataFrame, SparkSession

from hourvane.operators import gridding, neighbors, places
from hourvane.operators.catalogs import extract_positions
from hourvane.sources.tables import read_readings, read_table


def neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose readings deviate from simultaneous readings within 25 km."""
    return neighbors.neighbor_check(read_readings(spark, data_dir))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbors, for use as fallbacks when its data is missing."""
    return neighbors.find_nearest_sites(read_readings(spark, data_dir))


def merge_nearby_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into places: connected components formed by linking sites within 10 km."""
    return places.merge_nearby_sites(read_readings(spark, data_dir))


def grid_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures from the site readings onto a half-degree grid."""
    return gridding.grid_daily_temperature(read_readings(spark, data_dir))


def city_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly peaks by city, taking names from the catalogs since ingestion drops them."""
    cities = extract_positions(read_table(spark, data_dir, "location_catalogs"))
    return places.compute_city_monthly_peaks(cities, read_readings(spark, data_dir))
