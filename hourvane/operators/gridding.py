"""Interpolate scattered site readings onto a regular latitude/longitude grid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from hourvane.functions import geo
from hourvane.functions.clock import utc_day
from hourvane.operators.readings import get_first_site_temps
from hourvane.schemas import SITE_KEY


def grid_daily_temperature(
    readings: DataFrame, points_per_degree: int = 2, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate daily mean site temperatures onto a regular grid by inverse-distance weighting.

    Each site-day is exploded to the grid points within `radius_km`; the full grid is never built.
    """
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    antimeridian_index = 180 * points_per_degree

    def get_grid_indexes(centre_column: str, half_width: Column | float) -> Column:
        first = floor((col(centre_column) - half_width) * points_per_degree)
        return sequence(
            first, floor((col(centre_column) + half_width) * points_per_degree)
        )

    tolerance_deg = math.degrees(geo.TOLERANCE_KM / geo.EARTH_RADIUS_KM)
    sin_lon_delta = math.sin(angular_radius) / cos(radians("lat"))
    lon_indexes = when(
        sin_lon_delta < 1,
        get_grid_indexes("lon", degrees(asin(sin_lon_delta)) + tolerance_deg),
    ).otherwise(sequence(lit(-antimeridian_index), lit(antimeridian_index - 1)))
    wrapped_lon_index = (
        pmod(col("column") + antimeridian_index, 2 * antimeridian_index)
        - antimeridian_index
    )
    weight = 1 / greatest("distance", lit(1.0)) ** 2
    weighted_mean = F.sum(weight * col("value")) / F.sum(weight)
    return (
        get_first_site_temps(readings.filter(geo.is_valid_coordinate()))
        .groupBy(*SITE_KEY, utc_day("dt").alias("day"))
        .agg(avg("temp").alias("value"))
        .withColumn(
            "row",
            explode(
                get_grid_indexes("lat", math.degrees(angular_radius) + tolerance_deg)
            ),
        )
        .withColumn("column", explode(lon_indexes))
        .withColumn("grid_lat", col("row") / points_per_degree)
        .withColumn("grid_lon", wrapped_lon_index / points_per_degree)
        .withColumn("distance", geo.distance_km(*SITE_KEY, "grid_lat", "grid_lon"))
        .filter((F.abs("grid_lat") <= 90) & (col("distance") <= radius_km))
        .groupBy("grid_lat", "grid_lon", "day")
        .agg(
            count("*").alias("n_sites"),
            least(greatest(weighted_mean, F.min("value")), F.max("value")).alias(
                "temp"
            ),
        )
    )
