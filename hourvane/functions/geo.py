"""Geospatial distances and a 3D grid index for expressing proximity joins as equi-joins.

The grid uses Cartesian coordinates rather than latitude and longitude, so the poles and the
antimeridian need no special handling. A chord is never longer than its arc, so any point within a
given great-circle distance is also within that Euclidean distance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    flatten,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

from hourvane.functions.columns import ColumnOrName, as_column
from hourvane.functions.numbers import floor_div

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Added to search radii so that sites are not missed due to rounding error or ties at six decimals.
TOLERANCE_KM = 1e-5


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = sin(radians(as_column(other_lon) - as_column(lon)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(arc_km: ColumnOrName) -> Column:
    """Convert a great-circle arc length to its chord length."""
    return 2 * EARTH_RADIUS_KM * sin(as_column(arc_km) / (2 * EARTH_RADIUS_KM))


def point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert lat/lon to an (x, y, z) struct, in km from a corner of the Earth's bounding cube."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[((u + 1) * EARTH_RADIUS_KM).alias(axis) for axis, u in zip(AXES, unit_vector)]
    )


def grid_cell(position: ColumnOrName, cell_km: float | Column) -> Column:
    """Return the grid cell containing a `point`, as a struct of three indexes."""
    position = as_column(position)
    return _cell_struct(*[floor_div(position[axis], cell_km) for axis in AXES])


def cells_within(
    position: ColumnOrName, radius_km: float | Column, cell_km: float | Column
) -> Column:
    """Return an array of all cells that may contain a point within `radius_km` of `position`."""
    return _cells_between(as_column(position), as_column(position), radius_km, cell_km)


def cells_around_box(box: ColumnOrName, radius_km: float, cell_km: float) -> Column:
    """Return an array of all cells that may be within `radius_km` of a `bounding_box`."""
    return _cells_between(
        as_column(box)["low"], as_column(box)["high"], radius_km, cell_km
    )


def _cells_between(
    low: Column, high: Column, radius_km: float | Column, cell_km: float | Column
) -> Column:
    xs, ys, zs = (
        sequence(
            floor_div(low[a] - radius_km, cell_km),
            floor_div(high[a] + radius_km, cell_km),
        )
        for a in AXES
    )
    nested_cells = transform(
        xs,
        lambda x: transform(
            ys, lambda y: transform(zs, lambda z: _cell_struct(x, y, z))
        ),
    )
    return flatten(flatten(nested_cells))


def _cell_struct(*indexes: Column) -> Column:
    return struct(*[index.alias(axis) for axis, index in zip(AXES, indexes)])


def bounding_box(position: ColumnOrName) -> Column:
    """Aggregate a group's points into a bounding box struct with corners `low` and `high`."""
    position = as_column(position)
    low = struct(*[F.min(position[axis]).alias(axis) for axis in AXES])
    high = struct(*[F.max(position[axis]).alias(axis) for axis in AXES])
    return struct(low.alias("low"), high.alias("high"))


def min_distance_to_box_km(position: ColumnOrName, box: ColumnOrName) -> Column:
    """Return a lower bound on the Euclidean distance from `position` to any point in `box`."""
    return _euclidean_norm(
        [greatest(low, -high, lit(0.0)) for low, high in _box_offsets(position, box)]
    )


def max_distance_to_box_km(position: ColumnOrName, box: ColumnOrName) -> Column:
    """Return an upper bound on the Euclidean distance from `position` to any point in `box`."""
    return _euclidean_norm(
        [greatest(-low, high) for low, high in _box_offsets(position, box)]
    )


def _box_offsets(
    position: ColumnOrName, box: ColumnOrName
) -> list[tuple[Column, Column]]:
    position, box = as_column(position), as_column(box)
    return [(box["low"][a] - position[a], box["high"][a] - position[a]) for a in AXES]


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
