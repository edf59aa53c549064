"""Group sites into places (spatial clusters) and cities, which suit reports better than zones."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from hourvane.functions import geo
from hourvane.functions.clock import utc_month, format_utc_timestamp
from hourvane.functions.columns import all_of
from hourvane.functions.numbers import floor_div, is_finite
from hourvane.operators.components import connected_components
from hourvane.operators.neighbors import (
    NEIGHBOR_KEY,
    rename_site_to_neighbor,
    materialize_site_points,
    neighbor_distance_km,
)
from hourvane.operators.ordering import first_per_key
from hourvane.operators.readings import label_months
from hourvane.operators.skew import skew_join
from hourvane.schemas import SITE_KEY
from hourvane.sources.scratch import materialize


def merge_nearby_sites(readings: DataFrame, link_km: float = 10.0) -> DataFrame:
    """Cluster sites into places: connected components of sites linked at distances up to `link_km`.

    A place is identified by its site with the smallest latitude, then longitude. Cells are small
    enough that all sites in a cell are linked, so the graph has a node per cell rather than an edge
    per pair of sites, and the cost of a dense cluster is bounded by its area.
    """
    diagonal_km = geo.chord_km(lit(link_km - geo.TOLERANCE_KM))
    cell = geo.grid_cell("point", diagonal_km / math.sqrt(3))
    sites = materialize_site_points(readings).withColumn("node", cell)
    components = connected_components(_find_linked_cells(sites, link_km))
    members = sites.join(components, "node", "left").select(
        *SITE_KEY, coalesce("component", "node").alias("place")
    )
    members = materialize(members, "members")
    representative_site = F.min(struct(*SITE_KEY))
    places = members.groupBy("place").agg(
        representative_site["lat"].alias("place_lat"),
        representative_site["lon"].alias("place_lon"),
        count("*").alias("n_sites"),
    )
    return skew_join(members, places, ["place"]).drop("place")


def _find_linked_cells(sites: DataFrame, link_km: float) -> DataFrame:
    """Find the cell pairs (`a`, `b`) linked by two sites at most `link_km` apart.

    Only sites within range of the other cell's bounding box can form a link. Testing the sites of
    `a` against the site of `b` closest to their box resolves nearly every pair. For the rest, a
    semi-join compares both cells' boundary sites and stops at each site's first match.
    """
    boundary_sites = materialize(
        _find_boundary_sites(sites, link_km + geo.TOLERANCE_KM), "fringes"
    )
    pair_key = ["a", "b"]
    left_sites = boundary_sites.filter(col("a") < col("b")).drop("gap")
    right_sites = rename_site_to_neighbor(
        boundary_sites.filter(col("a") > col("b"))
    ).select(col("b").alias("a"), col("a").alias("b"), "gap", *NEIGHBOR_KEY)
    is_linked = neighbor_distance_km() <= link_km
    closest_sites = first_per_key(right_sites, pair_key, ["gap", *NEIGHBOR_KEY])
    matched_pairs = (
        skew_join(left_sites, closest_sites, pair_key)
        .filter(is_linked)
        .select(*pair_key)
        .distinct()
    )

    unmatched_sites = left_sites.join(matched_pairs, pair_key, "left_anti")
    candidates = right_sites.withColumnsRenamed({"a": "far_a", "b": "far_b"})
    is_same_pair = (col("a") == col("far_a")) & (col("b") == col("far_b"))
    return matched_pairs.union(
        unmatched_sites.join(candidates, is_same_pair & is_linked, "left_semi").select(
            *pair_key
        )
    )


def _find_boundary_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each site in cell `a` with every other cell `b` whose bounding box is within `radius_km`.

    `gap` is the distance from the site to that box.
    """
    # Boxes are looked up in a coarser grid, where each tile contains a bounded number of cells.
    tile_km = 2 * radius_km
    boxes = sites.groupBy(col("node").alias("b")).agg(
        geo.bounding_box("point").alias("box")
    )
    tiles = geo.cells_around_box("box", radius_km, tile_km)
    return (
        sites.select(*SITE_KEY, "point", col("node").alias("a"))
        .withColumn("tile", geo.grid_cell("point", tile_km))
        .join(boxes.withColumn("tile", explode(tiles)), "tile")
        .withColumn("gap", geo.min_distance_to_box_km("point", "box"))
        .filter((col("a") != col("b")) & (col("gap") <= radius_km))
        .select("a", "b", "gap", *SITE_KEY)
    )


def compute_city_monthly_peaks(
    city_positions: DataFrame, readings: DataFrame, tolerance: float = 0.00006
) -> DataFrame:
    """Compute each catalog city's monthly maximum temperature and when it first occurred.

    Reported coordinates are rounded, so a site matches every city with a position less than
    `tolerance` degrees away in both latitude and longitude. Each distinct site is matched once,
    and readings are aggregated by site and month before they are joined to cities.
    """
    cell_size = 4 * tolerance
    city_key = ["catalog_id", "city"]
    valid_readings = readings.filter(is_finite(*SITE_KEY, "temp"))
    peak = F.min(struct((-col("temp")).alias("coldness"), "dt"))
    site_months = valid_readings.groupBy(*SITE_KEY, utc_month("dt").alias("month")).agg(
        peak.alias("peak")
    )

    def explode_search_cells(name: str) -> Column:
        cell_indices = [
            floor_div(col(name) + offset, cell_size)
            for offset in (-cell_size / 3, cell_size / 3)
        ]
        return explode(array_distinct(array(*cell_indices)))

    city_cells = city_positions.withColumn(
        "row", explode_search_cells("lat")
    ).withColumn("column", explode_search_cells("lon"))
    site_cells = (
        site_months.select(*SITE_KEY)
        .distinct()
        .withColumns(
            {"row": floor_div("lat", cell_size), "column": floor_div("lon", cell_size)}
        )
    )
    within_tolerance = all_of(
        F.abs(col(a) - col(b)) < tolerance for a, b in zip(SITE_KEY, NEIGHBOR_KEY)
    )
    matches = site_cells.join(
        rename_site_to_neighbor(city_cells), ["row", "column"]
    ).filter(within_tolerance)
    return (
        matches.select(*city_key, *SITE_KEY)
        .distinct()
        .join(site_months, list(SITE_KEY))
        .groupBy(*city_key, "month")
        .agg(
            count("*").alias("n_sites"),
            (-F.min("peak")["coldness"]).alias("max_temperature"),
            format_utc_timestamp(F.min("peak")["dt"]).alias("date"),
        )
        .transform(label_months)
    )
