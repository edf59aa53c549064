"""Spatial neighbor operations. Sites are matched only through equi-joins on grid cells."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    map_values,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    xxhash64,
)

from hourvane.functions import geo
from hourvane.functions.clock import DAY
from hourvane.functions.columns import ColumnOrName, any_of, let
from hourvane.functions.numbers import is_finite
from hourvane.operators.bundles import BUNDLE_COLUMN, day_bundle, apply_by_bundle
from hourvane.operators.readings import get_distinct_sites
from hourvane.operators.skew import skew_join
from hourvane.schemas import SITE_KEY
from hourvane.sources.scratch import materialize

NEIGHBOR_KEY = ("neighbor_lat", "neighbor_lon")

# Cells with more sites than this are salted to spread the search across tasks.
_SITES_PER_SALT = 256

# Tile width as a multiple of the search radius. Wider tiles leave fewer sites near a boundary.
_TILE_SIZE_RADII = 8

# Nearest-neighbor grid levels. Cells are 2**level km wide, from about a meter to the whole globe.
_FINEST_LEVEL, _COARSEST_LEVEL = -10, 14


def neighbor_distance_km() -> Column:
    """Return the distance between a row's `SITE_KEY` and `NEIGHBOR_KEY` coordinates."""
    return geo.distance_km(*SITE_KEY, *NEIGHBOR_KEY)


def _is_other_site() -> Column:
    return (col("lat") != col("neighbor_lat")) | (col("lon") != col("neighbor_lon"))


def rename_site_to_neighbor(df: DataFrame) -> DataFrame:
    """Rename the `SITE_KEY` columns to `NEIGHBOR_KEY` for the right side of a site-to-site join."""
    return df.withColumnsRenamed(dict(zip(SITE_KEY, NEIGHBOR_KEY)))


def materialize_site_points(readings: DataFrame) -> DataFrame:
    """Materialize the distinct sites with their `point` so the readings are scanned only once."""
    return materialize(
        get_distinct_sites(readings).withColumn("point", geo.point()), "sites"
    )


def find_pairs_within_radius(
    sites: DataFrame, radius_km: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Pair each site with every other site within `radius_km`. Requires a `point` column.

    Dense cells are salted: the probe side is split by salt and the cell's sites are replicated
    for each salt value. The `carry` columns are passed through from the first site of each pair.
    """
    cell_km = 2 * radius_km
    neighbors = rename_site_to_neighbor(
        sites.select(*SITE_KEY, geo.grid_cell("point", cell_km).alias("cell"))
    )
    salt_counts = neighbors.groupBy("cell").agg(
        ceil(count("*") / _SITES_PER_SALT).alias("slices")
    )
    search_cell = explode(geo.cells_within("point", radius_km, cell_km)).alias("cell")
    probes = skew_join(
        sites.select(*SITE_KEY, *carry, search_cell), salt_counts, ["cell"]
    )
    salted_probes = probes.withColumn("slice", pmod(xxhash64(*SITE_KEY), "slices"))
    replicated_neighbors = skew_join(neighbors, salt_counts, ["cell"]).withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    is_neighbor = _is_other_site() & (neighbor_distance_km() <= radius_km)
    return (
        salted_probes.join(replicated_neighbors, ["cell", "slice"])
        .filter(is_neighbor)
        .select(*SITE_KEY, *NEIGHBOR_KEY, *carry)
    )


def neighbor_check(
    readings: DataFrame, radius_km: float = 25.0, tolerance: float = 8.0
) -> DataFrame:
    """Summarize each site's deviation from the median of its neighbors at the same timestamp.

    Each site-day is packed into one row and replicated to the site's home tile and every tile in
    which it has a neighbor. Rows are collected into one array per tile and day, with at most one
    entry per nearby site. Each site then looks up its neighbors in its home tile's array.
    """
    sites = materialize_site_points(readings)
    tile_assignments = materialize(_assign_tiles(sites, radius_km), "neighbors")
    is_home_tile = col("district") == col("home")
    entries = collect_list(
        struct(*SITE_KEY, "point", "temps", is_home_tile.alias("at_home"))
    )
    deviation_stats = (
        _aggregate_site_days(readings)
        .join(tile_assignments, list(SITE_KEY))
        .withColumn("district", explode("districts"))
        .groupBy("district", "day")
        .agg(entries.alias("all"))
        .filter(size("all") > 1)
        .select(
            inline(
                _neighbor_deviations(
                    F.filter("all", lambda entry: entry["at_home"]), radius_km
                )
            )
        )
        .select(*SITE_KEY, explode("deviations").alias("deviation"))
        .groupBy(*SITE_KEY)
        .agg(
            count("deviation").alias("n_checked"),
            count_if(col("deviation") > tolerance).alias("n_outliers"),
            F.max("deviation").alias("max_deviation"),
        )
    )
    neighbor_counts = tile_assignments.select(*SITE_KEY, "n_neighbors")
    report = (
        sites.select(*SITE_KEY)
        .join(neighbor_counts, list(SITE_KEY), "left")
        .join(deviation_stats, list(SITE_KEY), "left")
    )
    return report.fillna(0, ["n_neighbors", "n_checked", "n_outliers"])


def _assign_tiles(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return each site's neighbor count, `home` tile and the tiles to replicate it to (`districts`).

    A tile is a coarse grid cell, or one salt bucket of a dense cell. Sites without neighbors are
    omitted.
    """
    site_cells = sites.withColumn(
        "cell", geo.grid_cell("point", _TILE_SIZE_RADII * radius_km)
    )
    salt_counts = site_cells.groupBy("cell").agg(
        ceil(count("*") / _SITES_PER_SALT).alias("slices")
    )
    home_tile = xxhash64("cell", pmod(xxhash64(*SITE_KEY), "slices")).alias("home")
    salted_sites = skew_join(site_cells, salt_counts, ["cell"]).select(
        *SITE_KEY, "point", home_tile
    )
    site_tiles = materialize(salted_sites, "districts")
    return (
        find_pairs_within_radius(site_tiles, radius_km, carry=["home"])
        .groupBy(*NEIGHBOR_KEY, "home")
        .count()
        .groupBy(*NEIGHBOR_KEY)
        .agg(
            F.sum("count").alias("n_neighbors"), collect_list("home").alias("districts")
        )
        .withColumnsRenamed(dict(zip(NEIGHBOR_KEY, SITE_KEY)))
        .join(site_tiles, list(SITE_KEY))
        .withColumn("districts", array_union("districts", array("home")))
    )


def _aggregate_site_days(readings: DataFrame) -> DataFrame:
    """Build a `temps` map per site and `day`, from second of day to first finite temperature."""
    day = expr(f"dt div {DAY}").alias("day")
    # Map keys cannot be null.
    second_of_day = coalesce(col("dt") % DAY, lit(0)).cast("int")
    temps = map_from_entries(sort_array(collect_list(struct(second_of_day, "temp"))))

    def build_daily_maps(df: DataFrame) -> DataFrame:
        first_temps = df.groupBy(BUNDLE_COLUMN, *SITE_KEY, "dt").agg(
            min_by("temp", "reading_id").alias("temp")
        )
        return first_temps.groupBy(BUNDLE_COLUMN, *SITE_KEY, day).agg(
            temps.alias("temps")
        )

    return apply_by_bundle(
        readings.filter(is_finite(*SITE_KEY, "temp")),
        day_bundle(*SITE_KEY),
        build_daily_maps,
    )


def _neighbor_deviations(home_entries: Column, radius_km: float) -> Column:
    """Return each entry's site and its `deviations` from the median of its neighbors in `all`."""
    max_squared_chord = geo.chord_km(lit(radius_km)) ** 2

    def median(sorted_temps: Column) -> Column:
        middle_indices = (
            shiftright(size(sorted_temps) - offset, 1) for offset in (1, 0)
        )
        return sum(get(sorted_temps, index) for index in middle_indices) / 2

    def compare_site(entry: Column) -> Column:
        def is_neighbor(other: Column) -> Column:
            squared_chord = sum(
                (other["point"][axis] - entry["point"][axis]) ** 2 for axis in geo.AXES
            )
            return (squared_chord <= max_squared_chord) & any_of(
                other[name] != entry[name] for name in SITE_KEY
            )

        def compute_deviations(neighbors: Column) -> Column:
            def deviation(second_of_day: Column, temp: Column) -> Column:
                neighbor_temps = array_compact(
                    transform(neighbors, lambda temps: temps[second_of_day])
                )
                return F.round(F.abs(temp - let(sort_array(neighbor_temps), median)), 3)

            return map_values(transform_values(entry["temps"], deviation))

        deviations = let(F.filter("all", is_neighbor)["temps"], compute_deviations)
        return struct(
            *(entry[name].alias(name) for name in SITE_KEY),
            deviations.alias("deviations"),
        )

    return transform(home_entries, compare_site)


def find_nearest_sites(readings: DataFrame, k: int = 3) -> DataFrame:
    """Find the exact `k` nearest neighbors of each site, with no distance limit.

    Each site first gets a radius guaranteed to contain its neighbors, then probes the grid level
    whose cells are about that wide. The search scales from meters in a dense town to thousands of
    kilometers over an ocean, in a single join whose size is linear in the number of sites.
    """
    sites = materialize_site_points(readings)
    search_radii = materialize(_compute_search_radii(sites, k), "radii")
    levels = [row.level for row in search_radii.select("level").distinct().collect()]
    search_cell = explode(geo.cells_within("point", col("radius"), _cell_size_km()))
    probes = search_radii.withColumn("cell", search_cell).select(
        *SITE_KEY, "radius", _cell_id("cell")
    )
    neighbors = rename_site_to_neighbor(
        _explode_grid_levels(sites, levels).drop("point")
    )
    candidates = (
        probes.join(neighbors.hint("merge"), "cell_id")
        .withColumn("distance_km", neighbor_distance_km())
        .filter(_is_other_site() & (geo.chord_km("distance_km") <= col("radius")))
    )
    distance_window = Window.partitionBy(*SITE_KEY).orderBy(
        F.round("distance_km", 6), *NEIGHBOR_KEY
    )
    ranked = candidates.withColumn("rank", row_number().over(distance_window))
    return ranked.filter(col("rank") <= k).select(
        *SITE_KEY, "rank", *NEIGHBOR_KEY, "distance_km"
    )


def _compute_search_radii(sites: DataFrame, k: int) -> DataFrame:
    """Compute each site's chord `radius` containing `k` neighbors, and the grid `level` to search.

    Any enclosing cell with more than `k` sites gives an upper bound: the distance to the farthest
    corner of their bounding box. The coarsest cell contains all sites, so it always qualifies.
    """
    site_cells = _explode_grid_levels(sites, range(_FINEST_LEVEL, _COARSEST_LEVEL + 1))
    has_enough_sites = (count("*") > k) | (F.max("level") == _COARSEST_LEVEL)
    boxes = site_cells.groupBy("cell_id").agg(
        has_enough_sites.alias("suffices"), geo.bounding_box("point").alias("box")
    )
    level = greatest(ceil(log2("radius")), lit(_FINEST_LEVEL))
    return (
        skew_join(site_cells, boxes.filter("suffices"), ["cell_id"])
        .groupBy(*SITE_KEY)
        .agg(
            (
                F.min(geo.max_distance_to_box_km("point", "box")) + geo.TOLERANCE_KM
            ).alias("radius")
        )
        .withColumn("level", least(level, lit(_COARSEST_LEVEL)).cast("int"))
        .withColumn("point", geo.point())
    )


def _explode_grid_levels(sites: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Return one row per site and `level`, with the site's `cell_id` at that level."""
    site_levels = sites.withColumn(
        "level", explode(lit(list(levels)).cast("array<int>"))
    )
    return site_levels.select("*", _cell_id(geo.grid_cell("point", _cell_size_km())))


def _cell_size_km() -> Column:
    return F.pow(lit(2.0), "level")


def _cell_id(cell: ColumnOrName) -> Column:
    """Hash the level and cell into one join key. Hash collisions only add extra candidates."""
    return xxhash64("level", cell).alias("cell_id")
