"""Estimate each site's temperature offset from its zone, and correct zone series for it.

Within a zone, temp = level[time] + offset[site] is fitted by least squares. Eliminating the levels
leaves one linear system in the offsets, whose operator subtracts the mean offset at each timestamp
from each reading's offset and sums the result per site. The conjugate gradient method needs only
that operator, so site pairs are never generated. Preconditioning with the reading counts and
initializing at zero keeps the weighted mean of the offsets at zero without an explicit constraint.

A cohort is the set of a zone's sites that report at a timestamp. Timestamps with the same cohort
are equivalent under the operator, so each iteration reads one weighted timestamp per cohort and
its cost scales with the number of cohorts rather than the number of readings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hourvane.functions.clock import DAY, parse_utc_timestamp
from hourvane.functions.numbers import finite_or_null, floor_div, is_finite
from hourvane.operators.bundles import BUNDLE_COLUMN, day_bundle, apply_by_bundle
from hourvane.operators.ordering import with_previous_value
from hourvane.operators.series import BLOCK_SECONDS
from hourvane.operators.skew import skew_join
from hourvane.schemas import LANDING_KEY, SITE_KEY, ZONE
from hourvane.session import run_concurrently
from hourvane.sources.scratch import materialize

_ZONE_SITE_KEY = [ZONE, *SITE_KEY]
_MAX_STEPS = 10_000


def site_offsets(readings: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return `n_readings` and the `temp_offset` from the zone level for each zone and site.

    Only timestamps shared by several of a zone's sites constrain the offsets, so a site with no
    shared timestamps has offset zero. All zones are solved in parallel, and a zone stops iterating
    once the mean residual of each of its sites is within `tolerance`.
    """
    site_cohorts = materialize(_aggregate_by_site_and_cohort(readings), "stints")
    sites, shared = run_concurrently(
        readings.sparkSession,
        lambda: materialize(_compute_site_residuals(site_cohorts), "sites"),
        lambda: materialize(_select_cohort_timestamps(site_cohorts), "crews"),
    )
    state = sites.filter(col("n_shared") > 0).withColumns(
        {"temp_offset": lit(0.0), "direction": expr("residual / n_readings")}
    )
    converged_dfs, n_tracked = [], state.count()
    for _ in range(_MAX_STEPS):
        evaluated = materialize(_with_effect(state, shared), "offsets")
        state, converged = _step(evaluated, tolerance)
        converged_dfs.append(converged)
        n_active, n_unconverged = evaluated.agg(
            count("*"), count_if(_is_unconverged(tolerance))
        ).first()
        if not n_unconverged:
            offsets = reduce(DataFrame.union, converged_dfs)
            reading_counts = sites.select(*_ZONE_SITE_KEY, "n_readings")
            return reading_counts.join(offsets, _ZONE_SITE_KEY, "left").fillna(
                {"temp_offset": 0.0}
            )
        # Prune the cohorts of converged zones each time the number of active sites halves.
        if n_active <= n_tracked / 2:
            shared = materialize(
                shared.join(evaluated, _ZONE_SITE_KEY, "left_semi"), "crews"
            )
            n_tracked = n_active
    raise RuntimeError(f"the site offsets did not settle in {_MAX_STEPS} steps")


def _aggregate_by_site_and_cohort(readings: DataFrame) -> DataFrame:
    """Aggregate readings by site and cohort.

    Returns the earliest `dt`, the timestamp count as `weight`, and the summed deviation from the
    zone level as `excess`. A cohort is identified by a 128-bit hash, and `is_shared` is true if it
    has more than one site.
    """
    cohort_hashes = {
        f"crew_{seed}": bit_xor(xxhash64(lit(seed), *SITE_KEY)) for seed in range(2)
    }
    aggs = cohort_hashes | {"level": avg("temp"), "sites": count("dt")}

    def deduplicate(df: DataFrame) -> DataFrame:
        first_temp = min_by("temp", "reading_id").alias("temp")
        return df.groupBy(BUNDLE_COLUMN, *_ZONE_SITE_KEY, "dt").agg(first_temp)

    def add_stats_by_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(BUNDLE_COLUMN, "dt", ZONE)
        return deduplicate(df).withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )

    def add_stats_by_join(df: DataFrame) -> DataFrame:
        deduped = deduplicate(df)
        zone_stats = deduped.groupBy(ZONE, "dt").agg(
            *(aggs[name].alias(name) for name in aggs)
        )
        return skew_join(deduped, zone_stats, [ZONE, "dt"], "left")

    valid_readings = readings.filter(
        col(ZONE).isNotNull() & is_finite(*SITE_KEY, "temp")
    )
    enriched = apply_by_bundle(
        valid_readings, day_bundle(ZONE), add_stats_by_window, add_stats_by_join
    )
    site_cohorts = enriched.groupBy(
        *_ZONE_SITE_KEY, *cohort_hashes, (col("sites") > 1).alias("is_shared")
    ).agg(
        F.min("dt").alias("dt"),
        count("*").alias("weight"),
        F.sum(col("temp") - col("level")).alias("excess"),
    )
    return site_cohorts.drop(*cohort_hashes)


def _compute_site_residuals(site_cohorts: DataFrame) -> DataFrame:
    """Return each site's total and shared reading counts and summed deviation from the level."""
    return site_cohorts.groupBy(*_ZONE_SITE_KEY).agg(
        F.sum("weight").alias("n_readings"),
        F.sum(when(col("is_shared"), col("weight")).otherwise(0)).alias("n_shared"),
        F.sum(when(col("is_shared"), col("excess"))).alias("residual"),
    )


def _select_cohort_timestamps(site_cohorts: DataFrame) -> DataFrame:
    """Collect each shared cohort's first timestamp and weight into `times`, per site and `day`."""
    by_day = site_cohorts.filter("is_shared").groupBy(
        *_ZONE_SITE_KEY, floor_div("dt", DAY).alias("day")
    )
    return by_day.agg(sort_array(collect_list(struct("dt", "weight"))).alias("times"))


def _is_unconverged(tolerance: float) -> Column:
    """Check whether a site's mean residual exceeds `tolerance` plus its offset's rounding error."""
    error = F.abs(col("residual") / col("n_readings"))
    return is_finite(error) & (error > tolerance + 1e-12 * F.abs("temp_offset"))


def _with_effect(state: DataFrame, shared: DataFrame) -> DataFrame:
    """Add `effect`, the decrease in each site's residual for a unit step along `direction`."""
    weighted_level = (avg("direction") * col("weight")).alias("level")
    levels = (
        shared.join(state, _ZONE_SITE_KEY)
        .select(ZONE, "day", "direction", inline("times"))
        .groupBy(ZONE, "day", "dt", "weight")
        .agg(weighted_level)
        .groupBy(ZONE, "day")
        .agg(map_from_entries(collect_list(struct("dt", "level"))).alias("level_at"))
    )
    totals = (
        skew_join(shared, levels, [ZONE, "day"])
        .select(*_ZONE_SITE_KEY, "level_at", explode("times.dt").alias("dt"))
        .groupBy(*_ZONE_SITE_KEY)
        .agg(F.sum(col("level_at")[col("dt")]).alias("levels"))
    )
    effect = col("n_shared") * col("direction") - col("levels")
    return (
        state.join(totals, _ZONE_SITE_KEY).withColumn("effect", effect).drop("levels")
    )


def _step(evaluated: DataFrame, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """Run one conjugate gradient step and return active zone state and finished zone offsets."""
    n, residual, direction, effect = map(
        col, ("n_readings", "residual", "direction", "effect")
    )
    # Expand the next residual's squared norm so that one aggregation yields both alpha and beta.
    squared_norm = F.sum(residual * residual / n)
    is_active = bool_or(_is_unconverged(tolerance))
    alpha = when(is_active, try_divide(squared_norm, F.sum(direction * effect)))
    norm_delta = alpha * alpha * F.sum(effect * effect / n) - 2 * alpha * F.sum(
        residual * effect / n
    )
    beta = 1 + try_divide(norm_delta, squared_norm)
    coefficients = evaluated.groupBy(ZONE).agg(alpha.alias("step"), beta.alias("carry"))
    sites = skew_join(evaluated, coefficients, [ZONE])
    next_residual = residual - col("step") * effect
    state = sites.filter(col("step").isNotNull()).select(
        *_ZONE_SITE_KEY,
        "n_readings",
        "n_shared",
        next_residual.alias("residual"),
        (col("temp_offset") + col("step") * direction).alias("temp_offset"),
        (next_residual / n + col("carry") * direction).alias("direction"),
    )
    return state, sites.filter(col("step").isNull()).select(
        *_ZONE_SITE_KEY, "temp_offset"
    )


def homogenize(landed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adjust each landed row's temperature to its zone level by subtracting the site offset.

    The landing key allows one site per zone and hour, so a zone's series jumps whenever the source
    site changes. `site_changed` flags those rows, and `level_shift` is the part of the jump
    explained by the site change. A row whose site has no known offset keeps its temperature.
    """
    rows = landed.select(
        *LANDING_KEY, *SITE_KEY, finite_or_null("temp").alias("temp")
    ).join(offsets.drop("n_readings"), _ZONE_SITE_KEY, "left")
    timestamp = parse_utc_timestamp("locationtime")
    source_site = when(
        is_finite(*SITE_KEY) & timestamp.isNotNull(), struct(*SITE_KEY, "temp_offset")
    )
    timestamped = rows.withColumns(
        {"dt": coalesce(timestamp, lit(0)), "winner": source_site}
    )
    series = with_previous_value(
        materialize(timestamped, "zone-series"),
        [ZONE],
        ["dt"],
        "winner",
        "last",
        BLOCK_SECONDS,
    )
    site_changed = (col("winner.lat") != col("last.lat")) | (
        col("winner.lon") != col("last.lon")
    )
    return series.select(
        *LANDING_KEY,
        *SITE_KEY,
        "temp",
        "temp_offset",
        (col("temp") - zeroifnull("temp_offset")).alias("homogenized_temp"),
        coalesce(site_changed, lit(False)).alias("site_changed"),
        when(site_changed, col("temp_offset") - col("last.temp_offset")).alias(
            "level_shift"
        ),
    )
