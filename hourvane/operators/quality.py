"""Data quality operators for gaps, anomalies and revisions in each site's hourly time series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from hourvane.functions.clock import HOUR
from hourvane.functions.numbers import floor_div, is_finite
from hourvane.operators.bundles import BUNDLE_COLUMN, apply_by_bundle
from hourvane.operators.ordering import BLOCK_SIZE, with_row_number, with_previous_value
from hourvane.operators.readings import get_first_site_temps, zone_temps
from hourvane.operators.series import split_into_time_blocks
from hourvane.operators.skew import skew_join
from hourvane.schemas import SITE_KEY, ZONE
from hourvane.sources.scratch import materialize

PLAUSIBLE_KELVIN = (180, 335)
SPIKE_KELVIN = 10
STUCK_READINGS = 6

# The lookback and lookahead needed to compute a reading's quality flags.
_CONTEXT_SECONDS = (STUCK_READINGS - 1) * HOUR


def find_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Find every run of clock hours with no temperature between a site's first and last hour.

    Covered hours are packed into 64-bit bitmaps before the shuffle, which also deduplicates them.
    The window then processes only the runs of set bits.
    """
    hour = floor_div("dt", HOUR)
    hour_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(hour, 64).cast("int")
    )
    bitmaps = (
        readings.filter(is_finite(*SITE_KEY, "temp"))
        .groupBy(*SITE_KEY, floor_div(hour, 64).alias("word"))
        .agg(bit_or(hour_mask).alias("bits"))
    )

    def find_boundary_hours(shifted_bits: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(shifted_bits))
        offsets = F.filter(
            sequence(lit(0), lit(63)), lambda i: bit_get(boundary_bits, i) == 1
        )
        return transform(offsets, lambda i: col("word") * 64 + i)

    run_starts = find_boundary_hours(shiftleft("bits", 1)).alias("first")
    run_ends = find_boundary_hours(shiftrightunsigned("bits", 1)).alias("last")
    run_boundaries = bitmaps.select(*SITE_KEY, run_starts, run_ends)
    runs = run_boundaries.select(*SITE_KEY, inline(arrays_zip("first", "last")))
    gap_from = lag("last").over(Window.partitionBy(*SITE_KEY).orderBy("first")) + 1
    return (
        runs.withColumn("gap_from", gap_from)
        .filter(col("gap_from") < col("first"))
        .select(
            *SITE_KEY,
            (col("gap_from") * HOUR).alias("gap_start"),
            ((col("first") - 1) * HOUR).alias("gap_end"),
            (col("first") - col("gap_from")).alias("n_hours"),
        )
    )


def fill_short_gaps(readings: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Linearly interpolate on-the-hour temperatures between readings at most `max_gap` apart."""
    block_rows, window = split_into_time_blocks(
        get_first_site_temps(readings), look_back=max_gap
    )
    pairs = block_rows.select(
        *SITE_KEY,
        "is_own",
        lag("dt").over(window).alias("before_dt"),
        lag("temp").over(window).alias("before_temp"),
        col("dt").alias("after_dt"),
        col("temp").alias("after_temp"),
    )
    start, end = col("before_dt"), col("after_dt")
    start_temp = col("before_temp")
    end_temp = col("after_temp")
    first_hour = (floor_div(start, HOUR) + 1) * HOUR
    interpolated_temp = start_temp + (end_temp - start_temp) * (
        (col("dt") - start) / (end - start)
    )
    return (
        pairs.filter(col("is_own") & (end - start <= max_gap) & (first_hour < end))
        .withColumn("dt", explode(sequence(first_hour, end - 1, lit(HOUR))))
        .select(
            *SITE_KEY, "dt", "before_dt", "after_dt", interpolated_temp.alias("temp")
        )
    )


def find_suspect_temps(readings: DataFrame) -> DataFrame:
    """Return the readings flagged as `out_of_range`, `spike` or `stuck`.

    Consecutive readings are adjacent if they are at most an hour apart. A spike is more than ten
    kelvin above both adjacent readings, or below both. A stuck reading belongs to a run of at
    least six adjacent readings with the same value.
    """
    flags = {
        "out_of_range": ~col("temp").between(*PLAUSIBLE_KELVIN),
        "spike": _is_spike(),
    }
    block_rows, window = split_into_time_blocks(
        get_first_site_temps(readings), _CONTEXT_SECONDS, _CONTEXT_SECONDS
    )
    flagged = (
        _with_adjacent_values(block_rows, window)
        .withColumns(flags)
        .filter("out_of_range OR spike OR stuck")
    )
    return flagged.select(*SITE_KEY, "dt", "temp", *flags, "stuck")


def filter_valid_temps(readings: DataFrame) -> DataFrame:
    """Return the distinct `zone_temps` rows that pass the range, spike and stuck checks.

    Every version of a reading is compared with the adjacent hours, so a spike is dropped even if it
    was revised, while a valid correction is kept. Rows without a site have no adjacent readings and
    get only the range check.
    """
    is_plausible = col(ZONE).isNotNull() & col("temp").between(*PLAUSIBLE_KELVIN)
    in_series = (is_finite(*SITE_KEY, "temp") & col("dt").isNotNull()).eqNullSafe(True)

    def drop_anomalies(df: DataFrame) -> DataFrame:
        block_key = [BUNDLE_COLUMN, *SITE_KEY, "block"]
        per_timestamp = df.groupBy(*block_key, "dt", "is_own").agg(
            min_by("temp", "reading_id").alias("temp"),
            collect_set(when(is_plausible, struct(ZONE, "temp"))).alias("versions"),
        )
        with_adjacent = _with_adjacent_values(
            per_timestamp, Window.partitionBy(*block_key).orderBy("dt")
        )
        versions = with_adjacent.withColumnRenamed("temp", "first_temp").select(
            "*", inline("versions")
        )
        is_stuck = (col("stuck") & (col("temp") == col("first_temp"))).eqNullSafe(True)
        return versions.filter(~_is_spike() & ~is_stuck).select(
            BUNDLE_COLUMN, ZONE, *SITE_KEY, "dt", "temp"
        )

    block_rows, _ = split_into_time_blocks(
        readings.filter(in_series), _CONTEXT_SECONDS, _CONTEXT_SECONDS
    )
    series_temps = apply_by_bundle(
        block_rows, xxhash64(*SITE_KEY, "block"), drop_anomalies
    )
    standalone_temps = zone_temps(readings.filter(is_plausible & ~in_series)).distinct()
    return materialize(series_temps.unionByName(standalone_temps), "screened")


def _with_adjacent_values(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the adjacent `earlier` and `later` values and a `stuck` flag, then drop block overlap rows."""
    steps = STUCK_READINGS - 1

    def adjacent_temp(offset: int) -> Column:
        is_adjacent = F.abs(col("dt") - lag("dt", offset).over(window)) <= HOUR
        return when(is_adjacent, lag("temp", offset).over(window))

    unchanged_count = count_if(col("temp") == col("earlier"))
    return (
        df.withColumns({"earlier": adjacent_temp(1), "later": adjacent_temp(-1)})
        .withColumn(
            "ends_chain",
            unchanged_count.over(window.rowsBetween(1 - steps, 0)) == steps,
        )
        .withColumn("stuck", bool_or("ends_chain").over(window.rowsBetween(0, steps)))
        .filter("is_own")
    )


def _is_spike() -> Column:
    def exceeds_threshold(delta: Column) -> Column:
        # Rounding is slow, so apply it only to the few deltas that pass the unrounded check.
        return (delta > SPIKE_KELVIN) & (F.round(delta, 3) > SPIKE_KELVIN)

    prev_delta, next_delta = (col("temp") - col(name) for name in ("earlier", "later"))
    is_spike = (exceeds_threshold(prev_delta) & exceeds_threshold(next_delta)) | (
        exceeds_threshold(-prev_delta) & exceeds_threshold(-next_delta)
    )
    return coalesce(is_spike, lit(False))


def build_revision_history(
    readings: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build an SCD Type 2 history for every site and timestamp whose temperature was revised.

    A version starts whenever a reading differs from the previous one in arrival order, and is
    valid until `to_reading_id`. The input is first filtered to the few hours with revisions.
    """
    key = [*SITE_KEY, "dt"]
    valid_readings = readings.filter(is_finite(*SITE_KEY, "temp")).select(
        *key, "reading_id", "load_id", "temp"
    )
    revision_flags = valid_readings.groupBy(*key).agg(
        (F.min("temp") < F.max("temp")).alias("varies")
    )
    revised_readings = skew_join(
        valid_readings.distinct(), revision_flags.filter("varies").drop("varies"), key
    )
    with_previous = with_previous_value(
        materialize(revised_readings, "revised"),
        key,
        ["reading_id"],
        "temp",
        "earlier",
        block_size,
    )
    changes = with_previous.filter(~col("temp").eqNullSafe(col("earlier"))).drop(
        "earlier"
    )
    numbered = with_row_number(
        materialize(changes, "changes"), key, ["reading_id"], "n", block_size
    )

    # Each change opens a new version and closes the previous one.
    version_boundaries = numbered.withColumn(
        "version", explode(array("n", col("n") + 1))
    )
    is_version_start = col("version") > col("n")
    versions = version_boundaries.groupBy(*key, "version").agg(
        F.max(when(is_version_start, col("temp"))).alias("temp"),
        F.max(when(is_version_start, col("reading_id"))).alias("from_reading_id"),
        F.max(when(is_version_start, col("load_id"))).alias("load_id"),
        F.max(when(~is_version_start, col("reading_id"))).alias("to_reading_id"),
    )
    return versions.filter(col("version") > 0).withColumn(
        "version", col("version").cast("int")
    )
