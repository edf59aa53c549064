"""Report tables updated incrementally from a stream of readings. Late data is never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from hourvane.functions.clock import (
    HOUR,
    utc_day,
    utc_month,
    format_utc_timestamp,
    year_month,
)
from hourvane.functions.numbers import is_finite
from hourvane.operators.ordering import prefilter_top_n
from hourvane.operators.readings import zone_temps
from hourvane.operators.reports import filter_to_zone_maximum, daily_stats
from hourvane.operators.series import to_spans, merge_spans
from hourvane.schemas import DOUBLE, LONG, SITE_KEY, TABLE_SCHEMAS, TEXT, ZONE
from hourvane.sources import filesystem
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.scratch import materialize, scratch_scope
from hourvane.streaming.dedup import append_new_readings, open_readings_table

FREEZING_KELVIN = 273.15
FROST_GAP = 2 * HOUR

DAILY_STATS_SCHEMA = {
    "day": DateType(),
    "n_readings": LONG,
    "avg": DOUBLE,
    "min_tmp": DOUBLE,
    "max_location": TEXT,
    "min_loc": TEXT,
}
MONTHLY_PEAKS_SCHEMA = {
    ZONE: TEXT,
    "year_month": TEXT,
    "max_temperature": DOUBLE,
    "n_times": LONG,
    "date": TEXT,
}
LATEST_CONDITIONS_SCHEMA = {
    name: TABLE_SCHEMAS["hourly_readings"][name]
    for name in (
        *SITE_KEY,
        "dt",
        "reading_id",
        ZONE,
        "temp",
        "humidity",
        "weather_main",
    )
}
FROST_SPELLS_SCHEMA = {
    "lat": DOUBLE,
    "lon": DOUBLE,
    "start_dt": LONG,
    "end_dt": LONG,
    "n_times": LONG,
    "min_temp": DOUBLE,
    "start_day": DateType(),
    "batch_id": LONG,
}

_SITE_TIME_SCHEMA = {"day": DateType(), "dt": LONG, "lat": DOUBLE, "lon": DOUBLE}
_PEAK_TIME_SCHEMA = {"year_month": TEXT, ZONE: TEXT, "dt": LONG, "temp": DOUBLE}


def maintain_daily_stats(
    readings_df: DataFrame, report_path: str, state_path: str, grain: str = "month"
) -> DataStreamWriter:
    """Maintain daily statistics over the deduplicated readings stored at `state_path`.

    Each micro-batch recomputes the affected days from those readings, so replaying a batch does
    not double-count.
    """
    spark = readings_df.sparkSession
    state_table = open_readings_table(spark, state_path, grain)
    report_table = KeyedTable.create(
        spark, report_path, DAILY_STATS_SCHEMA, ["day"], "day"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = [day for day in append_new_readings(state_table, batch_df) if day]
        unchanged_df = report_table.read_months({str(day)[:7] for day in days}).filter(
            ~col("day").isin(days)
        )
        report_table.replace_periods(
            unchanged_df.unionByName(
                daily_stats(state_table.read_days(days), col("day"))
            )
        )

    return zone_temps(readings_df).writeStream.foreachBatch(process_batch)


def maintain_monthly_peaks(
    readings_df: DataFrame, report_path: str, state_path: str
) -> DataStreamWriter:
    """Maintain monthly peaks per zone. Only readings tied for a peak are stored at `state_path`."""
    spark = readings_df.sparkSession
    group_columns = ["year_month", ZONE]
    state_table = KeyedTable.create(
        spark, state_path, _PEAK_TIME_SCHEMA, [*group_columns, "dt"], "year_month"
    )
    report_table = KeyedTable.create(
        spark, report_path, MONTHLY_PEAKS_SCHEMA, group_columns, "year_month"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        months = {
            str(row[0])[:7]
            for row in batch_df.select(utc_month("dt")).distinct().collect()
        }
        candidates_df = (
            state_table.read_months(months).drop("year_month").unionByName(batch_df)
        )
        peaks_df = filter_to_zone_maximum(candidates_df, utc_month("dt")).distinct()
        state_table.replace_periods(
            peaks_df.withColumn("year_month", year_month(utc_day("dt")))
        )
        aggregations = [
            F.max("temp").alias("max_temperature"),
            count("*").alias("n_times"),
            format_utc_timestamp(F.min("dt")).alias("date"),
        ]
        report_table.replace_periods(
            state_table.read_months(months).groupBy(*group_columns).agg(*aggregations)
        )

    return (
        zone_temps(readings_df).drop(*SITE_KEY).writeStream.foreachBatch(process_batch)
    )


def maintain_latest_conditions(
    readings_df: DataFrame, report_path: str
) -> DataStreamWriter:
    """Maintain a table with the latest version of each site's most recent hourly reading."""
    report_table = KeyedTable.create(
        readings_df.sparkSession, report_path, LATEST_CONDITIONS_SCHEMA, SITE_KEY
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        newest_first = bitwise_not("dt")
        report_table.upsert_newest(
            prefilter_top_n(batch_df, SITE_KEY, newest_first), ["dt", "reading_id"]
        )

    valid_df = readings_df.filter(is_finite(*SITE_KEY, "temp")).select(
        *LATEST_CONDITIONS_SCHEMA
    )
    return valid_df.writeStream.foreachBatch(process_batch)


def maintain_frost_spells(
    readings_df: DataFrame, report_path: str, state_path: str, grain: str = "month"
) -> DataStreamWriter:
    """Maintain frost spells: each site's runs of below-freezing readings at most two hours apart.

    Each micro-batch is merged into the existing spells, so a late reading can extend or connect
    them. Only partitions in which spells near the batch start are rewritten. Timestamps already
    counted are stored at `state_path`. Spells are written before that state and tagged with the
    `batch_id`, so a replayed batch is not double-counted. Both tables are therefore bound to one
    checkpoint, and a query with a different checkpoint is rejected.
    """
    spark = readings_df.sparkSession
    state_table = KeyedTable.create(
        spark, state_path, _SITE_TIME_SCHEMA, list(_SITE_TIME_SCHEMA), "day", grain
    )
    key = ["start_day", *SITE_KEY, "start_dt"]
    spells_table = KeyedTable.create(
        spark, report_path, FROST_SPELLS_SCHEMA, key, "start_day", grain
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bind_table_to_stream(spark, f"{report_path}/_owner")
        existing_df = state_table.read_periods_of(batch_df).withColumn("n_new", lit(0))
        min_temps_df = batch_df.groupBy(*state_table.key).agg(
            F.min("temp").alias("temp")
        )
        frost_times_df = materialize(
            min_temps_df.join(existing_df, state_table.key, "left").fillna(
                {"n_new": 1}
            ),
            "frost",
        )
        _extend_spells(spells_table, frost_times_df, batch_id)
        state_table.append(frost_times_df.filter(col("n_new") == 1))

    frost_df = readings_df.filter(
        is_finite(*SITE_KEY, "temp") & (col("temp") < FREEZING_KELVIN)
    )
    frost_with_day_df = frost_df.select(
        utc_day("dt").alias("day"), "dt", *SITE_KEY, "temp"
    )
    return frost_with_day_df.writeStream.foreachBatch(process_batch)


def _extend_spells(
    spells_table: KeyedTable, frost_times_df: DataFrame, batch_id: int
) -> None:
    def merge_spells(existing_df: DataFrame) -> DataFrame:
        already_applied_df = existing_df.filter(col("batch_id") == batch_id)
        if not already_applied_df.isEmpty():
            return already_applied_df
        new_spans_df = to_spans(
            frost_times_df, n_times=col("n_new"), min_temp=col("temp")
        )
        spans_df = existing_df.select(*new_spans_df.columns).union(new_spans_df)
        merged_df = merge_spans(
            spans_df, FROST_GAP, {"n_times": F.sum, "min_temp": F.min}
        )
        return merged_df.withColumns(
            {"start_day": utc_day("start_dt"), "batch_id": lit(batch_id)}
        )

    # Spells are partitioned by start date, so the longest spell so far bounds the lookback.
    metadata_path = f"{spells_table.path}/_longest"
    previous_metadata = filesystem.read_latest_record(spells_table.spark, metadata_path)
    max_spell_days = (
        previous_metadata["days"]
        if previous_metadata
        else _get_max_spell_days(spells_table.read())
    )
    days = [row.day for row in frost_times_df.select("day").distinct().collect()]
    ordinals = {
        day.toordinal() - offset
        for day in days
        if day
        for offset in range(-1, max_spell_days + 2)
    }
    months = {
        str(date.fromordinal(n))[:7] for n in ordinals if 0 < n <= date.max.toordinal()
    }
    padded_start = col("start_dt") - FROST_GAP
    padded_end = col("end_dt") + FROST_GAP
    covered_days = sequence(utc_day(padded_start), utc_day(padded_end))
    candidates_df = spells_table.read_months(months).withColumn(
        "day", explode(covered_days)
    )
    affected_df = candidates_df.join(frost_times_df, [*SITE_KEY, "day"], "left_semi")
    spells_table.merge(
        affected_df.select("start_day").union(frost_times_df.select("day")),
        merge_spells,
    )
    current_metadata = {
        "days": max(
            max_spell_days, _get_max_spell_days(spells_table.read_months(months))
        )
    }
    if current_metadata != previous_metadata:
        filesystem.append_record(spells_table.spark, metadata_path, current_metadata)


def _get_max_spell_days(spells_df: DataFrame) -> int:
    return (
        spells_df.agg(F.max(datediff(utc_day("end_dt"), "start_day"))).first()[0] or 0
    )


def _bind_table_to_stream(spark: SparkSession, owner_path: str) -> None:
    """Bind a table to the running query, because batch ids are only meaningful within one query."""
    current_query = {
        "query_id": spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    }
    owner = filesystem.read_latest_record(spark, owner_path)
    if owner is None:
        filesystem.append_record(spark, owner_path, current_query)
    elif owner != current_query:
        raise RuntimeError(
            f"{owner_path} names another checkpoint; resume that one or use new tables"
        )
