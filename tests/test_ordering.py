"""Tests for block-wise ordering and connected components against single-task reference results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last, row_number

from hourvane.operators import quality
from hourvane.operators.components import connected_components
from hourvane.operators.ordering import (
    top_n_per_key,
    with_row_number,
    with_previous_value,
)
from hourvane.sources.tables import read_readings
from tests.tables import row_multiset


def ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(0)
    values = [
        (rng.choice("aaab"), position, rng.choice([None, None, None, position]))
        for position in rng.sample(range(-400, 400), 200)
    ]
    return spark.createDataFrame(values, "key string, position long, value long")


@pytest.mark.parametrize("block_size", [1, 17, 10_000])
def test_blockwise_row_number_matches_window_function(rows, block_size):
    expected_df = rows.withColumn("n", row_number().over(ordered_window()) - 1)
    assert row_multiset(
        with_row_number(rows, ["key"], ["position"], "n", block_size)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("block_size", [1, 17, 10_000])
def test_previous_value_is_forward_filled_across_all_null_blocks(rows, block_size):
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumn("last", last("value", True).over(preceding_window))
    actual_df = with_previous_value(
        rows, ["key"], ["position"], "value", "last", block_size
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_top_n_per_key_ignores_duplicates(rows):
    expected_df = rows.withColumn("n", row_number().over(ordered_window()) - 1).filter(
        "n < 4"
    )
    duplicated_df = rows.union(rows).union(rows).repartition(5)
    assert row_multiset(
        top_n_per_key(duplicated_df, ["key"], "position", 4, "n")
    ) == row_multiset(expected_df)


def test_revision_history_is_independent_of_block_size(spark, awkward_dir):
    readings_df = read_readings(spark, awkward_dir)
    single_block, multi_block = (
        row_multiset(quality.build_revision_history(readings_df, size))
        for size in (10**9, 1)
    )
    assert single_block == multi_block


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1000 + n) for n in range(50)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-2, -1), (-1, -2)], "a long, b long"
    )
    components = connected_components(edges_df).groupBy("component")
    stats_df = components.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert row_multiset(stats_df) == {
        (0, 150, 151): 1,
        (1000, 1049, 50): 1,
        (-2, -1, 2): 1,
    }
