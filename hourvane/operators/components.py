"""Connected components of a large graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with its connected `component`.

    Each pass merges every node into the neighbour with the smallest hash, shrinking the graph by a
    constant fraction on average (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The number of passes is therefore logarithmic in a component's size rather
    than proportional to its diameter.
    """
    merges = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        merges.append(_select_merge_targets(edges, seed=len(merges)))
        for endpoint in ("a", "b"):
            joined = skew_join(
                edges, merges[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _materialize_edges(edges)

    labels = edges.toDF("node", "component").limit(0)
    for merge in reversed(merges):
        resolved = merge.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct(), "edges")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return xxhash64(node, lit(seed))

    target = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), target.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("component")
    )
