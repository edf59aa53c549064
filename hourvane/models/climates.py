"""Climate classification: clustering sites by temperature mean and variability."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    get,
    greatest,
    hypot,
    least,
    lit,
    stddev_pop,
    struct,
)

from hourvane.operators.readings import get_first_site_temps
from hourvane.schemas import SITE_KEY
from hourvane.sources.scratch import materialize

Centre = tuple[float, float]

_SITES_PER_PARTITION = 200_000
_TOLERANCE_KELVIN = 0.01
_MAX_STEPS = 200


def cluster_climates(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each site a `cluster` using k-means on its temperature mean and standard deviation.

    No cluster is empty, and there are fewer than `num_clusters` only if there are fewer distinct
    points. Clusters are numbered from coldest to warmest. The result does not depend on input
    ordering or partitioning.
    """
    profiles = (
        get_first_site_temps(readings)
        .groupBy(*SITE_KEY)
        .agg(avg("temp").alias("mean_temp"), stddev_pop("temp").alias("std_temp"))
    )
    point = array(_clustering_feature("mean_temp"), _clustering_feature("std_temp"))
    points = materialize(profiles.withColumn("point", point), "climates")
    centres = _refine_centres(points, _fit_k_means(points, num_clusters), num_clusters)
    return points.withColumn("nearest", _nearest_centre(centres)).select(
        *profiles.columns,
        "nearest.cluster",
        "nearest.center_mean",
        "nearest.center_std",
    )


def _clustering_feature(col_name: str) -> Column:
    """Clip and round a column for use as a clustering feature.

    Clipping prevents an extreme outlier from overflowing the distances. Rounding removes the
    low-order bits, which depend on summation order.
    """
    return F.round(greatest(least(col_name, lit(1e100)), lit(-1e100)), 9)


def _fit_k_means(points: DataFrame, num_clusters: int) -> list[Centre]:
    """Fit Spark ML k-means and return the sorted cluster centres.

    Its sampling depends on partitioning, so the input is first repartitioned deterministically.
    """
    num_partitions = math.ceil(points.count() / _SITES_PER_PARTITION)
    if not num_partitions:
        return []
    repartitioned = points.repartition(num_partitions, *SITE_KEY).sortWithinPartitions(
        *SITE_KEY
    )
    estimator = KMeans(
        k=num_clusters, seed=1, maxIter=_MAX_STEPS, tol=_TOLERANCE_KELVIN
    )
    model = estimator.fit(
        repartitioned.select(array_to_vector("point").alias("features"))
    )
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())


def _refine_centres(
    points: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Run Lloyd iterations until every centre is its cluster's mean, reseeding empty clusters.

    Spark ML guarantees neither convergence nor non-empty clusters. Usually the first iteration just
    confirms its result.
    """
    for _ in range(_MAX_STEPS):
        clusters = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(
                array(avg(get("point", 0)), avg(get("point", 1))).alias("mean"),
                F.max(struct("nearest.distance", "point")).alias("farthest"),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        seed_candidates = [c.farthest for c in clusters if c.farthest.distance > 1e-10]
        if len(clusters) < num_clusters and seed_candidates:
            means.append(tuple(max(seed_candidates).point))
        elif len(clusters) == len(centres) and all(
            math.dist(c.mean, centres[c.cluster]) <= 2 * _TOLERANCE_KELVIN
            for c in clusters
        ):
            return centres
        centres = sorted(means)
    raise RuntimeError(f"the climate classes did not settle in {_MAX_STEPS} steps")


def _nearest_centre(centres: list[Centre]) -> Column:
    candidates = [
        struct(
            hypot(get("point", 0) - mean, get("point", 1) - std),
            *map(lit, (index, mean, std)),
        )
        for index, (mean, std) in enumerate(centres)
    ]
    schema = "array<struct<distance:double, cluster:int, center_mean:double, center_std:double>>"
    return array_min(array(*candidates).cast(schema))
