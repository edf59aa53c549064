"""Minimum-covariance-determinant (MCD) estimates for many groups of vectors at once.

The MCD estimate is the mean and covariance of the tightest three quarters of a group, which
outliers cannot drag along. A concentration step refits an estimate to the points nearest to it,
and never raises the determinant (Rousseeuw and Van Driessen, "A fast algorithm for the minimum
covariance determinant estimator", 1999).

Each group is dealt into bounded blocks. Every block searches from several starts, and the best
result is then concentrated on the whole group until it stops improving. For such a step the blocks
sum their moments by shell of distance, so no task sees a whole group, and no estimate passes
through the driver. The identity is added to every covariance: state the vectors in units of the
smallest difference that matters, and a constant coordinate does no harm.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hourvane.operators.ordering import first_per_key
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize

SUPPORT_FRACTION = 0.75
BLOCK_ROWS = 20_000

_ESTIMATE_SCHEMA = (
    "scope string, center array<double>, whitening array<double>, log_det double"
)
_REWEIGHTING_QUANTILE = 0.99
_RANDOM_STARTS = 8
_TOLERANCE = 1e-3
_SHELL_EDGES = np.geomspace(1e-2, 1e3, 255)


class CovarianceEstimate(NamedTuple):
    """A centre, the flattened matrix that whitens deviations from it, and the log determinant."""

    center: np.ndarray
    whitening: np.ndarray
    log_det: float


def fit_robust_covariance(
    points: DataFrame, dimensions: int, min_points: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The reweighted MCD `Estimate` of each `scope` with `min_points` distinct `vector`s or more.

    Equal vectors count once, so that a flood of copies cannot pose as the norm.
    """
    blocks = _split_into_blocks(points, min_points, block_rows)
    inflation = _consistency_factor(SUPPORT_FRACTION, dimensions)
    starts = blocks.mapInPandas(
        partial(_fit_block_estimates, dimensions, inflation), _ESTIMATE_SCHEMA
    )
    moving = materialize(
        first_per_key(starts, ["scope"], ["log_det", "center"]), "estimates"
    )
    settled = [moving.limit(0)]
    while not moving.isEmpty():
        refitted = _refit(
            blocks, moving, dimensions, _weight_shells_by_support, inflation
        )
        earlier = moving.select("scope", col("log_det").alias("earlier"))
        step = materialize(refitted.join(earlier, "scope"), "estimates")
        improved = col("log_det") < col("earlier") - _TOLERANCE
        settled.append(step.where(~improved).drop("earlier"))
        moving = step.where(improved).drop("earlier")

    # Refitting to all points that the raw estimate finds plausible recovers most of the precision.
    raw = reduce(DataFrame.union, settled)
    plausible = partial(
        _weight_shells_by_distance,
        chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions),
    )
    final = _refit(
        blocks,
        raw,
        dimensions,
        plausible,
        _consistency_factor(_REWEIGHTING_QUANTILE, dimensions),
    )
    return materialize(final, "estimates")


def squared_mahalanobis(vector: Column, estimate: Column, dimensions: int) -> Column:
    """The squared Mahalanobis distance of a vector under a struct with an `Estimate`."""
    deviations = [vector[axis] - estimate["center"][axis] for axis in range(dimensions)]

    def whitened(row: int) -> Column:
        factors = (
            estimate["whitening"][row * dimensions + axis] for axis in range(row + 1)
        )
        return sum(factor * deviation for factor, deviation in zip(factors, deviations))

    return sum(F.pow(whitened(row), 2) for row in range(dimensions))


def chi_square_quantile(level: float, freedom: int) -> float:
    """The squared distance within which that share of a normal distribution lies."""
    low, high = 0.0, 100.0 + 4 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, freedom) < level
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, freedom: int) -> float:
    half, shape = value / 2, freedom / 2
    term = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total, shape = total + term, shape + 1
        term *= half / shape
    return total


def _consistency_factor(share: float, dimensions: int) -> float:
    """By how much the covariance of a normal distribution exceeds that of its central share."""
    return share / _chi_square_cdf(
        chi_square_quantile(share, dimensions), dimensions + 2
    )


def _split_into_blocks(
    points: DataFrame, min_points: int, block_rows: int
) -> DataFrame:
    distinct = points.select("scope", "vector").distinct()
    sizes = distinct.groupBy("scope").count().where(col("count") >= min_points)
    block = pmod(xxhash64("vector"), ceil(col("count") / block_rows))
    # With the scope as a key of its own, the planner would leave all its blocks in the join's task.
    key = struct("scope", block.alias("block")).alias("key")
    dealt = skew_join(distinct, sizes, ["scope"]).groupBy(key)
    values = flatten(sort_array(collect_list("vector")))
    blocks = dealt.agg(values.alias("coordinates")).select("key.scope", "coordinates")
    return materialize(blocks, "blocks")


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """The count, the sums and the sums of products in one matrix, which adds up across blocks."""
    extended = np.column_stack([np.ones(len(points)), points])
    return extended.T @ extended


def _estimate_from_moments(moments: np.ndarray, inflation: float) -> CovarianceEstimate:
    center = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
    root = np.linalg.cholesky(inflation * covariance + np.eye(len(center)))
    return CovarianceEstimate(
        center, np.linalg.inv(root).ravel(), 2 * np.log(np.diag(root)).sum()
    )


def _squared_distances(points: np.ndarray, estimate: CovarianceEstimate) -> np.ndarray:
    whitening = estimate.whitening.reshape(-1, len(estimate.center))
    return np.square((points - estimate.center) @ whitening.T).sum(axis=1)


def _run_concentration_steps(
    points: np.ndarray, start: np.ndarray, inflation: float
) -> CovarianceEstimate:
    support = math.ceil(SUPPORT_FRACTION * len(points))
    estimate = _estimate_from_moments(_compute_moments(start), inflation)._replace(
        log_det=math.inf
    )
    while True:
        nearest = np.argpartition(_squared_distances(points, estimate), support - 1)[
            :support
        ]
        earlier = estimate
        estimate = _estimate_from_moments(_compute_moments(points[nearest]), inflation)
        if estimate.log_det > earlier.log_det - _TOLERANCE:
            return estimate


def _fit_block_estimates(
    dimensions: int, inflation: float, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def search(points: np.ndarray) -> CovarianceEstimate:
        subsets = np.random.default_rng(0).choice(
            points, (_RANDOM_STARTS, dimensions + 1)
        )
        starts = [np.median(points, axis=0, keepdims=True), *subsets]
        found = (_run_concentration_steps(points, start, inflation) for start in starts)
        return min(found, key=lambda estimate: estimate.log_det)

    for frame in frames:
        estimates = [
            search(values.reshape(-1, dimensions)) for values in frame["coordinates"]
        ]
        yield pd.DataFrame(estimates, columns=CovarianceEstimate._fields).assign(
            scope=frame["scope"].values
        )


def _sum_shell_moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for block in frame.itertuples():
            points = block.coordinates.reshape(-1, len(block.center))
            estimate = CovarianceEstimate(block.center, block.whitening, block.log_det)
            shell_of = np.searchsorted(
                _SHELL_EDGES, _squared_distances(points, estimate)
            )
            shells = np.unique(shell_of)
            moments = [
                _compute_moments(points[shell_of == shell]).ravel() for shell in shells
            ]
            yield pd.DataFrame(
                {"scope": block.scope, "shell": shells, "moments": moments}
            )


def _weight_shells_by_support(shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whole shells from the inside out, and of the last one as much as completes the support."""
    missing = math.ceil(SUPPORT_FRACTION * counts.sum()) - (np.cumsum(counts) - counts)
    return np.clip(missing / counts, 0, 1)


def _weight_shells_by_distance(
    limit: float, shells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return shells <= np.searchsorted(_SHELL_EDGES, limit)


def _refit(
    blocks: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    weigh_shells: Callable[[np.ndarray, np.ndarray], np.ndarray],
    inflation: float,
) -> DataFrame:
    """Fit each estimate anew to those shells around it that `weigh_shells` chooses."""
    side = dimensions + 1

    def fit(shells: pd.DataFrame) -> pd.DataFrame:
        shells = shells.sort_values("shell")
        moments = np.stack(shells["moments"].tolist())
        weights = weigh_shells(shells["shell"].to_numpy(), moments[:, 0])
        estimate = _estimate_from_moments(
            (weights @ moments).reshape(side, side), inflation
        )
        return pd.DataFrame([estimate]).assign(scope=shells["scope"].iloc[0])

    return (
        blocks.join(estimates, "scope")
        .mapInPandas(
            _sum_shell_moments, "scope string, shell long, moments array<double>"
        )
        .groupBy("scope", "shell")
        .agg(
            array(*(F.sum(col("moments")[cell]) for cell in range(side**2))).alias(
                "moments"
            )
        )
        .groupBy("scope")
        .applyInPandas(fit, _ESTIMATE_SCHEMA)
    )
