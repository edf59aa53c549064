"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array, where node n has children 2n+1 and 2n+2.

    A sample goes right if its feature exceeds the threshold. An infinite threshold means no split.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorised over samples and trees."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            go_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(self.base + self.leaves[tree, node - num_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss. With no samples, it always predicts 0.5."""
    num_splits = 2**params.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_splits), np.intp),
        thresholds=np.full((params.trees, num_splits), np.inf),
        leaves=np.zeros((params.trees, num_splits + 1)),
    )
    if not len(samples):
        return forest

    edges = np.array([_compute_bin_edges(values, params.bins) for values in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margin = np.full(len(samples), forest.base)
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        probs = _sigmoid(margin)
        gradient, hessian = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(len(edges))[
            : max(1, round(params.feature_share * len(edges)))
        ]
        node = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            subset_idx, split_bin = _find_best_splits(
                binned[feature_subset], node, num_nodes, gradient, hessian, params
            )
            feature = feature_subset[subset_idx]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            node = 2 * node + (
                binned[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, values, num_splits + 1) for values in (gradient, hessian)
        )
        forest.leaves[tree] = params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += forest.leaves[tree, node]
    return forest


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    levels = np.linspace(0, 1, num_bins - len(widest_gaps))
    quantiles = np.searchsorted(distinct, np.quantile(values, levels, method="lower"))
    return np.sort(midpoints[np.concatenate([quantiles, widest_gaps])])


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and highest left bin. With no split, all bins go left."""
    histogram_idx = node * params.bins + binned

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(idx, weights, num_nodes * params.bins)
                for idx in histogram_idx
            ]
        )
        left = histograms.reshape(len(binned), num_nodes, params.bins).cumsum(axis=2)
        return np.array([left, left[..., -1:] - left])

    score = (sum_left_right(gradient) ** 2 / (sum_left_right(hessian) + params.l2)).sum(
        axis=0
    )
    gain = np.where(
        sum_left_right(None).min(axis=0) >= params.min_leaf_rows,
        score - score[..., -1:],
        0,
    )
    gain_by_node = gain.transpose(1, 0, 2).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain_by_node.argmax(axis=1), params.bins)
    return feature, np.where(
        gain_by_node.max(axis=1) > 1e-9, split_bin, params.bins - 1
    )
