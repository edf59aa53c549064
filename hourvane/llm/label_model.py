"""Weak supervision: learning from noisy labeler votes instead of ground-truth labels.

Both models are fitted on a contingency table with one row per distinct pattern of votes and
features, plus its candidate count. Its size depends on the number of labelers, not on the corpus.
"""

import numpy as np

# Priors for the positive rate and labeler accuracy, the latter weighted by a pseudo-count of votes.
# The positive rate stays fixed because it is not identifiable from only a few labelers.
_PRIOR_POSITIVE_RATE = 0.3
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20

_L2 = 0.01
_TOLERANCE = 1e-6


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each pattern's posterior by expectation-maximisation.

    `votes` has one column of 1, -1 or 0 (abstain) per labeler, and `known_positive` marks patterns
    known to be true. Labelers are assumed to be conditionally independent and no worse than random.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        posterior = np.where(
            known_positive,
            1.0,
            _sigmoid(_logit(_PRIOR_POSITIVE_RATE) + votes @ _logit(accuracy)),
        )
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        previous = accuracy
        accuracy = np.maximum(
            0.5,
            (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY)
            / (total_votes + _PRIOR_VOTES),
        )
        if np.abs(accuracy - previous).max() < _TOLERANCE:
            return accuracy, posterior


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels with damped Newton steps and return its weights."""
    weights = np.zeros(features.shape[1])
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - _L2 * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2 * np.eye(len(weights)), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        weights += step / max(1.0, np.abs(features @ step).max())


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
