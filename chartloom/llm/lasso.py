"""L1-regularized logistic regression for binary features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_NEW_FEATURES_PER_ROUND = 8
_MAX_ROUNDS = 100
_SWEEPS_PER_ROUND = 4


def probability(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_lasso_logistic(
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: float,
    nonnegative: bool = False,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights to minimise total log loss plus ``penalty`` times the L1 norm.

    Each feature is an array of the row indices where it is present. Coordinate descent runs over a
    working set, and each round adds the features with the largest KKT violations. The intercept
    uses a pseudocount of 0.5 per class, so it stays finite even if a class never occurs.
    """
    intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    weights = np.zeros(len(features))
    margins = np.full(len(labels), intercept)
    for _ in range(_MAX_ROUNDS):
        residuals = labels - probability(margins)
        neg_gradients = np.array([residuals[rows].sum() for rows in features])
        excess = (neg_gradients if nonnegative else np.abs(neg_gradients)) - penalty
        violations = np.where(
            weights == 0, excess, np.abs(neg_gradients - penalty * np.sign(weights))
        )
        if violations.max(initial=0) <= 0.05 * penalty:
            break
        candidates = np.flatnonzero((weights == 0) & (excess > 0))
        new_features = candidates[
            np.argsort(-excess[candidates], kind="stable")[:_MAX_NEW_FEATURES_PER_ROUND]
        ]
        working_set = np.append(np.flatnonzero(weights), new_features)
        for _ in range(_SWEEPS_PER_ROUND):
            for feature in working_set:
                rows = features[feature]
                step = _newton_step(
                    margins[rows], labels[rows], weights[feature], penalty
                )
                step = max(step, -weights[feature]) if nonnegative else step
                weights[feature] += step
                margins[rows] += step
            step = _newton_step(
                np.append(margins, intercept), np.append(labels, 0.5), intercept, 0
            )
            intercept += step
            margins += step
    return float(intercept), weights


def _newton_step(
    margins: np.ndarray, labels: np.ndarray, weight: float, penalty: float
) -> float:
    """Return the soft-thresholded Newton step for one weight, clipped to prevent overshooting."""
    probs = probability(margins)
    hessian = max((probs * (1 - probs)).sum(), 1e-9)
    unpenalized = weight + (labels - probs).sum() / hessian
    thresholded = np.sign(unpenalized) * max(abs(unpenalized) - penalty / hessian, 0.0)
    return min(max(thresholded - weight, -1.0), 1.0)
