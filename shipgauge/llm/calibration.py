"""Probability calibration and decision threshold selection for a classifier's raw margins."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 100


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve by maximum likelihood and return its non-negative slope and intercept.

    As in Platt, "Probabilistic Outputs for Support Vector Machines" (1999), the labels are smoothed
    away from 0 and 1, which keeps the slope finite when the classes are perfectly separable.
    """
    pos_weight = weights[labels == 1].sum()
    neg_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = intercept_only = np.array(
        [0.0, np.log((pos_weight + 1) / (neg_weight + 1))]
    )
    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ coefs)
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (weights * (probs - targets)))
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    slope, intercept = coefs if coefs[0] > 0 else intercept_only
    return float(slope), float(intercept)


def find_threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or 1.0 if none does."""
    thresholds = np.unique(np.append(scores[scores > 0.5], 0.5))
    order = np.argsort(scores)
    true_positives = np.append(np.cumsum(labels[order][::-1])[::-1], 0)
    num_below = np.searchsorted(scores[order], thresholds)
    meets_precision = true_positives[num_below] >= precision * (len(scores) - num_below)
    return float(thresholds[meets_precision][0]) if meets_precision.any() else 1.0
