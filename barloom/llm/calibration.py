"""Probability calibration of raw scores using logistic regression."""

from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: Sequence[float],
) -> np.ndarray:
    """Fit MAP logistic regression weights under a unit-variance normal prior with mean `prior`.

    Each row of `features` represents `totals` samples, of which `positives` have label 1. With
    little or no data, the weights stay close to the prior.
    """
    weights = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (positives - totals * probs) - (weights - prior)
        neg_hessian = (features.T * totals * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        # Damp the update: a full Newton step can overshoot when the classes are nearly separable.
        weights += step / max(1.0, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights
