"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log loss with an L2 ``penalty``, using damped Newton steps."""
    feature_means = features.mean(axis=0)
    design = np.column_stack([features - feature_means, np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = design @ trial_weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * trial_weights @ trial_weights
        )

    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(design @ weights)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + penalty * weights
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1] - weights[:-1] @ feature_means)
