"""Logistic regression on a bounded sample with few features."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Return the weights that minimise log loss plus ``ridge / 2 * ||weights||^2``, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            (np.logaddexp(0, logits) - labels * logits).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + ridge * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
