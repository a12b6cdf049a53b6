"""Logistic regression on a bounded sample with a few features."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities that sum to 1."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize log loss on targets in [0, 1] plus the L2 term ``penalty * ||weights||^2 / 2``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + penalty * weights
        )
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-8:
            break
    return weights
