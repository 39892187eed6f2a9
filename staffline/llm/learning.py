"""Logistic regression on small dense samples, for the classifiers of this package."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """A fitted model; ``logit`` and ``score`` take rows of features."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return z @ self.weight[1:] + self.weight[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> Logistic:
    """Fit by Newton's method.  Without rows, or with one class only, the weights stay near the share of ones."""
    mean = x.mean(0) if len(x) else np.zeros(x.shape[1])
    scale = x.std(0) if len(x) else np.ones(x.shape[1])
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.hstack([np.ones((len(x), 1)), np.clip((x - mean) / scale, -8, 8)])
    weight, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
    for _ in range(rounds if len(x) else 0):
        p = sigmoid(z @ weight)
        slope = z.T @ (p - y) + penalty * weight
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weight = weight - step
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, weight)
