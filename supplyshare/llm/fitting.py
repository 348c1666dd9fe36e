"""Gradient steps for the models fitted here, in NumPy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adaptive-moment updates of a list of arrays, in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.first = [np.zeros_like(a) for a in arrays]
        self.second = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for array, gradient, first, second in zip(self.arrays, gradients, self.first, self.second, strict=True):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient * gradient - second)
            scale = self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
            array -= scale * first / (np.sqrt(second) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds of label 1, by logistic regression on held-out rows.

    Without both labels among the rows, scores are left as they are.
    """
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    scale = float(np.std(scores)) or 1.0
    x = np.stack([scores / scale, np.ones_like(scores)], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-3 * weights)
    return float(weights[0]) / scale, float(weights[1])
