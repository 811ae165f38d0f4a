"""Sparse logistic regression with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowTheLeader:
    """FTRL-proximal learner: per-coordinate step sizes, L1 leaves rare features at zero."""

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 1e-4):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        step = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)

    def update(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        """One example: distinct feature numbers ``at``, their values and a label between 0 and 1."""
        w = self.weights(at)
        gradient = (float(sigmoid(w @ values)) - label) * values
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2

    def fit(self, examples: Sequence[tuple[np.ndarray, np.ndarray, float]], passes: int) -> FollowTheLeader:
        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                self.update(*examples[i])
        return self
