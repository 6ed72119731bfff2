"""Sparse multinomial logistic regression with probability calibration.

Training uses FTRL-Proximal (follow the regularised leader) from McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013). Its L1 penalty keeps the weights of weak features at
exactly 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.ragged import RaggedArray


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with elastic-net penalties.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. The state has shape
    ``(2, features, classes)`` and holds the adjusted gradient sums and sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far."""
        adjusted_sums, squared_sums = state
        soft_thresholded = adjusted_sums - adjusted_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        features: RaggedArray,
        values: RaggedArray,
        labels: np.ndarray,
    ):
        """Update ``state`` in place, one example at a time."""
        for rows, x, label in zip(features, values, labels):
            active_state = state[:, rows]
            weights = self.weights(active_state)
            error = softmax(x @ weights)
            error[label] -= 1
            gradient = np.outer(x, error)
            squared_sums = active_state[1] + gradient**2
            sigma = (np.sqrt(squared_sums) - np.sqrt(active_state[1])) / self.alpha
            state[0, rows] = active_state[0] + gradient - sigma * weights
            state[1, rows] = squared_sums


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood softmax temperature, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, so that a perfectly classified sample doesn't push
    every score to 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
