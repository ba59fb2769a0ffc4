"""Multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from filmfold.llm.language.ngrams import N_FEATURES, SparseRows

TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    batch_rows: int = 32
    seed: int = 0

    def learn(
        self, rows: SparseRows, labels: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on ``rows`` and return the optimizer state as two (classes, features) arrays.

        For each weight, ``z`` is the sum of adjusted gradients and ``sqrt_n`` is the square root of
        the sum of squared gradients. States from multiple learners can be averaged.
        """
        z = np.zeros((n_classes, N_FEATURES), np.float32)
        sqrt_n = np.zeros_like(z)
        rng = np.random.default_rng(self.seed)
        n_batches = math.ceil(len(labels) / self.batch_rows)
        for _ in range(self.epochs):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                batch = rows.take(batch_indices)
                active_features, local_indices = np.unique(
                    batch.features, return_inverse=True
                )
                batch_z = z[:, active_features]
                batch_sqrt_n = sqrt_n[:, active_features]
                weights = self.weights(batch_z, batch_sqrt_n)
                gradient = _compute_gradient(
                    batch._replace(features=local_indices),
                    labels[batch_indices],
                    weights,
                )
                sqrt_n[:, active_features] = new_sqrt_n = np.hypot(
                    batch_sqrt_n, gradient
                )
                z[:, active_features] = (
                    batch_z
                    + gradient
                    - (new_sqrt_n - batch_sqrt_n) / self.alpha * weights
                )
        return z, sqrt_n

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the optimizer state. The L1 penalty makes most exactly zero."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out log loss (Guo et al., 2017).

    A log-normal prior around 1 prevents overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0

    def compute_loss(temperature: float) -> float:
        label_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return math.log(temperature) ** 2 / 2 - np.sum(
            np.log(label_probs + np.finfo(float).tiny)
        )

    return float(min(TEMPERATURES, key=compute_loss))


def _compute_gradient(
    rows: SparseRows, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    errors = softmax(rows.times(weights))
    errors[np.arange(len(labels)), labels] -= 1
    lengths = np.diff(rows.bounds)
    return np.array(
        [
            np.bincount(rows.features, np.repeat(error, lengths) * rows.values)
            for error in errors.T
        ]
    )
