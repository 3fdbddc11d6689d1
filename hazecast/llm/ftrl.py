"""Multinomial logistic regression on sparse rows, trained with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hazecast.llm.text import offsets_to_parent_indices


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per stored entry) by row."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(self.offsets) - 1)
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return logits of shape (rows, classes), given ``weights`` of shape (classes, features)."""
        return np.column_stack(
            [
                self.sums(class_weights.take(self.features) * self.values)
                for class_weights in weights
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate parameters and elastic-net penalties.

    The optimizer state is two arrays of shape (classes, features): adjusted gradient sums and squared gradient sums.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularized weights. A weight is exactly 0 unless its absolute gradient sum exceeds ``l1``."""
        sums, squares = state
        return (np.clip(sums, -self.l1, self.l1) - sums) / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def update(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place from one mini-batch, modifying only the features present in the batch."""
        active, features = np.unique(rows.features, return_inverse=True)
        prev_state = state[:, :, active]
        weights = self.weights(prev_state)
        residuals = np.exp(
            log_softmax(rows._replace(features=features).logits(weights))
        )
        residuals[np.arange(len(labels)), labels] -= 1
        terms = residuals[offsets_to_parent_indices(rows.offsets)].T * rows.values
        gradient = np.stack(
            [np.bincount(features, class_terms, len(active)) for class_terms in terms]
        )
        squares = prev_state[1] + gradient**2
        sigma = (np.sqrt(squares) - np.sqrt(prev_state[1])) / self.alpha
        state[:, :, active] = prev_state[0] + gradient - sigma * weights, squares


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Targets are smoothed as in Platt scaling, so a perfectly classified fold doesn't push every score to 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    temperatures = np.geomspace(0.01, 100, 401).tolist()
    return min(
        temperatures,
        key=lambda temperature: -(targets * log_softmax(logits / temperature)).sum(),
    )
