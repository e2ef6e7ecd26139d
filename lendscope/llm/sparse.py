"""A sparse matrix for hashed features and an Adagrad optimiser with sparse updates."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix of ``n`` rows in coordinate (COO) format: unordered (``row``, ``feature``, ``value``) entries."""

    n: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls,
        n_rows: int,
        groups: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | float]],
    ) -> Self:
        """Build a matrix from (rows, features, values) groups. A scalar value is broadcast across its group."""
        entries = [
            (
                row,
                feature.astype(np.intp),
                np.broadcast_to(np.asarray(value, np.float32), row.shape),
            )
            for row, feature, value in groups
        ]
        return cls(n_rows, *map(np.concatenate, zip(*entries)))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per entry) by row."""
        return np.bincount(self.row, values, self.n)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (outputs, features), returning shape (rows, outputs)."""
        return np.column_stack(
            [
                self.row_sums(weight_row[self.feature] * self.value)
                for weight_row in weights
            ]
        )


class Adagrad:
    """In-place gradient descent on weights of shape (outputs, features), with a per-weight learning rate."""

    def __init__(
        self, weights: np.ndarray, rate: float, weight_decay: float = 0.0
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = weight_decay
        # Initialise the accumulator above zero so that a rare feature's first update isn't a full-size step.
        self._squares = np.ones_like(weights)

    def step(self, features: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one update from ``gradients`` of shape (outputs, entries); ``features`` gives each entry's feature."""
        active, inverse = np.unique(features, return_inverse=True)
        for weights, accumulator, entry_gradients in zip(
            self._weights, self._squares, gradients
        ):
            gradient = (
                np.bincount(inverse, entry_gradients, len(active))
                + self._decay * weights[active]
            )
            accumulator[active] += gradient**2
            weights[active] -= self._rate * gradient / np.sqrt(accumulator[active])
