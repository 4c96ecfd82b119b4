"""Minimal NumPy utilities for training the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import segment_sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse 0/1 matrix, stored as the nonzero column indices of each row."""

    columns: np.ndarray
    lengths: np.ndarray
    width: int

    @classmethod
    def from_lists(cls, lists: pa.ListArray, width: int) -> SparseBinaryMatrix:
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), width)

    def __len__(self) -> int:
        return len(self.lengths)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.columns], self.lengths)

    def column_sums(self, row_weights: np.ndarray | None = None) -> np.ndarray:
        weights = None if row_weights is None else np.repeat(row_weights, self.lengths)
        return np.bincount(self.columns, weights, self.width)

    def rows(self, mask: np.ndarray) -> SparseBinaryMatrix:
        """Select rows with a boolean mask."""
        columns = self.columns[np.repeat(mask, self.lengths)]
        return SparseBinaryMatrix(columns, self.lengths[mask], self.width)

    def restricted(self, indices: np.ndarray) -> SparseBinaryMatrix:
        """Select the columns at `indices` and reindex them in that order."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[indices] = np.arange(len(indices))
        columns = index_map[self.columns]
        mask = columns >= 0
        return SparseBinaryMatrix(
            columns[mask], segment_sums(mask, self.lengths, np.int32), len(indices)
        )


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates the parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
