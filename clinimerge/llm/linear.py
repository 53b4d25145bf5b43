"""Logistic regression on small sets of training rows, for models that then score a whole corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Feature values in rows: entry ``i`` says that row ``rows[i]`` has ``values[i]`` in column ``columns[i]``."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sets(cls, sets: list[set[int]]) -> Sparse:
        """Rows that have the value 1 in each listed column."""
        lengths = [len(s) for s in sets]
        columns = np.array([c for s in sets for c in sorted(s)], "int64")
        return cls(len(sets), np.repeat(np.arange(len(sets)), lengths), columns, np.ones(len(columns)))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Sparse:
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Logistic:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, x: Sparse, target: np.ndarray, n_features: int, weight: np.ndarray | None = None, ridge: float = 1.0, steps: int = 400) -> Logistic:
        """Fit to targets between 0 and 1 by gradient steps that adapt to each weight. No rows: all chances are even."""
        weight = np.ones(x.n_rows) if weight is None else weight
        w, b, total = np.zeros(n_features), 0.0, max(weight.sum(), 1e-9)
        mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
        for step in range(1, steps + 1):
            error = (sigmoid(np.bincount(x.rows, w[x.columns] * x.values, x.n_rows) + b) - target) * weight
            slope = np.bincount(x.columns, error[x.rows] * x.values, n_features) + ridge * w
            gradient = np.append(slope, error.sum()) / total
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            w, b = w - move[:-1], b - move[-1]
        return cls(w, float(b))

    def logits(self, x: Sparse) -> np.ndarray:
        return np.bincount(x.rows, self.weights[x.columns] * x.values, x.n_rows) + self.intercept
