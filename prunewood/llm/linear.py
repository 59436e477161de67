"""Logistic regression on sparse 0/1 features, for training sets whose size is bounded."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows:
    """Rows of feature numbers, plus optional dense columns."""

    def __init__(self, features: list[np.ndarray], width: int, dense: np.ndarray | None = None):
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.column = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.n, self.width = len(features), width
        self.dense = np.zeros((self.n, 0)) if dense is None else dense

    @classmethod
    def from_lists(cls, features: pa.ChunkedArray, width: int) -> SparseRows:
        """Rows from an Arrow column of lists, without a Python object for each."""
        lists = features.combine_chunks()
        out = cls([], width)
        out.n = len(lists)
        out.row = np.repeat(np.arange(out.n), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        out.column = lists.flatten().to_numpy().astype(np.int64)
        out.dense = np.zeros((out.n, 0))
        return out

    def take(self, rows: np.ndarray) -> SparseRows:
        """The rows where the mask is true."""
        out = SparseRows([], self.width, self.dense[rows])
        number = np.cumsum(rows) - 1
        kept = rows[self.row]
        out.row, out.column, out.n = number[self.row[kept]], self.column[kept], int(rows.sum())
        return out

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Weights hold one number per feature, one per dense column and the intercept."""
        sparse = np.bincount(self.row, weights[self.column], self.n)
        return sparse + self.dense @ weights[self.width:-1] + weights[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: SparseRows, label: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of an L2-penalised logistic regression, by adaptive full-gradient steps.

    Each feature is scaled by the logarithm of how much likelier it is in one class than in the
    other, so a rare but telling word outweighs many common ones even with few examples.
    """
    width = rows.width + rows.dense.shape[1] + 1
    with_it = np.bincount(rows.column, label[rows.row], rows.width) + 0.5
    without = np.bincount(rows.column, 1 - label[rows.row], rows.width) + 0.5
    ratio = np.log(with_it / (label.sum() + 1)) - np.log(without / ((1 - label).sum() + 1))
    scale = np.concatenate([np.abs(ratio), np.ones(width - rows.width)])
    weights, seen = np.zeros(width), np.full(width, 1e-12)
    for _ in range(steps if rows.n else 0):
        error = (sigmoid(rows.scores(weights * scale)) - label) / rows.n
        gradient = scale * np.concatenate([np.bincount(rows.column, error[rows.row], rows.width),
                                           error @ rows.dense, [error.sum()]])
        gradient[:-1] += penalty * weights[:-1]
        seen += gradient ** 2
        weights -= 0.1 * gradient / np.sqrt(seen)
    return weights * scale
