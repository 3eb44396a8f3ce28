"""Logistic regression for bounded-size data, such as aggregated pattern counts or a sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        """Return the transposed matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def take_columns(self, indices: np.ndarray) -> "SparseMatrix":
        """Return a matrix of the columns at ``indices``, in the given order."""
        index_map = np.full(self.shape[1], -1, np.int32)
        index_map[indices] = np.arange(len(indices))
        columns = index_map[self.columns]
        mask = columns >= 0
        shape = self.shape[0], len(indices)
        return SparseMatrix(self.rows[mask], columns[mask], self.values[mask], shape)

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return the horizontal concatenation of this matrix and ``dense``."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimize logistic loss with L2 regularization strength ``penalty``.

    Each row counts as ``pos_counts`` positive and ``neg_counts`` negative examples. This supports
    hard labels, soft labels, aggregated rows and excluded rows.
    """
    features_t = features.transpose()

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        losses = (pos_counts + neg_counts) * np.logaddexp(
            0, logits
        ) - pos_counts * logits
        residuals = (pos_counts + neg_counts) * sigmoid(logits) - pos_counts
        loss = losses.sum() + penalty * (weights @ weights) / 2
        return loss, features_t @ residuals + penalty * weights

    return _minimize_lbfgs(compute_loss_and_gradient, np.zeros(features.shape[1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= 1e-7 * (1 + value):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (step @ gradient):
            step /= 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - (grad_diff @ direction) / (step @ grad_diff))
    return direction
