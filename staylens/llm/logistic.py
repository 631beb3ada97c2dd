"""Logistic regression on a bounded, sparse sample."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 40
_MAX_CG_STEPS = 50
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimise log loss plus ``penalties * weights ** 2 / 2`` using the truncated Newton method.

    ``rows``, ``columns`` and ``values`` give the sparse design matrix in coordinate (COO) format.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], len(penalties))

    def loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.logaddexp(0, logits).sum() - labels @ logits + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        neg_gradient, variances = rmatvec(
            labels - probs
        ) - penalties * weights, probs * (1 - probs)
        hessian_diag = (
            np.bincount(columns, values**2 * variances[rows], len(penalties))
            + penalties
        )
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(variances * matvec(v)) + penalties * v,
            neg_gradient,
            hessian_diag,
        )
        if neg_gradient @ step < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def _solve_conjugate_gradient(
    matvec, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using the preconditioned conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_CG_STEPS):
        if sq_norm <= _TOLERANCE * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
