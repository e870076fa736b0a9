"""Small linear classifiers, fitted to bounded arrays and applied inside tasks."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Intercept and slopes of a ridge logistic regression, by Newton's method.

    With labels of one kind or none the slopes are 0 and the intercept gives
    their share.
    """
    weight = np.ones(len(y)) if weight is None else weight
    if not len(y) or y.min() == y.max():
        share = np.clip((weight * y).sum() / max(weight.sum(), 1), 1e-3, 1 - 1e-3)
        return np.array([np.log(share / (1 - share)), *np.zeros(x.shape[1])])
    full = np.column_stack([np.ones(len(y)), x])
    w, penalty = np.zeros(full.shape[1]), np.full(full.shape[1], ridge)
    for _ in range(60):
        p = sigmoid(full @ w)
        slope = full.T @ (weight * (p - y)) + penalty * w
        curve = (full * (weight * p * (1 - p))[:, None]).T @ full + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, no intercept), ``y`` being -1 or 1.

    Both classes weigh the same however many rows each has. Accelerated
    gradient descent; rows of ``x`` have at most unit length.
    """
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        slack = np.maximum(np.float32(0), 1 - y * (x @ ahead)) * y * share
        after = (ahead - 0.5 * (ridge * ahead - 2 * (slack @ x))).astype(np.float32)
        w, ahead = after, after + i / (i + 3) * (after - w)
    return w
