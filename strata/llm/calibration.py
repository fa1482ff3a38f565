"""Logistic calibration: turn a classifier's raw margins into scores between 0 and 1."""

from __future__ import annotations

import numpy as np


def fit_logistic(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(slope, offset) of ``1 / (1 + exp(-(slope * margin + offset)))`` with both classes weighing the same.

    Targets are pulled slightly from 0 and 1, which keeps the fit finite when
    the margins separate the classes.
    """
    positive = labels > 0
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(positive, 0.5 / max(n1, 1), 0.5 / max(n0, 1))
    centre, scale = margins.mean(), margins.std() or 1.0
    x = np.column_stack([(margins - centre) / scale, np.ones(len(margins))])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + 1e-4 * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1] - beta[0] * centre / scale)


def logistic(value: float) -> float:
    return float(1 / (1 + np.exp(-min(max(value, -30.0), 30.0))))
