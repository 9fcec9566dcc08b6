"""Fit a cumulative-link model to a sparse design matrix."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from riskframe.llm.kernels.ordinal import logistic

_LBFGS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 40


def fit_cumulative_link(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    levels: np.ndarray,
    n_columns: int,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with an elastic-net penalty on the weights.

    ``entries`` is the matrix in COO format: row indices, column indices and values. ``levels`` encodes
    the rows' grades as consecutive integers starting at 0.
    """
    rows = entries[0].astype(np.intp)
    columns = entries[1].astype(np.intp)
    values = entries[2].astype(float)
    counts = np.bincount(levels)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray | None]:
        weights = params[:n_columns]
        thresholds = np.array([-np.inf, *params[n_columns:], np.inf])
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf, None
        scores = np.bincount(rows, values * weights[columns], len(levels))
        # P(grade = k) factorises into P(grade >= k), P(grade <= k) and a term that depends only on the threshold gap.
        lower = thresholds[levels] - scores
        upper = scores - thresholds[levels + 1]
        nll = (np.logaddexp(0, lower) + np.logaddexp(0, upper)).sum() - counts @ np.log(
            -np.expm1(-gaps)
        )
        lower = logistic(lower)
        upper = logistic(upper)
        gap_term = counts * np.exp(-gaps) / -np.expm1(-gaps)
        weight_grad = (
            np.bincount(columns, values * (upper - lower)[rows], n_columns)
            + l2 * weights
        )
        threshold_grad = (np.bincount(levels, lower) + gap_term)[1:] - (
            np.bincount(levels, upper) + gap_term
        )[:-1]
        return nll + l2 / 2 * weights @ weights, np.append(weight_grad, threshold_grad)

    cdf = np.cumsum(counts)[:-1] / len(levels)
    initial_params = np.append(np.zeros(n_columns), np.log(cdf / (1 - cdf)))
    curvature = np.append(
        np.bincount(columns, values**2, n_columns), counts[:-1] + counts[1:]
    )
    solution = _minimise(
        loss_and_gradient,
        initial_params,
        l1 * (np.arange(len(initial_params)) < n_columns),
        1 / (1 + curvature),
    )
    return solution[:n_columns], solution[n_columns:]


def _minimise(
    loss_fn: Callable,
    params: np.ndarray,
    l1: np.ndarray,
    scales: np.ndarray,
    max_iter: int = 400,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a smooth loss plus an L1 penalty weighted by ``l1``, using orthant-wise L-BFGS (Andrew and Gao, 2007).

    Stops when the relative improvement in the objective over ten iterations is below ``tolerance``.
    """
    loss, gradient = loss_fn(params)
    objectives = deque([loss + l1 @ np.abs(params)], 11)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        pseudo_gradient = gradient + np.where(
            params == 0, -np.clip(gradient, -l1, l1), l1 * np.sign(params)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        direction = _quasi_newton_direction(pseudo_gradient, history, scales)
        for n_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            new_params = params + direction / 2**n_backtracks
            new_params[(l1 > 0) & (np.sign(new_params) != orthant)] = 0
            loss, new_gradient = loss_fn(new_params)
            if loss + l1 @ np.abs(new_params) < objectives[
                -1
            ] + 1e-4 * pseudo_gradient @ (new_params - params):
                break
        else:
            break
        step = new_params - params
        grad_diff = np.where(orthant != 0, new_gradient - gradient, 0)
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, gradient = new_params, new_gradient
        objectives.append(loss + l1 @ np.abs(params))
        if (
            len(objectives) == objectives.maxlen
            and objectives[0] - objectives[-1] < tolerance * objectives[-1]
        ):
            break
    return params


def _quasi_newton_direction(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction * scales
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (scales * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
