"""Cumulative-logit ordinal regression (McCullagh, 1980) on sparse features.

All levels share one linear score: the probability that an example lies above the j-th ascending
threshold is sigmoid(score - threshold).
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from driftline.llm.ragged import segment_sums

_MAX_STEPS = 2000
_LBFGS_HISTORY_SIZE = 20


def fit_cumulative_link(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    l2: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that minimise mean log loss plus ``l2`` / 2 * ||weights||^2.

    ``features`` is a CSR matrix given as (columns, values, offsets). ``labels`` are zero-based, and
    every level must occur. Threshold gaps are fitted in log space to keep the thresholds ordered.
    """
    columns, values, offsets = features
    row_sizes, n = np.diff(offsets), len(labels)
    # Precondition the weights so that the loss has similar curvature in every dimension.
    scale = 1 / np.sqrt(np.bincount(columns, values * values) / n + 1000 * l2)
    values, n_features = values * scale[columns], len(scale)

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.r_[params[n_features], np.exp(params[n_features + 1 :])])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features] * scale
        cutpoints = np.r_[-np.inf, get_thresholds(params), np.inf]
        scores = segment_sums(params.take(columns) * values, offsets)
        lower_logits = cutpoints[labels] - scores
        upper_logits = scores - cutpoints[labels + 1]
        softplus = np.logaddexp(0, [lower_logits, upper_logits])
        loss = (
            softplus.sum() - np.log(-np.expm1(lower_logits + upper_logits)).sum()
        ) / n
        grad_lower, grad_upper = (
            1 / np.expm1(-lower_logits - upper_logits) - np.expm1(-softplus)
        ) / n
        grad_cutpoints = (
            np.bincount(labels, grad_lower)[1:] - np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = (
            np.cumsum(grad_cutpoints[::-1])[::-1]
            * np.r_[1, np.exp(params[n_features + 1 :])]
        )
        grad_weights = np.bincount(
            columns, np.repeat(grad_upper - grad_lower, row_sizes) * values, n_features
        )
        return (
            loss + l2 * weights @ weights / 2,
            np.r_[grad_weights + l2 * weights * scale, grad_gaps],
        )

    cumulative_counts = np.cumsum(np.bincount(labels))[:-1]
    cutpoints = np.log(cumulative_counts / (n - cumulative_counts))
    initial_params = np.r_[
        np.zeros(n_features), cutpoints[0], np.log(np.diff(cutpoints))
    ]
    fitted_params = _minimise_lbfgs(compute_loss_and_grad, initial_params, tolerance)
    return fitted_params[:n_features] * scale, get_thresholds(fitted_params)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS with backtracking until the predicted relative decrease is within tolerance."""
    (loss, grad), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step = step - alphas[-1] * grad_diff
        if history:
            param_diff, grad_diff = history[-1]
            step *= param_diff @ grad_diff / (grad_diff @ grad_diff)
        for (param_diff, grad_diff), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step += (alpha - grad_diff @ step / (param_diff @ grad_diff)) * param_diff

        while -grad @ step > tolerance * loss:
            with np.errstate(all="ignore"):
                new_loss, new_grad = objective(params + step)
            if new_loss <= loss + grad @ step / 1e4:
                break
            step /= 2
        else:
            return params
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    raise RuntimeError(
        f"the ordinal regression has not converged in {_MAX_STEPS} steps"
    )
