"""Executor-side fitting and evaluation of the additive model for a batch of folds."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np

from driftline.forecast.design import (
    FIRST_REGRESSOR_INDEX,
    OFFSET,
    SLOPE,
    WEEKLY_FOURIER_COLUMNS,
    YEARLY_FOURIER_COLUMNS,
    Design,
    Observations,
    build_fold_design,
    fourier_features,
)
from driftline.forecast.solver import solve_map_estimate, residual_variance
from driftline.forecast.spec import WEEKLY, YEARLY, ForecastSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModels:
    """Fitted parameters per fold, in the original units. The trend is anchored at ``last_day``."""

    last_day: np.ndarray
    level: np.ndarray
    slope: np.ndarray
    n_changepoints: np.ndarray
    changepoints: np.ndarray
    slope_changes: np.ndarray
    has_yearly: np.ndarray
    yearly: np.ndarray
    has_weekly: np.ndarray
    weekly: np.ndarray
    means: np.ndarray
    stds: np.ndarray
    weights: np.ndarray
    sigma: np.ndarray
    drift: np.ndarray
    converged: np.ndarray

    def components(self, folds: np.ndarray, rows: Observations) -> np.ndarray:
        """Return each row's trend, yearly, weekly and regressor components under its fold's model.

        ``folds`` is broadcast against the rows, so a matrix of rows only needs a column of folds.
        """
        days_to_changepoint = np.maximum(
            self.changepoints[folds] - rows.days[..., None], 0
        ).astype(float)
        linear_trend = self.level[folds] + self.slope[folds] * (
            rows.days - self.last_day[folds]
        )
        weighted_sum = partial(np.einsum, "...j,...j->...")
        return np.array(
            [
                linear_trend
                + weighted_sum(days_to_changepoint, self.slope_changes[folds]),
                weighted_sum(fourier_features(rows.days, YEARLY), self.yearly[folds]),
                self.weekly[folds, rows.days % 7],
                weighted_sum(rows.x - self.means[folds], self.weights[folds]),
            ]
        )


def fit_folds(
    rows: Observations,
    starts: np.ndarray,
    stops: np.ndarray,
    spec: ForecastSpec,
    *,
    expand: bool = True,
) -> FittedModels:
    """Fit one model to ``rows[starts[i]:stops[i]]`` for each fold ``i``.

    The rows must have no missing values, and ``starts`` and ``stops`` must be sorted ascending.
    ``expand`` enables the solver's optimization for many similar folds, which only affects
    floating-point rounding.
    """
    design = build_fold_design(rows, starts, stops, spec)
    first_rows = rows.take(starts)
    slope_changes, beta, noise_variance, converged = _solve_map(
        design, first_rows.y, spec, expand
    )
    if not converged.all():
        log.warning(
            "%d of %d fits have not converged",
            np.count_nonzero(~converged),
            len(starts),
        )
    slope_changes = slope_changes * (design.peak / design.span)[:, None]
    beta = beta * design.factors[:, :-1] * design.peak[:, None]

    last_day = rows.days[stops - 1]
    weekly, weekly_level = _compute_weekday_effects(
        rows.days, starts, stops, beta[:, WEEKLY_FOURIER_COLUMNS]
    )
    changepoint_effect = np.vecdot(
        slope_changes, last_day[:, None] - design.changepoints
    )
    trend_change = beta[:, SLOPE] * (last_day - first_rows.days) + changepoint_effect
    # Assume future changepoints occur at the rate of the historical candidates, with Laplace slope
    # changes of the same mean magnitude. The trend variance h days ahead is then
    # changepoint_rate * 2 * mean_abs_change^2 * h^3 / 3.
    changepoint_rate = design.n_changepoints / design.span
    mean_abs_change = np.abs(slope_changes).sum(axis=1) / np.maximum(
        design.n_changepoints, 1
    )
    return FittedModels(
        last_day=last_day,
        level=first_rows.y + beta[:, OFFSET] + trend_change + weekly_level,
        slope=beta[:, SLOPE] + slope_changes.sum(axis=1),
        n_changepoints=design.n_changepoints,
        changepoints=design.changepoints,
        slope_changes=slope_changes,
        has_yearly=design.factors[:, YEARLY_FOURIER_COLUMNS].any(axis=1),
        yearly=beta[:, YEARLY_FOURIER_COLUMNS],
        has_weekly=design.factors[:, WEEKLY_FOURIER_COLUMNS].any(axis=1),
        weekly=weekly,
        means=design.means,
        stds=design.stds,
        weights=beta[:, FIRST_REGRESSOR_INDEX:],
        sigma=np.sqrt(noise_variance) * design.peak,
        drift=mean_abs_change * np.sqrt(changepoint_rate * 2 / 3),
        converged=converged,
    )


def _solve_map(
    design: Design, first_y: np.ndarray, spec: ForecastSpec, expand: bool
) -> tuple[np.ndarray, ...]:
    """Compute MAP estimates of the scaled slope changes, other coefficients and noise variance."""
    prior_scales = np.full(
        FIRST_REGRESSOR_INDEX + len(spec.regressors), spec.season_scale, dtype=float
    )
    prior_scales[[OFFSET, SLOPE]], prior_scales[FIRST_REGRESSOR_INDEX:] = (
        spec.trend_scale,
        spec.regressor_scale,
    )
    # The offset is relative to the first value. A constant series has no noise, so the prior cannot
    # affect its fit. Using a zero prior mean there keeps the fit exact, so rounding error is not
    # mistaken for an increase.
    prior_means = np.zeros((len(first_y), len(prior_scales)))
    linear_gram = design.line_gram
    prior_means[:, OFFSET] = np.where(
        linear_gram[:, -1, -1] > 0, -first_y / design.peak, 0
    )
    return solve_map_estimate(
        design,
        residual_variance(linear_gram, design.sizes, np.array([OFFSET, SLOPE])),
        laplace_scale=spec.changepoint_scale,
        normal_scales=prior_scales,
        normal_centres=prior_means,
        refine_noise=spec.refine_noise,
        expand=expand,
    )


def _compute_weekday_effects(
    days: np.ndarray, starts: np.ndarray, stops: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return seven zero-centred day-of-week effects and their removed mean, to add to the trend.

    Without weekend data, the offset is confounded with a seasonality that is high on weekdays, and
    the priors alone would give poor weekend forecasts. Unobserved days of the week therefore get a
    zero effect, the same as an average day.
    """
    weekday_one_hot = days[starts[0] : stops[-1], None] % 7 == np.arange(7)
    cumulative_counts = np.cumulative_sum(weekday_one_hot, axis=0, include_initial=True)
    is_observed = (
        cumulative_counts[stops - starts[0]] > cumulative_counts[starts - starts[0]]
    )
    effects = np.matvec(fourier_features(np.arange(7), WEEKLY), coefficients)
    level = effects.mean(axis=1, where=is_observed)
    return np.where(is_observed, effects - level[:, None], 0.0), level
