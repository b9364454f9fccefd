"""Prediction intervals for forecasts.

Rates deviate from the model for weeks at a time, so residuals are modelled as independent noise
plus a random walk. The walk starts from its value at the end of the fit and its variance grows
daily; future slope changes add further uncertainty. With independent noise alone, this reduces to
the standard prediction interval.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, greatest, hypot, sqrt, when

from driftline.forecast.additive import FittedModels
from driftline.forecast.design import Observations
from driftline.forecast.spec import interval_z_scores

_RECENT_ROWS = 30

# Endpoint variance of a line fitted to n independent rows, in units of noise variance / n.
_TREND_ENDPOINT_VARIANCE = 4


class Residuals(NamedTuple):
    """Residual statistics per fold, estimated from its latest rows, in the units of the data.

    Attributes:
        noise: Standard deviation of the independent noise, including coefficient uncertainty.
        walk_start: Value of the random walk on the last day.
        walk_step: Standard deviation of the random walk's daily step.
    """

    noise: np.ndarray
    walk_start: np.ndarray
    walk_step: np.ndarray

    @classmethod
    def of(
        cls,
        models: FittedModels,
        observations: Observations,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> "Residuals":
        """Estimate residual statistics for each fold ``observations[starts[i]:stops[i]]``."""
        indices = np.maximum(
            stops[:, None] - np.arange(_RECENT_ROWS, 0, -1), starts[:, None]
        )
        folds = np.arange(len(starts))[:, None]
        recent = observations.take(indices)
        residuals = recent.y - models.components(folds, recent).sum(axis=0)
        diff_norm = np.hypot.reduce(np.diff(residuals), axis=1)
        row_step, day_step = diff_norm / np.sqrt(
            np.maximum(np.ptp([indices, observations.days[indices]], axis=2), 1)
        )
        rms = np.maximum(
            np.hypot.reduce(residuals, axis=1) / _RECENT_ROWS**0.5, models.sigma
        )
        # Lag-1 autocorrelation of the residuals: 0 for white noise, close to 1 for a random walk.
        autocorr = np.maximum(1 - (row_step / np.where(rms > 0, rms, 1)) ** 2 / 2, 0)
        noise = models.sigma * np.sqrt(
            1 - autocorr + _TREND_ENDPOINT_VARIANCE / (stops - starts)
        )
        return cls(noise, autocorr * residuals[:, -1], autocorr * day_step)

    def reach(
        self, models: FittedModels, folds: np.ndarray, days: np.ndarray
    ) -> np.ndarray:
        """Return the prediction interval half-width for the given folds and future days."""
        horizon = days - models.last_day[folds]
        horizon_std = np.hypot(
            self.walk_step[folds], models.drift[folds] * horizon
        ) * np.sqrt(horizon)
        total_std = np.hypot(self.noise[folds], horizon_std)
        offset = np.abs(self.walk_start[folds])
        z_two_sided, z_one_sided = interval_z_scores()
        return np.maximum(z_two_sided * total_std, offset + z_one_sided * total_std)


def interval_half_width(model: Column, day: Column, width: float) -> Column:
    """Compute :meth:`Residuals.reach` for a model table row. In-sample days use only ``sigma``."""
    horizon = datediff(day, model["last_ds"])
    horizon_std = hypot(model["walk_step"], model["drift"] * horizon) * sqrt(horizon)
    total_std = hypot(model["noise"], horizon_std)
    offset = F.abs(model["walk_start"])
    z_two_sided, z_one_sided = interval_z_scores(width)
    future_half_width = greatest(
        z_two_sided * total_std, offset + z_one_sided * total_std
    )
    return when(horizon > 0, future_half_width).otherwise(z_two_sided * model["sigma"])
