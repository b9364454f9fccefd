"""Configuration of the additive model ``y = trend + seasonality + regressors + noise``.

The model follows Taylor and Letham, "Forecasting at Scale", The American Statistician 72(1), 2018.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist


@dataclass(frozen=True)
class Seasonality:
    """A cycle of ``period`` days, modelled once the history spans at least ``min_days``."""

    period: float
    harmonics: int
    min_days: int


YEARLY = Seasonality(period=365.25, harmonics=10, min_days=730)
WEEKLY = Seasonality(period=7, harmonics=3, min_days=14)

MIN_TRAINING_ROWS = 2

# Nominal coverage of the prediction interval.
INTERVAL_WIDTH = 0.8

# Output columns for the forecast and its additive components.
FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
COMPONENT_COLUMNS = ("trend", "yearly", "weekly", "regressor_effect")


def interval_z_scores(width: float = INTERVAL_WIDTH) -> tuple[float, float]:
    """Return the two-sided and one-sided z-scores for the coverage ``width``."""
    return NormalDist().inv_cdf(0.5 + width / 2), NormalDist().inv_cdf(width)


@dataclass(frozen=True)
class ForecastSpec:
    """Model settings. Scales refer to zero-centred priors, with ``y`` and time scaled to at most 1.

    Attributes:
        regressors: Columns that are standardised and used as linear regressors.
        max_changepoints: Maximum number of trend changepoints.
        changepoint_range: Leading fraction of the rows in which changepoints are placed.
        changepoint_scale: Laplace scale of a slope change. Larger means a more flexible trend.
        trend_scale: Normal scale of the initial slope and the intercept.
        season_scale: Normal scale of the seasonal coefficients.
        regressor_scale: Normal scale of the regressor coefficients.
        seasonal: Whether to model yearly and weekly seasonality.
        min_rows: Minimum number of training rows required for a forecast.
        refine_noise: Whether to estimate the noise jointly with the coefficients. Otherwise it is
            fixed at the residual variance of the least-squares line.
        weight: Column of frequency weights. The fit is equivalent to repeating each row that many
            times.
        varying: Mean and variance columns of the one regressor that may vary across the
            observations in a weighted row. Uses the population variance (over n, not n - 1).
    """

    regressors: tuple[str, ...] = ()
    max_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.05
    trend_scale: float = 5.0
    season_scale: float = 10.0
    regressor_scale: float = 10.0
    seasonal: bool = True
    min_rows: int = MIN_TRAINING_ROWS
    refine_noise: bool = True
    weight: str | None = None
    varying: tuple[str, str] | None = None

    def __post_init__(self):
        scales = (
            self.changepoint_scale,
            self.trend_scale,
            self.season_scale,
            self.regressor_scale,
        )
        if not all(0 < scale < math.inf for scale in scales):
            raise ValueError("prior scales must be positive and finite")
        if self.max_changepoints < 0:
            raise ValueError("max_changepoints cannot be negative")
        if self.min_rows < 1:
            raise ValueError("a model needs at least one row")
        if not 0 <= self.changepoint_range <= 1:
            raise ValueError("changepoint_range must lie from 0 to 1")
        if self.varying and not (self.weight and self.varying[0] in self.regressors):
            raise ValueError("only a regressor of weighted rows can vary within them")

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns required in addition to ``ds`` and ``y``."""
        return (
            *self.regressors,
            *filter(None, [self.weight, self.varying and self.varying[1]]),
        )


DEFAULT_SPEC = ForecastSpec()

# A piecewise linear trend only, with an effectively flat prior on slope and intercept. With fixed
# noise the problem is convex and has a unique optimum. Needs three rows, as two always fit exactly.
TREND_ONLY_SPEC = ForecastSpec(
    seasonal=False, trend_scale=1e6, min_rows=3, refine_noise=False
)
