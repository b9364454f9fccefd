"""Jobs that fit the additive model to full series, persist it, and generate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from driftline.forecast.models import decompose, fit_models
from driftline.forecast.predict import (
    FORECAST_WEEKDAYS,
    extend_by_weekdays,
    forecast_weekdays,
    load_models,
    regressor_effects,
)
from driftline.forecast.spec import (
    DEFAULT_SPEC,
    FORECAST_COLUMNS,
    INTERVAL_WIDTH,
    TREND_ONLY_SPEC,
    ForecastSpec,
)
from driftline.operators.quotes import TICKER_KEY
from driftline.plans.inputs import read_closes, read_panel
from driftline.plans.parameters import PANEL_SPEC
from driftline.runtime import repartition_by_keys
from driftline.sources.output import Output

MODELS_TABLE = "forecast_models"


def forecast_model_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    end: str | None = None,
    changepoint_scale: float = DEFAULT_SPEC.changepoint_scale,
) -> DataFrame:
    """Fit a trend with yearly and weekly seasonality to every series, and summarise each fit.

    ``end`` is an exclusive upper bound on the dates used, and a larger ``changepoint_scale`` makes
    the trend more flexible. Writes ``forecast_models``, one row per ticker.
    """
    spec = ForecastSpec(changepoint_scale=changepoint_scale)
    fitted = fit_models(read_closes(spark, input_dir, end=end), TICKER_KEY, spec)
    models = Output(spark, output_dir).table(MODELS_TABLE, fitted)
    return models.select(
        "ticker",
        "n",
        "first_ds",
        "last_ds",
        "status",
        size("changepoints").alias("n_changepoints"),
        (size("yearly_waves") > 0).alias("has_yearly"),
        (size("weekday_effects") > 0).alias("has_weekly"),
        "rmse",
    )


def forecast_next_weekdays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    periods: int = FORECAST_WEEKDAYS,
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Forecast the next weekdays of every series from saved models, with 80% intervals by default.

    If ``model_dir`` is omitted, the models are fitted and saved first. Writes ``forecasts``.
    """
    out = Output(spark, output_dir)
    if model_dir is None:
        forecast_model_fit(spark, input_dir, out.folder)
    models = load_models(spark, model_dir or out.path(MODELS_TABLE))
    forecasts = forecast_weekdays(models, TICKER_KEY, periods, interval_width)
    return out.table(
        "forecasts", forecasts.select("ticker", "step", "ds", *FORECAST_COLUMNS)
    )


def forecast_components(
    spark: SparkSession, input_dir: str, *, periods: int = FORECAST_WEEKDAYS
) -> DataFrame:
    """Decompose every fitted series and its forecast into trend, yearly and weekly components."""
    closes = repartition_by_keys(read_closes(spark, input_dir), TICKER_KEY)
    return decompose(extend_by_weekdays(closes, TICKER_KEY, periods), TICKER_KEY).drop(
        "regressor_effect"
    )


def regressor_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit every series with the five lagged regressors and report the effect of each.

    Writes ``forecast_models``, which also holds each regressor's mean and standard deviation.
    """
    fitted = fit_models(read_panel(spark, input_dir), TICKER_KEY, PANEL_SPEC)
    return regressor_effects(
        Output(spark, output_dir).table(MODELS_TABLE, fitted), TICKER_KEY
    )


def trend_with_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a piecewise linear trend to every series, with a sparsity penalty on changepoints.

    Series with fewer than three rows are excluded.
    """
    components = decompose(read_closes(spark, input_dir), TICKER_KEY, TREND_ONLY_SPEC)
    return components.select("ticker", "ds", "y", "trend")
