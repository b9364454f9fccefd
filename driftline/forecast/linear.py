"""Least-squares linear trends and naive forecasts. All are closed-form and need no Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    regr_slope,
    try_divide,
    unix_date,
    when,
)

from driftline.functions.numeric import is_rise, has_multiple_values
from driftline.operators.windows import (
    expanding_window,
    rolling_mean,
    value_at_day_offset,
)

NAIVE_MODELS = ("rolling_mean", "prior_mean", "week_ago")

# Above this squared correlation with time, a regressor is indistinguishable from the trend.
MAX_COLLINEARITY = 0.999999

# Relative tolerance below which a predicted increase does not count as a rise.
ROUNDING_TOLERANCE = 1e-9


def add_naive_forecasts(
    series_df: DataFrame, keys: Sequence[str], window_size: int = 7
) -> DataFrame:
    """Add three baseline forecasts. Only ``rolling_mean`` includes the value being predicted."""
    return series_df.withColumns(
        {
            "rolling_mean": rolling_mean(keys, window_size),
            "prior_mean": rolling_mean(keys, window_size, include_current=False),
            "week_ago": value_at_day_offset(keys, -7),
        }
    )


def fit_linear_trends(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a daily ``slope`` and the ``level`` on ``last_ds`` for each series with 2+ rows."""
    day = unix_date("ds")
    slope = when(has_multiple_values("y"), regr_slope("y", day)).otherwise(0.0)
    trends_df = series_df.groupBy(*keys).agg(
        count("y").alias("n"),
        F.max("ds").alias("last_ds"),
        slope.alias("slope"),
        (avg("y") + slope * (F.max(day) - avg(day))).alias("level"),
    )
    return trends_df.filter(col("n") > 1)


def linear_trend_value() -> Column:
    """Evaluate a trend from :func:`fit_linear_trends` at ``ds``."""
    return col("level") + col("slope") * datediff("ds", "last_ds")


def fit_linear_trends_with_regressor(
    series_df: DataFrame, keys: Sequence[str], regressor: str
) -> DataFrame:
    """Fit ``y = intercept + slope * days since the first row + weight * regressor`` per series.

    The coefficients are null if the series has fewer than four rows, or if the regressor is
    constant or collinear with time.
    """
    terms = {"t": unix_date("ds"), "x": col(regressor), "y": col("y")}
    moments_df = series_df.groupBy(*keys).agg(
        count("*").alias("n"),
        (avg(terms["t"]) - F.min(terms["t"])).alias("mean_t"),
        *[avg(terms[name]).alias(f"mean_{name}") for name in "xy"],
        *[has_multiple_values(terms[name]).alias(f"{name}_varies") for name in "xy"],
        *[
            covar_pop(terms[a], terms[b]).alias(a + b)
            for a, b in ("tt", "tx", "xx", "ty", "xy")
        ],
    )
    tt, tx, xx, ty, xy = map(col, ("tt", "tx", "xx", "ty", "xy"))
    is_solvable = (
        (col("n") > 3) & col("x_varies") & (tx * tx <= MAX_COLLINEARITY * tt * xx)
    )

    def solve_coefficient(numerator: Column) -> Column:
        quotient = try_divide(numerator, tt * xx - tx * tx)
        return when(is_solvable, when(col("y_varies"), quotient).otherwise(0.0))

    slope = solve_coefficient(ty * xx - xy * tx)
    weight = solve_coefficient(xy * tt - ty * tx)
    intercept = col("mean_y") - slope * col("mean_t") - weight * col("mean_x")
    return moments_df.select(
        *keys,
        "n",
        intercept.alias("intercept"),
        slope.alias("slope"),
        weight.alias("weight"),
    )


def backtest_linear_trends(
    series_df: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Return the predicted and actual direction ``horizon_days`` after each ``is_cutoff`` row.

    The trend is an expanding-window aggregate, so all cutoffs are refitted in a single pass.
    """
    day = unix_date("ds")
    window = expanding_window(keys)
    slope = regr_slope("y", day).over(window)
    forecasts_df = series_df.select(
        *keys,
        "is_cutoff",
        col("ds").alias("cutoff"),
        col("y").alias("y_cutoff"),
        value_at_day_offset(keys, horizon_days).alias("y"),
        (
            avg("y").over(window) + slope * (day + horizon_days - avg(day).over(window))
        ).alias("yhat"),
    )
    y_cutoff = col("y_cutoff")
    tolerance = ROUNDING_TOLERANCE * F.abs("y_cutoff")
    return (
        forecasts_df.filter("is_cutoff")
        .dropna(subset=["y", "yhat"])
        .withColumn("actual_rise", is_rise(col("y") - y_cutoff))
        .withColumn("predicted_rise", is_rise(col("yhat") - y_cutoff - tolerance))
        .drop("is_cutoff")
    )
