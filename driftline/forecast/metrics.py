"""Evaluation metrics for forecasts (``y`` vs. ``yhat``) and direction predictions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)


def error() -> Column:
    """Return the signed forecast error, which is positive when the forecast is too high."""
    return col("yhat") - col("y")


def error_metrics(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``n_scored, mean_y, mae, pct_mae, rmse, bias``.

    Rows without a forecast are ignored, as are rows that fail the optional ``condition``.
    ``pct_mae`` is the MAE as a percentage of the mean ``y``, which is not the same as MAPE.
    """
    err = _mask_unless(condition, error())
    y = _mask_unless(err.isNotNull(), col("y"))
    mae = avg(F.abs(err))
    return [
        count(err).alias("n_scored"),
        avg(y).alias("mean_y"),
        mae.alias("mae"),
        try_divide(100 * mae, avg(y)).alias("pct_mae"),
        sqrt(avg(err * err)).alias("rmse"),
        avg(err).alias("bias"),
    ]


def direction_metrics(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``n_cutoffs`` and directional ``accuracy``."""
    is_correct = _mask_unless(condition, col("actual_rise") == col("predicted_rise"))
    return [
        count(is_correct).alias("n_cutoffs"),
        avg(is_correct.cast("double")).alias("accuracy"),
    ]


def coverage() -> Column:
    """Return an aggregate expression for the fraction of actuals within the prediction interval."""
    return avg(col("y").between(col("yhat_lower"), col("yhat_upper")).cast("double"))


def forecast_metrics(
    forecasts_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`error_metrics` and ``extra_aggs`` per group, over rows with a forecast."""
    return (
        forecasts_df.filter(error().isNotNull())
        .groupBy(*keys)
        .agg(*error_metrics(), *extra_aggs)
    )


def direction_accuracy(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive each group's :func:`direction_metrics` from its :func:`confusion_matrix`."""
    return confusion_df.groupBy(*keys).agg(
        F.sum("n").alias("n_cutoffs"), F.max("accuracy").alias("accuracy")
    )


def round_for_display(metrics_df: DataFrame, decimals: int = 4) -> DataFrame:
    """Round all double columns using half-even rounding."""
    double_cols = [name for name, dtype in metrics_df.dtypes if dtype == "double"]
    return metrics_df.withColumns(
        {name: bround(name, decimals) for name in double_cols}
    )


def confusion_matrix(
    predictions_df: DataFrame,
    keys: Sequence[str],
    actual_col: str = "actual_rise",
    predicted_col: str = "predicted_rise",
    labels: Sequence[object] = (0, 1),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the count ``n`` of each label pair, including zeros, and the ``accuracy`` per group.

    Each row counts as ``weight`` predictions.
    """

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, weight)))

    cells = [
        struct(
            lit(actual).alias(actual_col),
            lit(predicted).alias(predicted_col),
            count_where(
                (col(actual_col) == actual) & (col(predicted_col) == predicted)
            ).alias("n"),
        )
        for actual, predicted in product(labels, repeat=2)
    ]
    is_correct = col(actual_col) == col(predicted_col)
    accuracy = try_divide(count_where(is_correct), count_where(is_correct.isNotNull()))
    counts_df = predictions_df.groupBy(*keys).agg(
        array(*cells).alias("cells"), accuracy.alias("accuracy")
    )
    return counts_df.select(*keys, inline("cells"), "accuracy")


def _mask_unless(condition: Column | None, value: Column) -> Column:
    return value if condition is None else when(condition, value)
