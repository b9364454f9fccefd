"""Jobs that compute and evaluate naive and linear baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from driftline.forecast import linear
from driftline.forecast.backtest import HORIZON_DAYS
from driftline.forecast.metrics import confusion_matrix, error, forecast_metrics
from driftline.forecast.predict import FORECAST_WEEKDAYS, explode_future_weekdays
from driftline.operators.joins import join_daily
from driftline.operators.quotes import STUDY_START, TICKER_KEY
from driftline.operators.regressors import LAG_DAYS, select_economic_regressors
from driftline.operators.splits import DateRange, in_split, split_by_ratio
from driftline.operators.statistics import exact_percentiles
from driftline.operators.windows import rolling_mean
from driftline.plans.inputs import read_closes, read_filled_closes
from driftline.plans.parameters import STUDY_CUTOFFS
from driftline.sources.output import Output
from driftline.sources.tables import read_table


def rolling_mean_holdout(
    split_df: DataFrame, rows: int = 7, include_current: bool = True
) -> DataFrame:
    """Return each series' test rows with a rolling mean whose window may include training rows."""
    forecasts = split_df.withColumn(
        "yhat", rolling_mean(TICKER_KEY, rows, include_current=include_current)
    )
    return forecasts.filter(in_split("test"))


def baseline_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 7,
    include_current: bool = True,
) -> DataFrame:
    """Evaluate a rolling-mean forecast on the last 30% of every gap-filled series since 2020.

    By default the window includes the target value, so the error measures how smooth a series is;
    ``include_current=False`` gives a true one-step-ahead forecast. Writes ``baseline_report``.
    """
    closes = read_filled_closes(spark, input_dir, STUDY_START)
    forecasts = rolling_mean_holdout(
        split_by_ratio(closes, TICKER_KEY), rows, include_current
    )
    report = forecast_metrics(forecasts, TICKER_KEY).drop("mean_y")
    return Output(spark, output_dir).table("baseline_report", report)


def baseline_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add three naive forecasts to every close: two rolling means and the close a week earlier."""
    return linear.add_naive_forecasts(read_closes(spark, input_dir), TICKER_KEY)


def baseline_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the naive forecasters on the last 30% of every series since 2020."""
    naive_forecasts = linear.add_naive_forecasts(
        read_closes(spark, input_dir, STUDY_START), TICKER_KEY
    )
    test_df = split_by_ratio(naive_forecasts, TICKER_KEY).filter(in_split("test"))
    yhat_by_model = map_from_arrays(
        lit(list(linear.NAIVE_MODELS)), array(*linear.NAIVE_MODELS)
    )
    forecasts = test_df.select(
        "ticker", "y", explode(yhat_by_model).alias("model", "yhat")
    )
    percentiles = exact_percentiles(F.abs(error()))
    return forecast_metrics(forecasts, ["ticker", "model"], *percentiles).drop("mean_y")


def linear_trend_forecast(
    spark: SparkSession, input_dir: str, *, periods: int = FORECAST_WEEKDAYS
) -> DataFrame:
    """Extrapolate every series' least-squares trend over the next ``periods`` weekdays."""
    future = explode_future_weekdays(
        linear.fit_linear_trends(read_closes(spark, input_dir), TICKER_KEY), periods
    )
    return future.select(
        "ticker", "step", "ds", "slope", linear.linear_trend_value().alias("yhat")
    )


def linear_regressor_fit(
    spark: SparkSession,
    input_dir: str,
    *,
    regressor: str = "inflation",
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Estimate each ticker's sensitivity to a lagged regressor, controlling for a linear trend."""
    indicators = select_economic_regressors(
        read_table(spark, input_dir, "macro_series")
    )
    daily_regressor = indicators.select("ds", regressor).dropna()
    series = join_daily(
        read_closes(spark, input_dir), daily_regressor, lag_days=lag_days
    )
    return linear.fit_linear_trends_with_regressor(series, TICKER_KEY, regressor)


def linear_backtest_direction(
    spark: SparkSession, input_dir: str, *, cutoffs: DateRange = STUDY_CUTOFFS
) -> DataFrame:
    """Return the two-week direction confusion matrix for a linear trend refitted daily."""
    closes = read_closes(spark, input_dir, STUDY_START)
    with_cutoffs = closes.withColumn("is_cutoff", col("ds").between(*cutoffs))
    return confusion_matrix(
        linear.backtest_linear_trends(with_cutoffs, TICKER_KEY, HORIZON_DAYS),
        TICKER_KEY,
    )
