"""Backtest jobs that refit every series at multiple cutoffs to evaluate its forecasts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_and, col, collect_set, datediff, size, year

from driftline.forecast import metrics
from driftline.forecast.backtest import (
    HORIZON_DAYS,
    Trial,
    backtest,
    get_directions_at_horizon,
)
from driftline.forecast.conformal import calibrate_intervals, coverage_by_horizon
from driftline.forecast.cutoffs import (
    mark_calendar_cutoffs,
    describe_folds,
    add_final_cutoff,
)
from driftline.forecast.spec import FORECAST_COLUMNS, INTERVAL_WIDTH, ForecastSpec
from driftline.functions.labels import SENTIMENTS
from driftline.functions.numeric import is_rise
from driftline.operators.joins import join_daily
from driftline.operators.quotes import STUDY_START, TICKER_KEY
from driftline.operators.splits import DateRange
from driftline.operators.windows import in_slice
from driftline.plans import parameters
from driftline.plans.inputs import (
    count_tickers,
    read_closes,
    read_panel,
    read_vaccination_rate,
    build_panel,
)
from driftline.plans.parameters import (
    CUTOFFS_PER_TASK,
    INITIAL_DAYS,
    LATEST_CUTOFFS,
    PANEL_CUTOFF_ROWS,
    SHORT_HORIZON_DAYS,
    STUDY_CUTOFFS,
)
from driftline.plans.signals import (
    KEYWORD_SENTIMENT_FILE,
    daily_market_sentiment,
    read_keyword_sentiment,
    read_market_sentiment,
    read_ticker_sentiment,
    relevant_sentiment,
)
from driftline.runtime import narrow_rows, repartition_by_keys
from driftline.sources.delimited import read_csv, select_and_cast
from driftline.sources.output import Output
from driftline.text.sentiment import sentiment_variance

_SIGNAL_FILE = "ticker_sentiment.csv"
_SIGNAL_SCHEMA = "ticker string, news_date date, sentiment double, n_headlines bigint"

_FOLD_COLUMNS = ("ticker", "cutoff", "ds", "n_train")
_SIGNAL_COLUMNS = ("n_headlines", "sentiment")
_PREDICTION_COLUMNS = ("y_cutoff", "y", "yhat", "actual_rise", "predicted_rise")
_NO_NEWS_DEFAULTS = {"sentiment": SENTIMENTS.index("neutral"), "n_headlines": 0}

# With this many series per core, skew in series length averages out across tasks.
_SERIES_PER_CORE = 32


def build_news_day_trial(
    spec: ForecastSpec, cutoffs: DateRange = STUDY_CUTOFFS
) -> Trial:
    """Build a trial that refits on every day within ``cutoffs`` that has a news sentiment."""
    return Trial(col("ds").between(*cutoffs) & col("sentiment").isNotNull(), spec)


def _write_and_score(
    out: Output, series: DataFrame, trial: Trial, *extra_cols: str
) -> DataFrame:
    output_cols = [
        *_FOLD_COLUMNS,
        "y_cutoff",
        "y",
        *FORECAST_COLUMNS,
        *extra_cols,
        "converged",
    ]
    forecasts = out.table(
        "forecasts", backtest(series, TICKER_KEY, trial, extra_cols).select(output_cols)
    )
    predictions = get_directions_at_horizon(forecasts)
    confusion = out.table(
        "confusion", metrics.confusion_matrix(predictions, TICKER_KEY)
    )
    out.table("accuracy", metrics.direction_accuracy(confusion, TICKER_KEY))
    return predictions.select(*_FOLD_COLUMNS, *_PREDICTION_COLUMNS, *extra_cols)


def sentiment_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    cutoffs: DateRange = STUDY_CUTOFFS,
    lag_days: int = 0,
) -> DataFrame:
    """Backtest two-week direction predictions with news sentiment as a regressor.

    Uses same-day sentiment by default; with ``lag_days=14`` only data known at the cutoff is used.
    Returns the predicted direction for every cutoff. Writes all ``forecasts`` within the two weeks,
    and the per-ticker ``accuracy`` and ``confusion`` matrix.
    """
    daily_sentiment = read_market_sentiment(spark, input_dir, model_dir)
    series = join_daily(
        read_closes(spark, input_dir, STUDY_START), daily_sentiment, lag_days=lag_days
    )
    trial = build_news_day_trial(parameters.SENTIMENT_SPEC, cutoffs)
    return _write_and_score(Output(spark, output_dir), series, trial)


def lagged_sentiment_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    cutoffs: DateRange = STUDY_CUTOFFS,
) -> DataFrame:
    """Backtest two-week direction predictions with sentiment lagged by two weeks.

    The lag avoids look-ahead bias: forecasts use no data dated after their cutoff. Writes the same
    tables as :func:`sentiment_backtest`.
    """
    daily_sentiment = read_market_sentiment(spark, input_dir, model_dir)
    closes = read_closes(spark, input_dir, STUDY_START, by_ticker=True)
    series = join_daily(closes, daily_sentiment, lag_days=HORIZON_DAYS)
    trial = build_news_day_trial(parameters.SENTIMENT_SPEC, cutoffs)
    predictions = _write_and_score(
        Output(spark, output_dir), series, trial, *_SIGNAL_COLUMNS
    )
    return predictions.select(*_FOLD_COLUMNS, *_SIGNAL_COLUMNS, *_PREDICTION_COLUMNS)


def vaccination_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    cutoffs: DateRange = STUDY_CUTOFFS,
) -> DataFrame:
    """Run the sentiment backtest at the same cutoffs, adding the vaccination rate as a regressor.

    A day with a missing rate can be a cutoff, but is excluded from fitting and forecasting.
    """
    sentiment = read_market_sentiment(spark, input_dir, model_dir)
    regressors = join_daily(sentiment, read_vaccination_rate(spark, input_dir), "left")
    series = join_daily(
        read_closes(spark, input_dir, STUDY_START, by_ticker=True), regressors
    )
    trial = build_news_day_trial(parameters.VACCINATION_SPEC, cutoffs)
    return _write_and_score(Output(spark, output_dir), series, trial)


def headline_weighted_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    cutoffs: DateRange = STUDY_CUTOFFS,
    with_vaccination: bool = False,
) -> DataFrame:
    """Run the sentiment backtest with each headline as an observation, weighting days by volume.

    Each headline has its day's close and its own sentiment, and each day gets one forecast per
    sentiment class. The fit is identical to using one row per headline, but each day is aggregated
    to a single row with the count, mean and variance of its sentiments. Writes all ``forecasts``
    within the two weeks, and the per-ticker ``accuracy`` and ``confusion`` matrix, both weighted by
    headline count.
    """
    out = Output(spark, output_dir)
    regressors = daily_market_sentiment(spark, input_dir, model_dir=model_dir)
    regressors = regressors.withColumnRenamed("news_date", "ds").withColumn(
        "variance", sentiment_variance()
    )
    if with_vaccination:
        regressors = join_daily(
            regressors, read_vaccination_rate(spark, input_dir), "left"
        )
    spec = (
        parameters.VACCINATION_SPEC if with_vaccination else parameters.SENTIMENT_SPEC
    )
    spec = replace(spec, weight="n_headlines", varying=("sentiment", "variance"))
    series = join_daily(
        read_closes(spark, input_dir, STUDY_START, by_ticker=True), regressors
    )
    extra_cols = [*_SIGNAL_COLUMNS, *[f"n_{name}" for name in SENTIMENTS]]
    fitted = backtest(
        series,
        TICKER_KEY,
        build_news_day_trial(spec, cutoffs),
        extra_cols,
        with_weights=True,
    )

    sentiment_coef = col("regressor_weights")[spec.regressors.index("sentiment")]
    yhat_by_class = {
        name: col("yhat") + sentiment_coef * (code - col("sentiment"))
        for code, name in enumerate(SENTIMENTS)
    }
    rise_counts = [
        col(f"n_{name}") * is_rise(yhat_by_class[name] - col("y_cutoff"))
        for name in yhat_by_class
    ]
    forecasts = fitted.select(
        *_FOLD_COLUMNS,
        "n_headlines",
        "y_cutoff",
        "y",
        *[yhat.alias(f"yhat_{name}") for name, yhat in yhat_by_class.items()],
        is_rise(col("y") - col("y_cutoff")).alias("actual_rise"),
        sum(rise_counts).alias("n_predicted_rise"),
        "converged",
    )
    predictions = out.table("forecasts", forecasts).filter(
        datediff("ds", "cutoff") == HORIZON_DAYS
    )
    unpivot_expr = "stack(2, 1, n_predicted_rise, 0, n_headlines - n_predicted_rise)"
    direction_counts = predictions.selectExpr(
        "ticker", "actual_rise", f"{unpivot_expr} as (predicted_rise, n)"
    )
    confusion = out.table(
        "confusion",
        metrics.confusion_matrix(direction_counts, TICKER_KEY, weight=col("n")),
    )
    accuracy = metrics.direction_accuracy(confusion, TICKER_KEY)
    out.table("accuracy", accuracy.withColumnRenamed("n_cutoffs", "n_headlines"))
    return predictions.drop("converged")


def macro_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest two-week direction predictions with five lagged regressors, at 100 cutoffs.

    Returns and writes the same tables as :func:`sentiment_backtest`.
    """
    trial = Trial(in_slice(TICKER_KEY, *PANEL_CUTOFF_ROWS), parameters.PANEL_SPEC)
    panel = read_panel(spark, input_dir, by_ticker=True)
    with narrow_rows(spark):
        return _write_and_score(Output(spark, output_dir), panel, trial)


def macro_sentiment_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    sentiment_csv: str | None = None,
) -> DataFrame:
    """Run the five-regressor backtest, adding per-ticker headline sentiment as a regressor.

    Days without headlines for the ticker default to neutral. The signal is read from
    ``sentiment_csv``, which has one row per ticker and day; if omitted, it is derived from the news
    and written to ``ticker_sentiment.csv``.
    """
    out = Output(spark, output_dir)
    if sentiment_csv is None:
        out.csv(_SIGNAL_FILE, read_ticker_sentiment(spark, input_dir, model_dir))
    signal = select_and_cast(
        read_csv(spark, sentiment_csv or out.path(_SIGNAL_FILE)), _SIGNAL_SCHEMA
    )
    closes = (
        read_closes(spark, input_dir)
        .join(signal.withColumnRenamed("news_date", "ds"), ["ticker", "ds"], "left")
        .fillna(_NO_NEWS_DEFAULTS)
    )
    trial = Trial(
        in_slice(TICKER_KEY, *PANEL_CUTOFF_ROWS), parameters.PANEL_SENTIMENT_SPEC
    )
    return _write_and_score(
        out, build_panel(spark, input_dir, closes), trial, "n_headlines"
    )


def keyword_sentiment_efficacy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sentiment_csv: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the five-regressor backtest with and without the exported keyword sentiment.

    ``sentiment_csv`` is the output of :func:`relevant_sentiment`; if omitted, it is exported first.
    Sentiment is averaged per day, and days without headlines default to neutral. Writes both
    models' ``forecasts`` for all days within two weeks, their rounded ``accuracy``, and the
    ``confusion`` matrix.
    """
    out = Output(spark, output_dir)
    if sentiment_csv is None:
        relevant_sentiment(spark, input_dir, out.folder, model_dir=model_dir)
    daily_sentiment = read_keyword_sentiment(
        spark, sentiment_csv or out.path(KEYWORD_SENTIMENT_FILE)
    )
    panel = join_daily(read_panel(spark, input_dir), daily_sentiment, "left").fillna(
        _NO_NEWS_DEFAULTS
    )
    trial = Trial(
        in_slice(TICKER_KEY, *PANEL_CUTOFF_ROWS), parameters.PANEL_SENTIMENT_SPEC
    )
    forecasts = backtest(
        panel, TICKER_KEY, trial, _SIGNAL_COLUMNS, also_without="sentiment"
    ).select(
        *_FOLD_COLUMNS,
        *_SIGNAL_COLUMNS,
        "y_cutoff",
        "y",
        "yhat",
        "yhat_without",
        "converged",
    )
    predictions = get_directions_at_horizon(
        out.table("forecasts", forecasts).drop("converged")
    ).withColumn(
        "predicted_rise_without", is_rise(col("yhat_without") - col("y_cutoff"))
    )
    correct_without_sentiment = (
        col("actual_rise") == col("predicted_rise_without")
    ).cast("double")
    accuracy = predictions.groupBy("ticker").agg(
        *metrics.direction_metrics(),
        avg(correct_without_sentiment).alias("accuracy_without"),
    )
    confusion = metrics.confusion_matrix(predictions, TICKER_KEY)
    out.tables(accuracy=metrics.round_for_display(accuracy), confusion=confusion)
    return predictions


def backtest_folds(
    spark: SparkSession,
    input_dir: str,
    *,
    initial_days: int = INITIAL_DAYS,
    horizon_days: int = SHORT_HORIZON_DAYS,
    period_days: int = 1,
) -> DataFrame:
    """List every possible cutoff of every series with the sizes of its training and test sets."""
    with_cutoffs = mark_calendar_cutoffs(
        read_closes(spark, input_dir),
        TICKER_KEY,
        initial_days=initial_days,
        horizon_days=horizon_days,
        period_days=period_days,
    )
    return describe_folds(with_cutoffs, TICKER_KEY, horizon_days)


def _run_rolling_origin(
    closes: DataFrame,
    n_cutoffs: int,
    horizon_days: int,
    period_days: int = 1,
    split: bool = True,
) -> DataFrame:
    with_cutoffs = mark_calendar_cutoffs(
        repartition_by_keys(closes, TICKER_KEY),
        TICKER_KEY,
        initial_days=INITIAL_DAYS,
        horizon_days=horizon_days,
        period_days=period_days,
        latest=n_cutoffs or None,
    )
    trial = Trial(col("is_cutoff"), parameters.ROLLING_SPEC, horizon_days)
    batch_size = None if 0 < n_cutoffs <= CUTOFFS_PER_TASK else CUTOFFS_PER_TASK
    forecasts = backtest(
        with_cutoffs, TICKER_KEY, trial, cutoffs_per_task=batch_size if split else None
    )
    return forecasts.select(*_FOLD_COLUMNS, "y", *FORECAST_COLUMNS, "converged")


def rolling_origin_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_cutoffs: int = LATEST_CUTOFFS,
    horizon_days: int = SHORT_HORIZON_DAYS,
) -> DataFrame:
    """Refit every series at its latest daily cutoffs and forecast a few days ahead, with intervals.

    Set ``n_cutoffs=0`` to use every possible cutoff. Writes ``backtest``.
    """
    forecasts = _run_rolling_origin(
        read_closes(spark, input_dir), n_cutoffs, horizon_days
    )
    return Output(spark, output_dir).table("backtest", forecasts).drop("converged")


def backtest_error_by_horizon(
    spark: SparkSession,
    input_dir: str,
    *,
    n_cutoffs: int = LATEST_CUTOFFS,
    horizon_days: int = SHORT_HORIZON_DAYS,
) -> DataFrame:
    """Compute forecast error and interval coverage per ticker and horizon."""
    forecasts = _run_rolling_origin(
        read_closes(spark, input_dir), n_cutoffs, horizon_days
    )
    with_horizon = forecasts.withColumn("horizon_days", datediff("ds", "cutoff"))
    coverage = metrics.coverage().alias("coverage")
    errors = metrics.forecast_metrics(
        with_horizon, ["ticker", "horizon_days"], coverage
    )
    return errors.withColumnRenamed("n_scored", "n")


def backtest_error_by_year(
    spark: SparkSession,
    input_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    period_days: int = HORIZON_DAYS,
    horizon_days: int = SHORT_HORIZON_DAYS,
) -> DataFrame:
    """Backtest every series over its full history and report forecast error per cutoff year.

    With few series, cutoffs are distributed across tasks in batches, so even a single ticker
    refitted daily uses many cores. Batching replicates each series, so it is skipped when there are
    enough series to saturate the cores.
    """
    closes = read_closes(spark, input_dir, tickers=tickers, by_ticker=True)
    series_threshold = _SERIES_PER_CORE * spark.sparkContext.defaultParallelism
    should_batch = count_tickers(spark, input_dir, tickers) < series_threshold
    forecasts = _run_rolling_origin(
        closes, 0, horizon_days, period_days, split=should_batch
    )
    return metrics.forecast_metrics(
        forecasts.withColumn("cutoff_year", year("cutoff")),
        ["ticker", "cutoff_year"],
        size(collect_set("cutoff")).alias("n_cutoffs"),
        metrics.coverage().alias("coverage"),
        bool_and("converged").alias("converged"),
    )


def calibrated_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    width: float = INTERVAL_WIDTH,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the next two weeks of every series, with intervals calibrated on its past errors.

    Each series since 2020 is refitted at its last day and at every 14th day before. A forecast's
    interval is derived from the ticker's errors at the same horizon that were known at the cutoff;
    it is null until there are enough. Returns historical and future forecasts; the latter have a
    null ``y``. Writes them as ``forecasts``, along with ``backtest_errors``, each ticker's
    ``latest_forecasts`` and the interval ``coverage`` per horizon.
    """
    out = Output(spark, output_dir)
    closes = read_closes(spark, input_dir, STUDY_START, by_ticker=True)
    cutoff_params = {
        "initial_days": 0,
        "horizon_days": horizon_days,
        "period_days": horizon_days,
    }
    with_cutoffs = mark_calendar_cutoffs(
        repartition_by_keys(closes, TICKER_KEY), TICKER_KEY, **cutoff_params
    )
    trial = Trial(
        col("is_cutoff"), horizon_days=horizon_days, is_future=col("is_future")
    )
    fitted = backtest(
        add_final_cutoff(with_cutoffs, TICKER_KEY, horizon_days), TICKER_KEY, trial
    )
    key_cols = ["ticker", "cutoff", "ds", "horizon_days"]
    output_cols = [*key_cols, "n_train", "n_errors", "y", *FORECAST_COLUMNS]
    calibrated = calibrate_intervals(
        fitted.drop("y_cutoff"), TICKER_KEY, width, adjacent=True
    )
    with narrow_rows(spark):
        forecasts = out.table("forecasts", calibrated.select(*output_cols, "converged"))
    out.tables(
        backtest_errors=forecasts.select(
            *key_cols, metrics.error().alias("error")
        ).dropna(),
        latest_forecasts=forecasts.filter("y is null").drop("y"),
        coverage=coverage_by_horizon(forecasts),
    )
    return forecasts.select(output_cols)
