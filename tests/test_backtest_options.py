"""Tests for weighted observations, cutoff batching and conformal prediction intervals."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    dayofmonth,
    spark_partition_id,
    var_pop,
)

from driftline.forecast.backtest import Trial, backtest, run_trials
from driftline.forecast.conformal import calibrate_intervals
from driftline.forecast.models import fit_models
from driftline.forecast.spec import ForecastSpec
from driftline.functions.labels import SENTIMENTS
from driftline.plans import backtests, signals
from driftline.plans.inputs import read_closes
from driftline.plans.parameters import SENTIMENT_SPEC, STUDY_CUTOFFS
from tests.support import (
    assert_same_rows,
    make_quote_rows,
    weekdays,
    write_input_tables,
)

KEYS = ["id"]


def random_walk(count: int, seed: int) -> np.ndarray:
    return 10 + np.random.default_rng(seed).normal(0, 0.05, count).cumsum()


def reference_error_bounds(
    forecasts: pd.DataFrame, keys: list[str]
) -> tuple[list, list]:
    """Return the number of errors known at each row's cutoff and their 80% conformal bound."""
    forecasts = forecasts.assign(error=(forecasts.yhat - forecasts.y).abs())
    groups = {
        key: list(zip(group.ds, group.error, strict=True))
        for key, group in forecasts.groupby(keys)
    }
    counts, bounds = [], []
    for *key, cutoff in forecasts[[*keys, "cutoff"]].itertuples(index=False):
        errors = sorted(
            e for day, e in groups[*key] if day <= cutoff and not math.isnan(e)
        )
        counts.append(len(errors))
        bounds.append(
            errors[math.ceil(4 * (len(errors) + 1) / 5) - 1] if errors[3:] else np.nan
        )
    return counts, bounds


def test_weighted_fit_matches_fit_on_repeated_rows(spark):
    rng, frames = np.random.default_rng(0), []
    for name, n_days in [("short", 12), ("long", 600), ("flooded", 150)]:
        counts = rng.integers(1, 6, n_days)
        # Skew the observations towards one day so that most changepoints fall on it.
        counts[n_days // 3] += 3000 * (name == "flooded")
        columns = {
            "ds": weekdays("2020-01-01", n_days),
            "y": random_walk(n_days, 1),
            "z": random_walk(n_days, 2),
        }
        repeated = pd.DataFrame({"id": name, **columns}).iloc[
            np.repeat(np.arange(n_days), counts)
        ]
        frames.append(
            repeated.assign(x=rng.integers(0, 3, len(repeated)) + (repeated.y > 10))
        )
    observations_df = spark.createDataFrame(pd.concat(frames))
    aggregated_df = observations_df.groupBy("id", "ds", "y", "z").agg(
        F.count("*").alias("n"), avg("x").alias("x"), var_pop("x").alias("spread")
    )
    base_spec = ForecastSpec(regressors=("x", "z"))
    weighted_spec = replace(base_spec, weight="n", varying=("x", "spread"))

    compared_cols = [
        "id",
        "n",
        "rmse",
        "level",
        "sigma",
        "regressors[0].weight",
        "regressors[0].std",
    ]
    models = fit_models(aggregated_df, KEYS, weighted_spec), fit_models(
        observations_df, KEYS, base_spec
    )
    assert_same_rows(*[df.selectExpr(compared_cols) for df in models], rtol=1e-4)

    def run_backtest(df, spec):
        folds = backtest(df, KEYS, Trial(dayofmonth("ds") == 15, spec))
        return folds.groupBy("id", "cutoff", "ds", "n_train").agg(avg("yhat"))

    assert_same_rows(
        run_backtest(aggregated_df, weighted_spec),
        run_backtest(observations_df, base_spec),
        rtol=1e-5,
    )


def test_weighted_backtest_treats_each_headline_as_one_observation(awkward):
    job = backtests.headline_weighted_backtest
    spark = awkward.spark
    fold_cols = ["ticker", "cutoff", "ds", "y_cutoff", "y", "actual_rise"]
    daily = awkward.table(backtests.sentiment_backtest)
    assert_same_rows(awkward.table(job).select(fold_cols), daily.select(fold_cols))

    scored = awkward.frame(signals.score_news_sentiment)[["news_date", "sentiment_id"]]
    closes = read_closes(
        spark, awkward.input_dir, "2020-01-01", tickers=["EURUSD=X"]
    ).toPandas()
    observations = closes.merge(scored.set_axis(["ds", "sentiment"], axis=1))
    observations = spark.createDataFrame(
        observations.assign(is_first=~observations.ds.duplicated())
    )
    trial = Trial(col("is_first") & col("ds").between(*STUDY_CUTOFFS), SENTIMENT_SPEC)
    headline_forecasts = backtest(
        observations, ["ticker"], trial, ["sentiment"]
    ).toPandas()
    predictions = awkward.frame(job)
    joined = predictions.merge(headline_forecasts)
    assert (
        len(joined)
        == predictions.n_headlines[predictions.ticker == "EURUSD=X"].sum()
        > 0
    )
    by_sentiment = joined[[f"yhat_{name}" for name in SENTIMENTS]].to_numpy()
    assert_allclose(
        by_sentiment[joined.index, joined.sentiment], joined.yhat, rtol=1e-5
    )
    n_rises = (joined.yhat > joined.y_cutoff).groupby(joined.cutoff).transform("sum")
    assert list(n_rises) == list(joined.n_predicted_rise)

    n_falls = predictions.n_headlines - predictions.n_predicted_rise
    n_correct = predictions.n_predicted_rise.where(
        predictions.actual_rise == 1, n_falls
    ).groupby(predictions.ticker)
    accuracy = awkward.stored(job, "accuracy").set_index("ticker").sort_index()
    assert list(accuracy.n_headlines) == list(
        predictions.groupby("ticker").n_headlines.sum()
    )
    assert_allclose(accuracy.accuracy, n_correct.sum() / accuracy.n_headlines)
    assert len(awkward.stored(job, "confusion")) == 4 * len(accuracy)
    assert awkward.stored(job, "forecasts").converged.all()

    vaccination_df = job(spark, awkward.input_dir, with_vaccination=True).select(
        fold_cols
    )
    assert_same_rows(
        vaccination_df, awkward.table(backtests.vaccination_backtest).select(fold_cols)
    )


def test_cutoff_batching_parallelises_one_series_without_changing_forecasts(spark):
    columns = {"ds": weekdays("2020-01-01", 400), "y": random_walk(400, 3)}
    series_df = spark.createDataFrame(pd.DataFrame({"id": "alone", **columns}))
    daily = {"daily": Trial(col("ds") > date(2020, 4, 1), horizon_days=5)}
    for trials in (
        daily,
        daily | {"holdout": Trial.holdout(col("ds") == date(2020, 6, 1))},
    ):
        batched_df = run_trials(series_df, KEYS, trials, cutoffs_per_task=16)
        assert_same_rows(batched_df, run_trials(series_df, KEYS, trials), rtol=1e-7)
    partitions = (
        batched_df.groupBy(spark_partition_id()).agg(bool_and("converged")).collect()
    )
    assert [converged for _, converged in partitions] == [
        True
    ] * spark.sparkContext.defaultParallelism


def test_yearly_errors_include_all_cutoffs(awkward):
    job_args = (awkward.spark, awkward.input_dir)
    ticker = "EURUSD=X"
    folds = awkward.frame(backtests.backtest_folds).query("ticker == @ticker")
    expected = folds.groupby([day.year for day in folds.cutoff]).n_test.agg(
        ["size", "sum"]
    )
    yearly = backtests.backtest_error_by_year(
        *job_args, tickers=[ticker], period_days=1
    ).toPandas()
    yearly = yearly.set_index("cutoff_year").sort_index()
    assert (
        yearly[["n_cutoffs", "n_scored"]].to_numpy().tolist()
        == expected.to_numpy().tolist()
    )
    assert len(folds) > 128 and yearly.converged.all() and (yearly.pct_mae < 5).all()


def test_intervals_use_only_errors_known_at_cutoff(spark):
    rng = np.random.default_rng(0)
    start = date(2024, 1, 1)
    rows = [
        (name, start + timedelta(cutoff), start + timedelta(cutoff + horizon), y, 1.0)
        for name in ("a", None)
        for cutoff in range(30)
        for horizon in (1, 9)
        for y in [None if cutoff % 11 == 10 else float(rng.integers(0, 6))]
    ]
    schema = "id string, cutoff date, ds date, y double, yhat double"
    actual = (
        calibrate_intervals(spark.createDataFrame(rows, schema), KEYS)
        .toPandas()
        .fillna({"id": ""})
    )
    counts, bounds = reference_error_bounds(actual, ["id", "horizon_days"])
    assert len(actual) == len(rows) and list(actual.n_errors) == counts
    assert_allclose([actual.yhat_upper - 1, 1 - actual.yhat_lower], [bounds, bounds])


def test_calibrated_forecast_has_one_row_per_fortnightly_cutoff_and_day(awkward):
    job = backtests.calibrated_forecast
    closes = read_closes(awkward.spark, awkward.input_dir, "2020-01-01").toPandas()
    expected = set()
    for ticker, group in closes.groupby("ticker"):
        observed_days, last_day = set(group.ds), group.ds.max()
        for days_back in range(0, (last_day - group.ds.min()).days + 1, 14):
            cutoff = last_day - timedelta(days_back)
            horizon = [cutoff + timedelta(n) for n in range(1, 15)]
            target_days = [
                day
                for day in horizon
                if (day in observed_days if days_back else day.weekday() < 5)
            ]
            if target_days and (n_train := (group.ds <= cutoff).sum()) >= 2:
                expected |= {(ticker, cutoff, day, n_train) for day in target_days}
    forecasts = awkward.frame(job)
    assert sorted(
        forecasts[["ticker", "cutoff", "ds", "n_train"]].itertuples(False)
    ) == sorted(expected)
    counts, bounds = reference_error_bounds(forecasts, ["ticker", "horizon_days"])
    assert list(forecasts.n_errors) == counts and np.isfinite(forecasts.yhat).all()
    assert_allclose(forecasts.yhat_upper, forecasts.yhat + bounds)
    assert ((forecasts.yhat - forecasts.y) / forecasts.y).abs().median() < 0.05
    assert len(awkward.stored(job, "latest_forecasts")) == forecasts.y.isna().sum()
    assert len(awkward.stored(job, "backtest_errors")) == forecasts.y.count()
    assert awkward.stored(job, "coverage").n_intervals.sum() == len(forecasts.dropna())


def test_interval_coverage_is_near_80_percent_on_random_walks_and_noisy_trends(
    spark, tmp_path
):
    trends = (
        5
        + 0.001 * np.arange(1044)
        + np.random.default_rng(0).normal(0, 0.05, (12, 1044))
    )
    series = {f"walk{i}": random_walk(1044, i) for i in range(24)}
    series |= {f"line{i}": trend for i, trend in enumerate(trends)}
    quotes = [
        row
        for name, y in series.items()
        for row in make_quote_rows(name, "2020-01-01", y)
    ]
    forecasts = backtests.calibrated_forecast(
        spark, write_input_tables(tmp_path, fx_quotes=quotes)
    )
    forecasts = forecasts.toPandas().dropna()
    coverage = (
        forecasts.y.between(forecasts.yhat_lower, forecasts.yhat_upper)
        .groupby(forecasts.ticker.str[:4])
        .mean()
    )
    assert coverage.between(0.75, 0.85).to_dict() == {"line": True, "walk": True}


@pytest.mark.parametrize(
    "job",
    [
        backtests.calibrated_forecast,
        backtests.headline_weighted_backtest,
        backtests.backtest_error_by_year,
    ],
)
def test_empty_input_returns_no_rows(empty, job):
    assert empty.table(job).num_rows == 0
