"""Tests for forecasting jobs: output rows, cross-job consistency and accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from driftline.functions.labels import SENTIMENTS
from driftline.plans import backtests, baselines, forecasts, signals, updates
from driftline.plans.backtests_sql import DAILY_FOLDS
from driftline.plans.inputs_sql import HEADLINES_CTE, PANEL_CTE
from driftline.plans.regressors_sql import VACCINATION_RATES
from tests.support import assert_same_rows

INPUT_CTES = f"""WITH {PANEL_CTE}, {HEADLINES_CTE},
split AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds)
        <= floor(count(*) OVER (PARTITION BY ticker) * 0.7::DOUBLE) AS trains
    FROM study_closes),
with_news AS (FROM split WHERE ds IN (SELECT news_date FROM headlines)),
with_both AS (
    FROM with_news WHERE ds IN (SELECT report_date FROM ({VACCINATION_RATES}) WHERE n_values > 0)),
macro_split AS (
    SELECT *, ds <= '2021-02-04' AS trains FROM panel
    WHERE ds BETWEEN '2020-02-10' AND '2021-05-06'),
dated_cutoffs AS (FROM with_news WHERE ds BETWEEN '2024-01-01' AND '2024-05-20'),
with_old_news AS (FROM split WHERE ds - 14 IN (SELECT news_date FROM headlines)),
lagged_cutoffs AS (FROM with_old_news WHERE ds BETWEEN '2024-01-01' AND '2024-05-20'),
late_cutoffs AS (
    FROM panel QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ds DESC) BETWEEN 15 AND 114)
"""

BACKTESTS = {
    backtests.sentiment_backtest: ("dated_cutoffs", "with_news"),
    backtests.vaccination_backtest: ("dated_cutoffs", "with_both"),
    backtests.lagged_sentiment_backtest: ("lagged_cutoffs", "with_old_news"),
    backtests.macro_backtest: ("late_cutoffs", "panel"),
    backtests.macro_sentiment_backtest: ("late_cutoffs", "panel"),
}


def assert_job_matches_query(runs, job, query: str):
    expected = runs.sql(query)
    assert expected.num_rows
    assert_same_rows(runs.table(job).select(expected.column_names), expected)


def assert_inside_interval(df: pd.DataFrame):
    assert np.isfinite(df[["yhat_lower", "yhat_upper"]]).all(axis=None)
    assert df.yhat.between(df.yhat_lower, df.yhat_upper).all()


def error_metrics(df: pd.DataFrame, by="ticker") -> pd.DataFrame:
    groups = df.assign(e=df.yhat - df.y).groupby(by)
    return groups.agg(
        n_scored=("e", "size"),
        mean_y=("y", "mean"),
        mae=("e", lambda e: e.abs().mean()),
        rmse=("e", lambda e: np.sqrt((e**2).mean())),
        bias=("e", "mean"),
    )


def assert_metrics_close(actual: pd.DataFrame, expected: pd.DataFrame):
    actual = actual.set_index(expected.index.names).sort_index()[expected.columns]
    pd.testing.assert_frame_equal(
        actual, expected, check_index_type=False, rtol=1e-7, atol=1e-9
    )


def test_model_summary(awkward):
    query = f"""{INPUT_CTES}
    SELECT ticker, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds,
        CASE n WHEN 1 THEN 'too_short' ELSE 'ok' END AS status,
        greatest(0, least(25, n * 4 // 5 - 1))::INT AS n_changepoints,
        last_ds - first_ds >= 730 AS has_yearly, last_ds - first_ds >= 14 AS has_weekly
    FROM closes GROUP BY ticker"""
    assert_job_matches_query(awkward, forecasts.forecast_model_fit, query)


def test_components_match_stored_models(awkward):
    components = awkward.frame(forecasts.forecast_components).sort_values(
        ["ticker", "ds"]
    )
    assert_allclose(
        components.trend + components.yearly + components.weekly,
        components.yhat,
        equal_nan=False,
    )
    weekday = pd.to_datetime(components.ds).dt.weekday
    assert (components.groupby(["ticker", weekday]).weekly.nunique() == 1).all()

    models = awkward.frame(forecasts.forecast_model_fit).dropna()
    assert_metrics_close(models, error_metrics(components.dropna())[["rmse"]])
    forecast_df = awkward.frame(forecasts.forecast_next_weekdays)
    assert_metrics_close(
        forecast_df,
        components[components.y.isna()].set_index(["ticker", "ds"])[["yhat"]],
    )


def test_weekday_forecasts_are_consistent_after_refresh(awkward):
    key_cols = ["ticker", "step", "ds"]
    expected = awkward.table(baselines.linear_trend_forecast).select(key_cols)
    assert_same_rows(
        awkward.table(forecasts.forecast_next_weekdays).select(key_cols), expected
    )
    forecast_df = awkward.frame(forecasts.forecast_next_weekdays)
    assert_inside_interval(forecast_df)
    first_step = forecast_df[forecast_df.step == 1].set_index("ticker").sort_index()
    assert_metrics_close(awkward.frame(updates.refresh_forecasts), first_step[["yhat"]])


def test_piecewise_linear_trend_satisfies_optimality_conditions(awkward):
    query = f"{INPUT_CTES} FROM closes QUALIFY count(*) OVER (PARTITION BY ticker) >= 3"
    assert_job_matches_query(awkward, forecasts.trend_with_breaks, query)
    for _, df in (
        awkward.frame(forecasts.trend_with_breaks).sort_values("ds").groupby("ticker")
    ):
        days = np.array(df.ds, "datetime64[D]").astype(float)
        y_scale = df.y.abs().max() or 1
        t = (days - days[0]) / np.ptp(days)
        y = df.y / y_scale
        trend = df.trend / y_scale
        max_index = len(t) * 4 // 5 - 1
        changepoints = t[
            np.arange(1, min(25, max_index) + 1) * max_index // min(25, max_index)
        ]
        design = np.c_[np.ones(len(t)), t, np.maximum(t[:, None] - changepoints, 0)]
        coefficients = np.linalg.lstsq(design, trend)[0]
        assert_allclose(design @ coefficients, trend, atol=1e-10)

        penalty = np.mean((np.polynomial.Polynomial.fit(t, y, 1)(t) - y) ** 2) / 0.05
        neg_grad = (y - trend).to_numpy() @ design
        active = np.abs(coefficients[2:]) > 1e-7
        assert_allclose(neg_grad[:2], 0, atol=1e-8)
        assert_allclose(
            neg_grad[2:][active], penalty * np.sign(coefficients[2:][active]), atol=1e-8
        )
        assert np.abs(neg_grad[2:]).max() <= penalty + 1e-8


def test_regressor_scales(awkward):
    query = f"""{INPUT_CTES}
    SELECT ticker, regressor, count(*) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value
    FROM panel
    UNPIVOT (v FOR regressor IN (consumer_price_index, gdp_us, inflation, covid_us, covid_eu))
    GROUP BY ticker, regressor HAVING n > 1"""
    assert_job_matches_query(awkward, forecasts.regressor_weights, query)
    effects = awkward.frame(forecasts.regressor_weights)
    assert (np.isfinite(effects.weight) == (effects.std_value > 0)).all()


@pytest.mark.parametrize("job", BACKTESTS)
def test_backtest_predicts_direction_at_every_cutoff(awkward, job):
    cutoffs, usable = BACKTESTS[job]
    folds_query = f"""{INPUT_CTES}
    SELECT c.ticker, c.ds AS cutoff, ahead.ds, count(*) AS n_train, c.y AS y_cutoff, ahead.y
    FROM {cutoffs} c
    JOIN {usable} ahead ON ahead.ticker = c.ticker AND ahead.ds - c.ds BETWEEN 1 AND 14
    JOIN {usable} past ON past.ticker = c.ticker AND past.ds <= c.ds
    GROUP BY ALL HAVING n_train >= 2"""
    assert_job_matches_query(
        awkward, job, f"FROM ({folds_query}) WHERE ds = cutoff + 14"
    )
    expected = awkward.sql(folds_query)
    stored = pq.read_table(
        awkward.path(job, "forecasts"), columns=expected.column_names
    )
    assert_same_rows(stored, expected)

    predictions = awkward.frame(job)
    assert np.isfinite(predictions.yhat).all()
    assert (predictions.actual_rise == (predictions.y > predictions.y_cutoff)).all()
    assert (
        predictions.predicted_rise == (predictions.yhat > predictions.y_cutoff)
    ).all()
    correct_by_ticker = (predictions.actual_rise == predictions.predicted_rise).groupby(
        predictions.ticker
    )
    accuracy = correct_by_ticker.agg(n_cutoffs="size", accuracy="mean")
    assert_metrics_close(awkward.stored(job, "accuracy"), accuracy)
    confusion = awkward.stored(job, "confusion").groupby("ticker").n
    assert (confusion.size() == 4).all() and (
        confusion.sum() == correct_by_ticker.size()
    ).all()


def test_rolling_origin_uses_latest_cutoffs(awkward):
    query = f"""{INPUT_CTES},
    folds AS (
        FROM ({DAILY_FOLDS})
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY cutoff DESC) <= 30)
    SELECT ticker, cutoff, ds, n_train, y
    FROM folds JOIN closes USING (ticker) WHERE ds - cutoff BETWEEN 1 AND 5"""
    assert_job_matches_query(awkward, backtests.rolling_origin_backtest, query)
    df = awkward.frame(backtests.rolling_origin_backtest)
    assert_inside_interval(df)
    assert (df.yhat / df.y - 1).abs().median() < 0.05

    df["horizon_days"] = pd.to_timedelta(df.ds - df.cutoff).dt.days
    df["coverage"] = df.y.between(df.yhat_lower, df.yhat_upper)
    group_cols = ["ticker", "horizon_days"]
    expected = error_metrics(df, group_cols).join(
        df.groupby(group_cols).coverage.mean()
    )
    by_horizon = awkward.frame(backtests.backtest_error_by_horizon)
    assert_metrics_close(by_horizon.rename(columns={"n": "n_scored"}), expected)


def test_lagged_sentiment_uses_news_from_cutoff_date(awkward):
    predictions = backtests.sentiment_backtest(
        awkward.spark, awkward.input_dir, lag_days=14
    ).toPandas()
    news_dates = set(awkward.frame(signals.daily_market_sentiment).news_date)
    assert (
        len(predictions)
        and {*predictions.cutoff, *(predictions.cutoff - timedelta(14))} <= news_dates
    )


def test_exported_keyword_sentiment_is_evaluated_on_macro_backtest_folds(awkward):
    job = backtests.keyword_sentiment_efficacy
    baseline = awkward.table(backtests.macro_backtest)
    columns = [
        f"{c}_without" if c in ("yhat", "predicted_rise") else c
        for c in baseline.column_names
    ]
    assert_same_rows(
        awkward.table(job).select(columns).rename_columns(baseline.column_names),
        baseline,
    )

    predictions = awkward.frame(job)
    exported = awkward.frame(signals.relevant_sentiment)
    codes_by_date = exported.sentiment.map(SENTIMENTS.index).groupby(exported.news_date)
    assert list(predictions.n_headlines) == list(
        codes_by_date.size().reindex(predictions.ds, fill_value=0)
    )
    assert_allclose(
        predictions.sentiment,
        codes_by_date.mean().reindex(predictions.ds, fill_value=1),
    )
    assert (
        np.isfinite(predictions.yhat).all()
        and (predictions.yhat != predictions.yhat_without).any()
    )
    is_correct = predictions[["predicted_rise", "predicted_rise_without"]].eq(
        predictions.actual_rise, axis=0
    )
    accuracy = (
        is_correct.set_axis(["accuracy", "accuracy_without"], axis=1)
        .groupby(predictions.ticker)
        .mean()
    )
    assert_metrics_close(awkward.stored(job, "accuracy"), accuracy.round(4))


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_next_weekdays,
        forecasts.forecast_components,
        backtests.macro_sentiment_backtest,
        backtests.keyword_sentiment_efficacy,
        backtests.backtest_error_by_horizon,
    ],
)
def test_empty_quotes_produce_empty_output(empty, job):
    assert empty.table(job).num_rows == 0
