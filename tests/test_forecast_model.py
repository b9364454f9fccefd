"""Tests for the additive model on synthetic series with known ground truth."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from driftline.forecast import solver
from driftline.forecast.additive import fit_folds
from driftline.forecast.backtest import Trial, backtest, run_trials
from driftline.forecast.chunks import iter_series_chunks
from driftline.forecast.cutoffs import mark_calendar_cutoffs
from driftline.forecast.design import Observations
from driftline.forecast.models import decompose, fit_models
from driftline.forecast.predict import (
    forecast_weekdays,
    load_models,
    predict,
    regressor_effects,
)
from driftline.forecast.spec import (
    COMPONENT_COLUMNS,
    DEFAULT_SPEC,
    FORECAST_COLUMNS,
    ForecastSpec,
)
from tests.support import assert_same_rows, collect_sorted_rows, weekdays

KEYS = ["id"]
SPEC_WITH_REGRESSORS = ForecastSpec(regressors=("x", "flat"))


def make_series(
    series_id: str, y, start: str = "2019-01-01", **columns
) -> pd.DataFrame:
    return pd.DataFrame(
        {"id": series_id, "ds": weekdays(start, len(y)), "y": y, **columns}
    )


def epoch_days(count: int, start: str = "2019-01-01") -> np.ndarray:
    return np.array(weekdays(start, count), "datetime64[D]").astype(np.int32)


def random_walk(count: int, seed: int) -> np.ndarray:
    return 10 + np.random.default_rng(seed).normal(0, 0.05, count).cumsum()


def fit_single_series(obs: Observations, spec: ForecastSpec = DEFAULT_SPEC):
    fits = fit_folds(obs, np.array([0]), np.array([len(obs.y)]), spec)
    return fits, fits.components(np.zeros(len(obs.y), int), obs)


@pytest.fixture(scope="module")
def walks(spark):
    """Random walks of several lengths, with a varying and a constant regressor."""
    frames = [
        make_series(f"walk{n}", random_walk(n, n), x=random_walk(n, n + 1), flat=3.0)
        for n in (1, 2, 9, 60, 700)
    ]
    return spark.createDataFrame(pd.concat(frames))


@pytest.mark.parametrize("count", [40, 300, 1200])
def test_fit_satisfies_map_optimality_conditions(count):
    days = epoch_days(count)
    y = random_walk(count, 1)
    x = random_walk(count, 2)
    fits, components = fit_single_series(
        Observations(days, y, x[:, None]), ForecastSpec(regressors=("x",))
    )
    y_scale = np.abs(y).max()
    span = days[-1] - days[0]
    residuals = y - components.sum(axis=0)
    scaled_residuals = residuals * y_scale / fits.sigma[0] ** 2
    assert fits.sigma[0] == pytest.approx(np.sqrt(np.mean(residuals**2)))

    deltas = fits.slope_changes[0]
    delta_gradient = (
        scaled_residuals
        @ np.maximum(days[:, None] - fits.changepoints[0], 0)
        / span
        * 0.05
    )
    assert_allclose(
        delta_gradient[deltas != 0], np.sign(deltas[deltas != 0]), atol=1e-3
    )
    assert np.abs(delta_gradient).max() < 1.001

    initial_slope = (fits.slope[0] - deltas.sum()) * span / y_scale
    assert scaled_residuals @ (days - days[0]) / span == pytest.approx(
        initial_slope / 5**2, rel=0.01
    )
    weight = fits.weights[0, 0] * x.std(ddof=1) / y_scale
    assert scaled_residuals @ (x - x.mean()) / x.std(ddof=1) == pytest.approx(
        weight / 10**2, rel=0.01
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 400), st.integers(-1000, 1000)),
        min_size=2,
        max_size=40,
    ),
    st.sampled_from([1e-200, 1e-3, 1.0, 1e200]),
)
def test_short_series_fit_is_finite_and_no_worse_than_linear_fit(steps, scale):
    gaps, y = np.array(steps).T
    days = (15_000 + gaps.cumsum()).astype(np.int32)
    fits, components = fit_single_series(
        Observations(days, y * scale, np.zeros((len(y), 0)))
    )
    linear_fit = np.polynomial.Polynomial.fit(days, y, 1)(days)
    rmse, linear_rmse = (
        np.sqrt(np.mean((yhat - y) ** 2))
        for yhat in (components.sum(axis=0) / scale, linear_fit)
    )
    assert np.isfinite([fits.sigma, fits.drift]).all()
    assert rmse <= linear_rmse + 1e-3 * np.abs(y).max()


def test_fit_recovers_known_components():
    days = epoch_days(1500)
    x = np.random.default_rng(0).normal(size=len(days))
    trend = 10 + 0.002 * (days - days[0]) - 0.003 * np.maximum(days - days[575], 0)
    yearly = 0.3 * np.sin(2 * np.pi * days / 365.25)
    weekly = 0.1 * ((days % 7 == 0) - 0.2)
    noise = np.random.default_rng(1).normal(0, 0.01, len(days))
    fits, components = fit_single_series(
        Observations(days, trend + yearly + weekly + 0.5 * x + noise, x[:, None]),
        ForecastSpec(regressors=("x",)),
    )
    assert_allclose(components[:3], [trend + 0.5 * x.mean(), yearly, weekly], atol=0.02)
    assert fits.weights[0, 0] == pytest.approx(0.5, rel=0.01)
    assert fits.sigma[0] == pytest.approx(0.01, rel=0.1)


def test_constant_regressor_with_rounding_error_has_zero_weight():
    x = np.where(np.arange(100) % 3, 0.3, 0.1 + 0.2)
    obs = Observations(epoch_days(100), random_walk(100, 0), x[:, None])
    fits, _ = fit_single_series(obs, ForecastSpec(regressors=("x",)))
    assert fits.stds[0, 0] > 0 and fits.weights[0, 0] == 0


def test_noise_updates_run_until_convergence(monkeypatch):
    monkeypatch.setattr(solver, "_NOISE_TOLERANCE", 0)
    monkeypatch.setattr(solver, "_lasso", lasso_spy := Mock(wraps=solver._lasso))
    # Series with barely more rows than coefficients converge slowly.
    y = np.concatenate([random_walk(36, seed) for seed in range(200)])
    obs = Observations(np.tile(epoch_days(36), 200), y, np.zeros((len(y), 0)))
    starts = np.arange(0, len(y), 36)
    assert fit_folds(obs, starts, starts + 36, DEFAULT_SPEC).converged.all()
    assert lasso_spy.call_count > 100


def test_changepoint_non_convergence_is_flagged(walks, monkeypatch):
    def get_converged_flags() -> list[bool]:
        series = walks.where("id = 'walk700'")
        folds = backtest(
            series, KEYS, Trial(col("ds") == date(2021, 6, 1), horizon_days=1)
        )
        return [df.first().converged for df in (fit_models(series, KEYS), folds)]

    assert get_converged_flags() == [True, True]
    monkeypatch.setattr(solver, "_MAX_STEPS_PER_COLUMN", 0)
    assert get_converged_flags() == [False, False]


def test_chunking_keeps_series_intact_and_preserves_rows():
    table = pa.table(
        {"a": [None] * 3 + ["x"] * 11 + ["y"] * 2, "b": [1] * 5 + [2] * 11}
    )
    chunks = list(iter_series_chunks(table.to_batches(2), ["a", "b"], chunk_rows=4))
    assert pa.concat_tables(chunk for chunk, _ in chunks) == table
    assert [size for _, series_ids in chunks for size in np.bincount(series_ids)] == [
        3,
        2,
        9,
        2,
    ]


def test_degenerate_series_are_extrapolated(spark):
    cases = {"flat": [0.1] * 30, "zero": [0.0] * 30, "pair": [1.0, 2.0], "one": [5.0]}
    cases["unusable"] = [np.nan, np.inf]
    series = spark.createDataFrame(
        pd.concat(make_series(*case) for case in cases.items())
    )
    models = fit_models(series, KEYS)
    assert collect_sorted_rows(
        models.where("status != 'ok'").select("id", "status", "rmse")
    ) == [("one", "too_short", None)]
    forecasts = dict(
        collect_sorted_rows(forecast_weekdays(models, KEYS, 1).select("id", "yhat"))
    )
    assert forecasts == {"flat": 0.1, "zero": 0.0, "pair": pytest.approx(3.0)}


def test_stored_models_reproduce_original_predictions(spark, walks, tmp_path):
    is_cutoff = col("ds") == date(2021, 6, 1)
    history = walks.where("id = 'walk700' and ds <= '2021-06-01'")
    fit_models(history, KEYS, SPEC_WITH_REGRESSORS).write.parquet(
        str(tmp_path / "models")
    )
    models = load_models(spark, str(tmp_path / "models"), "id string")
    predictions = predict(models, walks, KEYS, SPEC_WITH_REGRESSORS.regressors)

    component_cols = ["ds", *COMPONENT_COLUMNS, "yhat"]
    forecast_cols = ["ds", *FORECAST_COLUMNS]
    in_sample = decompose(history, KEYS, SPEC_WITH_REGRESSORS)
    assert_same_rows(
        predictions.where("ds <= '2021-06-01'").select(component_cols),
        in_sample.select(component_cols),
    )
    holdout = backtest(walks, KEYS, Trial.holdout(is_cutoff, SPEC_WITH_REGRESSORS))
    assert_same_rows(
        predictions.where("ds > '2021-06-01'").select(forecast_cols),
        holdout.select(forecast_cols),
    )
    with pytest.raises(Exception, match="needs the regressor x"):
        predict(models, walks, KEYS).collect()


def test_prediction_interval_coverage_is_about_80_percent(spark):
    days = epoch_days(420)
    noise = np.random.default_rng(5).normal(0, 0.05, (60, 420))
    values = 5 + 0.001 * (days - days[0]) + noise
    series = pd.concat(make_series(str(i), y) for i, y in enumerate(values))
    trial = Trial.holdout(col("ds") == series.ds.iloc[399])
    forecasts = backtest(spark.createDataFrame(series), KEYS, trial).toPandas()
    assert len(forecasts) == 60 * 20
    assert (
        0.75
        < forecasts.y.between(forecasts.yhat_lower, forecasts.yhat_upper).mean()
        < 0.85
    )


def test_linear_trend_with_regressors_is_forecast_exactly(spark):
    days, x = epoch_days(260), random_walk(260, 3)
    series = make_series("exact", 2 + 0.01 * (days - days[0]) - 0.7 * x, x=x, flat=1.0)
    trial = Trial.holdout(col("ds") == series.ds[199], SPEC_WITH_REGRESSORS)
    forecasts = backtest(spark.createDataFrame(series), KEYS, trial).toPandas()
    assert len(forecasts) == 60
    assert_allclose(forecasts.yhat, forecasts.y, atol=1e-6)


def test_scaling_regressor_inversely_scales_its_weight(walks):
    def fit_weights(series):
        effects = regressor_effects(
            fit_models(series, KEYS, SPEC_WITH_REGRESSORS), KEYS
        )
        return dict(
            collect_sorted_rows(
                effects.where("id = 'walk700'").select("regressor", "weight")
            )
        )

    baseline = fit_weights(walks)
    scaled = fit_weights(walks.withColumn("x", col("x") * 10))
    assert scaled == {"flat": None, "x": pytest.approx(baseline["x"] / 10)}


def test_fold_depends_only_on_its_training_data(walks):
    cutoff = date(2021, 3, 1)
    daily_trial = Trial(lit(True), SPEC_WITH_REGRESSORS)
    batched_df = backtest(walks.orderBy(rand(1)), KEYS, daily_trial).where(
        col("cutoff") == cutoff
    )
    perturbed_y = when(col("ds") > cutoff, col("y") * 1000).otherwise(col("y"))
    perturbed_df = walks.where("id = 'walk700'").withColumn("y", perturbed_y)
    single_fold_df = backtest(
        perturbed_df, KEYS, replace(daily_trial, is_cutoff=col("ds") == cutoff)
    )
    assert single_fold_df.count() == 10
    assert_same_rows(single_fold_df.drop("y"), batched_df.drop("y"), rtol=1e-7)


def test_incomplete_rows_can_be_cutoffs_but_are_neither_fitted_nor_forecast(spark):
    x = [1.0, 4.0, None, 2.0, None, 3.0]
    series = spark.createDataFrame(
        make_series("gappy", [1.0, 2, 3, 4, 5, 6], "2024-01-01", x=x)
    )
    trials = {
        "with": Trial(lit(True), ForecastSpec(regressors=("x",)), horizon_days=1),
        "without": Trial(col("y") == 3, horizon_days=2),
    }
    forecasts = run_trials(series, KEYS, trials)
    assert collect_sorted_rows(
        forecasts.select("trial", "y_cutoff", "n_train", "y")
    ) == [
        ("with", 3.0, 2, 4.0),
        ("without", 3.0, 3, 4.0),
        ("without", 3.0, 3, 5.0),
    ]


def test_calendar_cutoffs_step_back_from_series_end(spark):
    series = spark.createDataFrame(
        make_series("january", random_walk(23, 0), "2024-01-01")
    )
    schedule = {"initial_days": 10, "horizon_days": 1, "period_days": 3}

    def get_cutoff_days(**options):
        cutoffs_df = mark_calendar_cutoffs(series, KEYS, **schedule, **options).where(
            "is_cutoff"
        )
        return [
            day
            for (day,) in collect_sorted_rows(
                cutoffs_df.select(F.day("ds").alias("day"))
            )
        ]

    # The 12th is a Friday and the 27th a Saturday, so neither has a row on the day after.
    assert get_cutoff_days() == [15, 18, 21, 24, 30]
    assert get_cutoff_days(latest=2) == [24, 30]


@pytest.mark.parametrize(
    "wrong",
    [{"changepoint_scale": 0}, {"max_changepoints": -1}, {"changepoint_range": 1.5}],
)
def test_spec_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForecastSpec(**wrong)
