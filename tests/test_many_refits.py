"""Tests that batched fold fitting gives the same results as fitting each fold separately."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import dayofmonth

from driftline.forecast import cholesky, elimination
from driftline.forecast.additive import fit_folds
from driftline.forecast.backtest import Trial, backtest
from driftline.forecast.design import Observations
from driftline.forecast.spec import ForecastSpec
from tests.support import assert_same_rows, weekdays

SPEC = ForecastSpec(regressors=("x", "z"))
DATES = weekdays("2020-01-01", 800)
EPOCH_DAYS = np.array(DATES, "datetime64[D]").astype(np.int32)
Y, X, Z = 10 + np.random.default_rng(0).normal(0, 0.05, (3, len(EPOCH_DAYS))).cumsum(
    axis=1
)


def next_day_forecasts(y, x, z, stops: np.ndarray) -> np.ndarray:
    obs = Observations(EPOCH_DAYS, y, np.c_[x, z])
    fits = fit_folds(obs, np.zeros_like(stops), stops, SPEC)
    assert fits.converged.all()
    return fits.components(np.arange(len(stops)), obs.take(stops)).sum(axis=0)


def test_long_histories_need_no_eigendecomposition_and_few_separate_solves(monkeypatch):
    monkeypatch.setattr(np.linalg, "eigh", eigh_spy := Mock(wraps=np.linalg.eigh))
    monkeypatch.setattr(np.linalg, "solve", solve_spy := Mock(wraps=np.linalg.solve))
    next_day_forecasts(Y, X, Z, stops := np.arange(200, 800))
    assert not eigh_spy.called
    assert sum(len(call.args[0]) for call in solve_spy.call_args_list) < 3 * len(stops)


@pytest.mark.parametrize(
    "columns",
    [
        pytest.param((Y, X, Z), id="walks"),
        pytest.param((Y, X, X), id="equal regressors"),
        pytest.param((Y, X, X + 1e-4 * Z), id="nearly equal regressors"),
        pytest.param((Y, EPOCH_DAYS * 1.0, X * 0), id="time and a constant"),
        pytest.param((1 + 1e-5 * Y, X, Z), id="pegged"),
        pytest.param((0.001 * EPOCH_DAYS - X, X, Z), id="no noise"),
    ],
)
def test_power_series_forecasts_match_eigendecomposition(columns, monkeypatch):
    actual = next_day_forecasts(*columns, stops := np.arange(2, 800, 3))
    monkeypatch.setattr(elimination, "_MAX_RATIO", -1)
    assert_allclose(actual, next_day_forecasts(*columns, stops), rtol=1e-8)


def test_batched_solve_keeps_inactive_variables_at_zero():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(50, 9, 20))
    rhs = rng.normal(size=(50, 9))
    matrices = factors @ factors.mT
    active = rng.random((50, 9)) < np.linspace(0, 1, 50)[:, None]
    solutions = cholesky.solve_active_set(
        matrices, rhs, active, floor := np.full(50, 1e-12)
    )
    assert not solutions[~active].any()
    assert_allclose(np.matvec(matrices, solutions)[active], rhs[active])
    assert not cholesky.solve_active_set(matrices, rhs, active & False, floor).any()


def test_regressor_ablation_returns_both_forecasts_per_row_with_one_shuffle(
    spark, capsys
):
    series = spark.createDataFrame(
        pd.DataFrame({"id": "a", "ds": DATES, "y": Y, "x": X, "z": Z})
    )

    def run_backtest(spec: ForecastSpec, **options):
        return backtest(series, ["id"], Trial(dayofmonth("ds") < 4, spec), **options)

    combined_df = run_backtest(SPEC, also_without="x")
    fold_cols = ["cutoff", "ds", "n_train"]
    combined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(combined_df.drop("yhat_without"), run_backtest(SPEC))
    ablated_df = run_backtest(ForecastSpec(regressors=("z",))).withColumnRenamed(
        "yhat", "yhat_without"
    )
    assert_same_rows(
        combined_df.select(*fold_cols, "yhat_without"),
        ablated_df.select(*fold_cols, "yhat_without"),
    )
