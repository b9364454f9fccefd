"""Tests that later noise updates follow the solution path without re-solving the lasso."""

from unittest.mock import Mock

import numpy as np
from numpy.testing import assert_allclose

from driftline.forecast import cholesky, elimination
from driftline.forecast.additive import fit_folds
from driftline.forecast.design import Observations
from driftline.plans.parameters import PANEL_SPEC
from tests.support import weekdays


def test_power_series_gives_same_noise_and_forecasts_with_fewer_lasso_solves(
    monkeypatch,
):
    days = np.array(weekdays("2018-01-01", 1501), "datetime64[D]").astype(np.int32)
    walks = 10 + np.random.default_rng(0).normal(0, 0.05, (len(days), 6)).cumsum(axis=0)
    obs = Observations(days, walks[:, 0], walks[:, 1:])
    stops = np.arange(1000, 1500)

    def fit(solver_cls: type, expand: bool):
        lasso_spy = Mock(wraps=solver_cls.lasso)
        monkeypatch.setattr(solver_cls, "lasso", lambda *args: lasso_spy(*args))
        fits = fit_folds(obs, np.zeros_like(stops), stops, PANEL_SPEC, expand=expand)
        return fits, sum(len(call.args[1]) for call in lasso_spy.call_args_list)

    optimized, n_solves = fit(elimination.PowerSeriesExpansion, True)
    baseline, n_baseline_solves = fit(elimination.EigenDecomposition, False)
    assert n_solves < 0.8 * n_baseline_solves
    assert_allclose(optimized.sigma, baseline.sigma, rtol=1e-8)
    forecast_args = np.arange(len(stops)), obs.take(stops)
    assert_allclose(
        *[
            fits.components(*forecast_args).sum(axis=0)
            for fits in (optimized, baseline)
        ],
        rtol=1e-9
    )


def test_inverse_cholesky_isolates_indefinite_matrix_in_batch():
    matrices = np.array([[[4.0, 1], [1, 3]], [[1, 1], [1, 1 - 1e-9]]])
    inverse_factors = cholesky.inverse_cholesky(matrices, np.full((2, 2), 1e-12))
    assert np.isfinite(inverse_factors).all()
    assert_allclose(
        inverse_factors[0].T @ inverse_factors[0], np.linalg.inv(matrices[0])
    )
