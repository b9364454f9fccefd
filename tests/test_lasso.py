"""Tests for the lasso solver that estimates trend slope changes."""

from unittest.mock import Mock

import numpy as np
from numpy.testing import assert_allclose

from driftline.forecast import solver


def test_accelerated_steps_reach_same_optimum_with_fewer_solves(monkeypatch):
    time = np.linspace(0, 1, 400)
    hinges = np.maximum(time[:, None] - np.linspace(0.03, 0.8, 25), 0)
    linear_basis, _ = np.linalg.qr(np.vander(time, 2))
    hinges -= linear_basis @ (linear_basis.T @ hinges)
    xty = np.random.default_rng(0).normal(size=(60, 400)).cumsum(axis=1) @ hinges
    gram = hinges.T @ hinges
    penalty = np.full((60, 1), 0.01)
    monkeypatch.setattr(np.linalg, "solve", solve_spy := Mock(wraps=np.linalg.solve))

    def fit() -> tuple[np.ndarray, int]:
        solve_spy.reset_mock()
        problems = np.tile(gram, (60, 1, 1)), xty, penalty
        coefs, converged = solver._lasso(*problems, np.zeros_like(xty), penalty * 1e-9)
        assert converged.all()
        return coefs, sum(len(call.args[0]) for call in solve_spy.call_args_list)

    coefs, n_solves = fit()
    gradient = xty - coefs @ gram
    assert np.abs(gradient).max() < 0.01 + 1e-9
    assert_allclose(gradient[coefs != 0], 0.01 * np.sign(coefs[coefs != 0]), atol=1e-9)
    monkeypatch.setattr(solver, "_LEAPS", 0)
    baseline_coefs, n_baseline_solves = fit()
    assert_allclose(coefs, baseline_coefs, atol=1e-7)
    assert n_solves < 0.8 * n_baseline_solves
