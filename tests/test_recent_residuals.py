"""Tests that a fold's model is applied to many rows without being copied per row."""

import numpy as np
from numpy.testing import assert_allclose

from driftline.forecast.additive import fit_folds
from driftline.forecast.design import Observations
from driftline.forecast.spec import ForecastSpec


def test_components_broadcasts_fold_indices_over_row_matrix():
    y, x = np.random.default_rng(0).normal(size=(2, 900)).cumsum(axis=1)
    obs = Observations(np.arange(900), y, x[:, None])
    stops = np.array([40, 400, 900])
    fits = fit_folds(obs, np.zeros_like(stops), stops, ForecastSpec(regressors=("x",)))
    folds = np.arange(3)
    row_idx = stops[:, None] - np.arange(1, 31)
    expected = fits.components(folds.repeat(30), obs.take(row_idx.ravel()))
    assert_allclose(
        fits.components(folds[:, None], obs.take(row_idx)), expected.reshape(4, 3, 30)
    )
