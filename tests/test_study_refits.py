"""Tests that refits of the study's models take the fast path and match the general solver."""

from unittest.mock import Mock

import numpy as np
import pytest
from numpy.testing import assert_allclose

from driftline.forecast import elimination
from driftline.forecast.additive import fit_folds
from driftline.forecast.design import Observations
from driftline.forecast.spec import ForecastSpec
from driftline.plans import parameters
from tests.support import weekdays

# Model spec and training set sizes for each test case.
REFITS: dict[str, tuple[ForecastSpec, range]] = {
    "five regressors, daily": (parameters.PANEL_SPEC, range(1400, 1500)),
    "fortnightly from early on": (ForecastSpec(), range(100, 1140, 10)),
    "sentiment, daily": (parameters.SENTIMENT_SPEC, range(1040, 1140)),
    "vaccination, daily": (parameters.VACCINATION_SPEC, range(790, 890)),
    "fortnightly for years": (parameters.ROLLING_SPEC, range(800, 3700, 10)),
    "weighted headlines": (
        ForecastSpec(("sentiment",), weight="n_headlines"),
        range(1040, 1140),
    ),
}


@pytest.mark.parametrize("name", REFITS)
def test_refits_skip_eigendecomposition_and_match_its_results(name, monkeypatch):
    (spec, train_sizes), rng = REFITS[name], np.random.default_rng(0)
    days = np.array(weekdays("2010-01-01", train_sizes.stop), "datetime64[D]").astype(
        np.int32
    )
    random_walks = 10 + rng.normal(
        0, 0.05, (len(days), 1 + len(spec.regressors))
    ).cumsum(axis=0)
    obs, stops = Observations(days, random_walks[:, 0], random_walks[:, 1:]), np.array(
        train_sizes
    )
    if spec.weight:
        obs = obs._replace(counts=rng.integers(1, 90, len(days)), variances=obs.x / 20)

    def fit_and_predict() -> np.ndarray:
        fits = fit_folds(obs, np.zeros_like(stops), stops, spec)
        return fits.components(np.arange(len(stops)), obs.take(stops)).sum(axis=0)

    monkeypatch.setattr(np.linalg, "eigh", eigh_spy := Mock(wraps=np.linalg.eigh))
    actual = fit_and_predict()
    assert not eigh_spy.called
    monkeypatch.setattr(elimination, "_MAX_RATIO", -1)
    assert_allclose(actual, fit_and_predict(), rtol=1e-9)
    assert eigh_spy.called
