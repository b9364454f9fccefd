"""Tests for fold designs: in-place Gram matrix construction and Fourier features."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose

from driftline.forecast.design import Observations, build_fold_design, fourier_features
from driftline.forecast.spec import WEEKLY, YEARLY, ForecastSpec


def test_fold_design_peak_memory_is_close_to_gram_size():
    values = np.random.default_rng(0).normal(size=(300, 3))
    stops = np.arange(200, 300)
    days = np.arange(18_000, 18_300, dtype=np.int32)
    obs = Observations(days, values[:, 0], values[:, 1:]).take(np.arange(3000) % 300)
    starts = np.arange(0, 3000, 300).repeat(100)
    tracemalloc.start()
    design = build_fold_design(
        obs, starts, starts + np.tile(stops, 10), ForecastSpec(("x", "z"))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * design.gram.nbytes


@pytest.mark.parametrize("season", [YEARLY, WEEKLY])
def test_fourier_features_are_accurate_over_wide_date_range(season):
    days = np.array([-700_000, -1, 0, 1460, 1461, 19_000, 2_900_000], np.int32)
    angles = 2 * np.pi * np.outer(days / season.period, np.arange(season.harmonics) + 1)
    assert_allclose(
        fourier_features(days, season), np.c_[np.sin(angles), np.cos(angles)], atol=1e-8
    )
