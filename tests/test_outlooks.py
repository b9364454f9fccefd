"""Tests for forecasts that must derive their own future regressor values."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from driftline.operators.regressors import PANEL_REGRESSORS
from driftline.plans import forecasts, quotes
from driftline.plans.outlooks import long_range_macro_forecast, macro_forecast_two_weeks
from tests.support import (
    assert_same_rows,
    make_quote_rows,
    weekdays,
    write_input_tables,
)

LAG = timedelta(14)
DAYS = weekdays("2020-01-01", 545)


def make_synthetic_tables(
    inflation: np.ndarray, n_closes: int
) -> tuple[dict, pd.DataFrame]:
    """Return input tables and daily ground truth for a synthetic FX rate.

    The rate is exactly a linear trend plus lagged regressors.
    """
    time = np.array([(day - DAYS[0]).days for day in DAYS], float)
    regressors = np.c_[
        250 + time / 100, np.full(len(time), 2e4), inflation, 50 + 2 * time, 0 * time
    ]
    expected = pd.DataFrame(regressors, [day + LAG for day in DAYS], PANEL_REGRESSORS)
    expected["y"] = 1 + time / 1000 + inflation / 10
    tables = {
        "macro_series": [
            (day, *row[:3]) for day, row in zip(DAYS, regressors, strict=True)
        ],
        "case_counts": [
            (1, "USA", "North America", d - LAG, n)
            for d, n in expected.covid_us.items()
        ],
        "fx_quotes": make_quote_rows(
            "EXACT=X", str(expected.index[0]), expected.y[:n_closes]
        ),
    }
    return tables, expected


def test_two_week_forecast_uses_stored_models_and_latest_regressors(spark, tmp_path):
    tables, expected = make_synthetic_tables(
        np.random.default_rng(0).normal(2, 0.3, len(DAYS)), 300
    )
    tables["fx_quotes"] += make_quote_rows("ONE=X", "2020-06-01", [1.0])
    tables["macro_series"][303] = (*tables["macro_series"][303][:3], np.nan)
    expected.iloc[303, 5] += (
        expected.inflation.iloc[302] - expected.inflation.iloc[303]
    ) / 10
    expected.iloc[303, 2] = expected.inflation.iloc[302]
    input_dir = write_input_tables(tmp_path, **tables)
    forecasts.regressor_weights(spark, input_dir, f"{input_dir}/fit")

    actual = macro_forecast_two_weeks(
        spark, input_dir, model_dir=f"{input_dir}/fit/forecast_models"
    )
    actual = actual.toPandas().sort_values("ds")
    assert list(actual.ds) == list(expected.index[300:310])
    assert (actual.origin == expected.index[299]).all() and (
        actual.n_train == 300
    ).all()
    assert_allclose(actual[[*PANEL_REGRESSORS, "yhat"]], expected[300:310], rtol=1e-5)


def test_linear_regressors_are_extrapolated_without_lookahead(spark, tmp_path):
    tables, expected = make_synthetic_tables(np.full(len(DAYS), 2.0), 400)
    forecast = long_range_macro_forecast(
        spark, write_input_tables(tmp_path / "all", **tables)
    )
    actual = forecast.toPandas().sort_values("ds")
    assert list(actual.ds) == list(pd.bdate_range("2021-05-01", "2022-01-31").date)
    assert_allclose(
        actual[[*PANEL_REGRESSORS, "yhat"]], expected.loc[actual.ds], rtol=1e-4
    )
    assert_allclose(actual.y, expected.y[:400].reindex(actual.ds))

    def is_known_at_cutoff(row: tuple) -> bool:
        return next(value for value in row if isinstance(value, date)) <= date(
            2021, 4, 30
        )

    as_of_tables = {
        name: filter(is_known_at_cutoff, table) for name, table in tables.items()
    }
    as_of_forecast = long_range_macro_forecast(
        spark, write_input_tables(tmp_path / "known", **as_of_tables)
    )
    assert_same_rows(as_of_forecast.drop("y"), forecast.drop("y"))


def test_sample_forecasts_are_within_tolerance(sample):
    closes = sample.frame(quotes.load_daily_closes).rename(columns={"ds": "origin"})
    short_range = sample.frame(macro_forecast_two_weeks).merge(closes)
    assert short_range.yhat.between(
        short_range.yhat_lower, short_range.yhat_upper
    ).all()
    assert (short_range.yhat / short_range.y - 1).abs().median() < 0.08
    long_range = sample.frame(long_range_macro_forecast)
    assert (
        np.isfinite(long_range.yhat).all()
        and (long_range.yhat / long_range.y - 1).abs().median() < 0.15
    )
    assert (
        sample.stored(long_range_macro_forecast, "metrics").n_scored.sum()
        == long_range.y.count()
    )


@pytest.mark.parametrize("job", [macro_forecast_two_weeks, long_range_macro_forecast])
def test_empty_quotes_produce_empty_output(empty, job):
    assert empty.table(job).num_rows == 0
