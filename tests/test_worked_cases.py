"""Small test cases with expected values computed by hand or in pandas, independently of any SQL."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from driftline.plans import baselines, profiling, quotes, regressors
from tests.support import (
    make_quote_rows,
    collect_sorted_rows,
    weekdays,
    write_input_tables,
)

MONDAY = "2024-01-01"
TWO_WEEKS_EARLIER = weekdays("2023-12-18", 8)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_input_tables(tmp_path, **tables))


# Ticker A is missing Wednesday, Thursday and the second Tuesday; ticker B has all three.
QUOTES_WITH_GAPS = make_quote_rows(
    "A", MONDAY, [1, 4, None, None, 1, 4]
) + make_quote_rows("B", MONDAY, [2] * 7)


def test_table_profile_uses_stored_schema(spark, tmp_path):
    columns = {"obs_date": ["2024-01-01", ""], "un.rate": [float("nan"), float("inf")]}
    pq.write_table(pa.table(columns), tmp_path / "macro_series.parquet")
    assert collect_sorted_rows(
        profiling.table_profile(spark, str(tmp_path), tables=["macro_series"])
    ) == [
        ("macro_series", "obs_date", "string", 2, 2, 0.0, False),
        ("macro_series", "un.rate", "double", 2, 1, 0.5, True),
    ]


def test_describe_series(run):
    # After interpolation, A is 1, 4, 3, 2, 1, 4.
    assert collect_sorted_rows(
        run(quotes.describe_series, fx_quotes=QUOTES_WITH_GAPS)
    ) == [
        approx(("A", 6, 2.5, 1.9**0.5, 1, 1.25, 2.5, 3.75, 4)),
        ("B", 7, 2, 0, 2, 2, 2, 2, 2),
    ]


def test_gap_imputation(run):
    gaps = [date(2024, 1, day) for day in (3, 4, 9)]
    imputed_df = run(quotes.impute_gaps_by_statistic, fx_quotes=QUOTES_WITH_GAPS)
    assert collect_sorted_rows(imputed_df) == [("A", day, 2.5, 2.5, 1) for day in gaps]
    # A is quoted on the 1st, 2nd, 5th and 8th, so its linear fit is 2.5 on the 4th with slope 6/30.
    assert collect_sorted_rows(
        run(quotes.impute_gaps_along_time, fx_quotes=QUOTES_WITH_GAPS)
    ) == [
        ("A", gaps[0], 1, 4, approx(2.3)),
        ("A", gaps[1], 1, 1, approx(2.5)),
        ("A", gaps[2], None, 4, approx(3.5)),
    ]


def test_linear_regressor_fit(run):
    inflation = [1, 3, 2, np.nan, 5, 4]
    days = [0, 1, 2, 3, 4, 7]
    closes = np.nan_to_num(10 + 0.5 * np.array(days) - 2 * np.array(inflation), nan=99)
    fits_df = run(
        baselines.linear_regressor_fit,
        fx_quotes=make_quote_rows("A", MONDAY, closes)
        + make_quote_rows("B", MONDAY, [1, 2, 4, 8]),
        macro_series=[
            (day, 1, 1, x) for day, x in zip(TWO_WEEKS_EARLIER, inflation, strict=False)
        ],
    )
    assert collect_sorted_rows(fits_df) == [
        approx(("A", 5, 10, 0.5, -2)),
        ("B", 3, None, None, None),
    ]


def test_linear_backtest_direction(run):
    # Only the 2nd, 3rd and 4th are cutoffs. The fitted slope is positive at the first two and
    # negative at the last. Two weeks later the rate is higher, unchanged and lower, respectively.
    closes = [10, 11, 12, 1, *[None] * 6, 5, 12, 12, 0.5]
    confusion_df = run(
        baselines.linear_backtest_direction,
        fx_quotes=make_quote_rows("A", MONDAY, closes),
    )
    expected_cells = [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 1)]
    assert collect_sorted_rows(confusion_df) == [
        approx(("A", *cell, 2 / 3)) for cell in expected_cells
    ]


@pytest.mark.parametrize("shifted", [False, True])
def test_regressor_correlations_match_pandas(run, shifted):
    pdf = pd.DataFrame(
        {
            "y": [1.0, 3, 2, 5, 5, 4, 9, 7],
            "consumer_price_index": [7.0] * 8,
            "gdp_us": [1, 1, 2, 2, 2, 3, None, 4],
            "inflation": [None, 2, 4, 3, 3, 1, 5, 8],
            "covid_us": [2.0, 4, 0, 8, 2, 6, 4, 0],
            "covid_eu": [0.0] * 8,
        },
        TWO_WEEKS_EARLIER,
    )
    half_count_rows = [
        (1, "USA", "North America", day, n / 2) for day, n in pdf.covid_us[:7].items()
    ]
    tables = {
        "fx_quotes": make_quote_rows("A", MONDAY, pdf.y),
        "macro_series": list(pdf.iloc[:, 1:4].itertuples(name=None)),
        "case_counts": half_count_rows * 2
        + [(2, "JPN", "Asia", half_count_rows[-1][3] + timedelta(1), 5.0)],
    }
    job = (
        regressors.shifted_macro_correlations
        if shifted
        else regressors.regressor_correlations
    )
    pdf = pdf.iloc[:7, :4].drop_duplicates() if shifted else pdf
    actual = run(job, **tables).toPandas().set_index(["col_a", "col_b"])
    assert set(actual.index) == set(combinations(pdf, 2))
    assert not shifted or (actual.n_matches == 14).all()
    for (col_a, col_b), row in actual.iterrows():
        assert row.n == len(pdf[[col_a, col_b]].dropna())
        assert row.correlation == approx(pdf.corr()[col_a][col_b], nan_ok=True)
