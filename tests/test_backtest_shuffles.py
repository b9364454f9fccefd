"""Tests that the long backtests shuffle by ticker only once."""

import re
from unittest.mock import Mock

import pytest

from driftline.operators import quotes
from driftline.plans import backtests
from driftline.plans.inputs import read_closes
from driftline.runtime import narrow_rows
from driftline.sources.output import Output
from tests.support import assert_same_rows

JOBS = [
    backtests.macro_backtest,
    backtests.calibrated_forecast,
    backtests.lagged_sentiment_backtest,
    backtests.vaccination_backtest,
    backtests.headline_weighted_backtest,
]


@pytest.fixture
def ticker_shuffles(capsys):
    def get_shuffle_keys(df) -> list[str]:
        df.explain()
        plan = capsys.readouterr().out
        matches = re.findall(r"Exchange hashpartitioning\((ticker.*?), \d+\)", plan)
        return [re.sub(r"#\w+", "", keys) for keys in reversed(matches)]

    return get_shuffle_keys


@pytest.mark.parametrize("job", JOBS)
def test_single_ticker_shuffle_from_raw_quotes_to_forecasts(
    spark, small_dir, job, ticker_shuffles, monkeypatch
):
    table_spy = Mock(wraps=Output.table)
    monkeypatch.setattr(
        Output, "table", lambda *args, **kwargs: table_spy(*args, **kwargs)
    )
    assert not job(spark, small_dir).isEmpty()
    written = dict(call.args[1:3] for call in table_spy.call_args_list)
    assert ticker_shuffles(written["forecasts"]) == ["ticker"]


def test_quotes_are_preaggregated_when_ticker_exceeds_download_limit(
    awkward, ticker_shuffles, monkeypatch
):
    for limit, expected_shuffles in [
        (10**6, ["ticker"]),
        (100, ["ticker, ds", "ticker"]),
    ]:
        monkeypatch.setattr(quotes, "MAX_UNREDUCED_DOWNLOADS", limit)
        closes_df = read_closes(awkward.spark, awkward.input_dir, by_ticker=True)
        assert ticker_shuffles(closes_df) == expected_shuffles
        assert_same_rows(closes_df, read_closes(awkward.spark, awkward.input_dir))


@pytest.mark.parametrize("chosen", [None, "1m"])
def test_arrow_batch_limit_is_raised_temporarily_unless_configured(spark, chosen):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(key, chosen)
    with narrow_rows(session):
        assert session.conf.get(key) == (chosen or str(2**31 - 1))
    assert session.conf.get(key, None) == chosen


def test_yearly_errors_replicate_series_only_when_series_count_is_low(
    awkward, ticker_shuffles, monkeypatch
):
    monkeypatch.setattr(backtests, "_SERIES_PER_CORE", 10**6)
    replicated_df = backtests.backtest_error_by_year(awkward.spark, awkward.input_dir)
    monkeypatch.setattr(backtests, "_SERIES_PER_CORE", 1)
    unreplicated_df = backtests.backtest_error_by_year(awkward.spark, awkward.input_dir)
    assert "ticker, _batch" in ticker_shuffles(replicated_df)
    assert ticker_shuffles(unreplicated_df) == ["ticker", "ticker, cutoff_year"]
    assert_same_rows(unreplicated_df, replicated_df, rtol=1e-6)
