"""Tests that closes bucketed by ticker give the same results as raw quotes, without shuffles."""

import pytest
from numpy.testing import assert_allclose

from driftline.forecast.models import fit_models
from driftline.plans import backtests, baselines, forecasts, stored
from driftline.plans.inputs import BUCKETED_CLOSES_TABLE, read_closes
from driftline.sources.bucketed import read_bucketed
from tests.support import (
    assert_same_rows,
    make_quote_rows,
    collect_sorted_rows,
    write_input_tables,
)


@pytest.fixture(scope="module")
def folder(awkward, tmp_path_factory) -> str:
    """Return a directory with a copy of the edge-case tables and the bucketed closes table."""
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("stored") / "it's here", awkward.input_dir
    )
    stored.store_closes(awkward.spark, input_dir, input_dir, n_buckets=5)
    return input_dir


@pytest.mark.parametrize(
    "job",
    [
        baselines.baseline_comparison,
        backtests.backtest_folds,
        baselines.linear_backtest_direction,
        forecasts.forecast_components,
    ],
)
def test_windows_and_fits_use_bucketed_scan_without_shuffle(
    awkward, folder, job, capsys
):
    result_df = job(awkward.spark, folder)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert_same_rows(result_df, awkward.table(job))


def test_single_ticker_filter_prunes_to_one_bucket(spark, folder, capsys):
    read_closes(spark, folder, tickers=["EURUSD=X"]).groupBy("ticker").count().explain()
    assert "SelectedBucketsCount: 1 out of 5" in capsys.readouterr().out


def test_series_are_not_split_when_buckets_exceed_max_partition_bytes(
    spark, folder, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    models_df = fit_models(read_closes(session, folder), ["ticker"])
    models_df.explain()
    assert "Bucketed: true" in capsys.readouterr().out
    expected_df = read_closes(spark, folder).groupBy("ticker").count()
    assert collect_sorted_rows(models_df.select("ticker", "n")) == collect_sorted_rows(
        expected_df
    )


def test_stale_bucketed_closes_are_ignored_until_rebuilt(spark, tmp_path, caplog):
    def collect_closes() -> list[float]:
        return [y for *_, y in collect_sorted_rows(read_closes(spark, input_dir))]

    input_dir = write_input_tables(
        tmp_path, fx_quotes=make_quote_rows("A", "2024-01-01", [1.0, 2.0])
    )
    stored.store_closes(spark, input_dir, input_dir)
    assert collect_closes() == [1, 2] and not caplog.records
    write_input_tables(
        tmp_path, fx_quotes=make_quote_rows("A", "2024-01-01", [1.0, 5.0, 6.0])
    )
    assert collect_closes() == [1, 5, 6] and "downloads have changed" in caplog.text
    stored.store_closes(spark, input_dir, input_dir)
    assert (
        collect_closes() == [1, 5, 6]
        and BUCKETED_CLOSES_TABLE in read_closes(spark, input_dir).inputFiles()[0]
    )


def test_read_bucketed_rejects_incomplete_table(spark, tmp_path):
    with pytest.raises(ValueError, match="complete bucketed table"):
        read_bucketed(spark, str(tmp_path))
