"""Jobs that bucket the daily closes by ticker once, then process them without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftline.forecast.backtest import Trial, backtest
from driftline.forecast.linear import NAIVE_MODELS, add_naive_forecasts
from driftline.forecast.spec import FORECAST_COLUMNS
from driftline.operators.quotes import (
    STUDY_START,
    TICKER_KEY,
    latest_closes,
    select_quotes,
    select_series,
)
from driftline.operators.splits import is_last_train_row
from driftline.plans.holdouts import split_study
from driftline.plans.inputs import (
    BUCKETED_CLOSES_TABLE,
    quotes_fingerprint,
    with_returns,
)
from driftline.runtime import get_parallelism
from driftline.sources.bucketed import Layout, read_bucketed, write_bucketed
from driftline.sources.output import Output
from driftline.sources.tables import read_table


def store_closes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write the full close history as ``closes_by_ticker``, bucketed by ticker and sorted by date.

    If the table is written to the input directory, jobs that start from the closes read it instead
    of the raw quotes, which saves two shuffles. They ignore it once the raw quotes change.
    Each bucket is processed by one task, so ``n_buckets`` defaults to the shuffle partition count.
    """
    closes = latest_closes(
        select_quotes(read_table(spark, input_dir, "fx_quotes"), start=None)
    )
    closes = closes.drop("fetched_at")
    fingerprint = quotes_fingerprint(spark, input_dir)
    layout = Layout(
        closes.schema.toDDL(),
        TICKER_KEY,
        ["ds"],
        n_buckets or get_parallelism(spark),
        fingerprint,
    )
    path = Output(spark, output_dir).write(
        BUCKETED_CLOSES_TABLE, partial(write_bucketed, closes, layout)
    )
    return read_bucketed(spark, path)


def holdout_from_stored_closes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    closes_dir: str | None = None,
) -> DataFrame:
    """Return each day's holdout forecast with its daily return and the three naive forecasts.

    ``closes_dir`` is the table written by :func:`store_closes`, which runs first if it is omitted.
    The window functions, model fitting and the ``forecasts`` write then run in a single stage.
    """
    out = Output(spark, output_dir)
    if closes_dir is None:
        store_closes(spark, input_dir, out.folder)
    closes = read_bucketed(spark, closes_dir or out.path(BUCKETED_CLOSES_TABLE))
    return out.table("forecasts", build_forecast_comparison(closes))


def build_forecast_comparison(closes: DataFrame) -> DataFrame:
    """Return the model and naive forecasts for the last 30% of each series since 2020."""
    series = with_returns(split_study(select_series(closes, start=STUDY_START)))
    with_baselines = add_naive_forecasts(series, TICKER_KEY)
    extra_cols = ["daily_return", *NAIVE_MODELS]
    forecasts = backtest(
        with_baselines,
        TICKER_KEY,
        Trial.holdout(is_last_train_row(TICKER_KEY)),
        extra_cols,
    )
    return forecasts.select(
        "ticker", "ds", "y", *extra_cols, *FORECAST_COLUMNS, "converged"
    )
