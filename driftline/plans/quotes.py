"""Jobs that build daily series from downloaded quotes, inspect them and fill their gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull, lit, to_date

from driftline.functions.numeric import finite_or_null
from driftline.functions.strings import series_name
from driftline.operators import gaps
from driftline.operators.quotes import (
    HISTORY_START,
    MAJOR_PAIRS,
    TICKER_KEY,
    aggregate_daily_downloads,
    latest_closes,
    select_quotes,
)
from driftline.operators.statistics import describe
from driftline.operators.windows import add_direction_label, head_tail
from driftline.plans.inputs import read_closes, read_filled_closes
from driftline.runtime import run_concurrently
from driftline.scratch import materialize
from driftline.sources.output import Output
from driftline.sources.tables import read_table

# Dates around a known data gap in the major currency pairs.
GAP_DATES = ("2011-04-14", "2011-04-15", "2011-04-18")

_TICKER_DAY_KEY = ["ticker", "ds"]


def load_daily_closes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start: str = HISTORY_START,
    end: str | None = None,
) -> DataFrame:
    """Deduplicate the downloaded quotes to one validated close per ticker and day.

    Keeps the most recently fetched finite close, so a failed download never overrides an earlier
    value. ``end`` is exclusive. Writes ``daily_closes`` and the ``missing_closes`` report.
    """
    quotes = select_quotes(
        read_table(spark, input_dir, "fx_quotes"), tickers, start, end
    )
    out = Output(spark, output_dir)
    name_col = series_name("ticker").alias("series_name")
    closes, failed_df = run_concurrently(
        spark,
        lambda: out.table(
            "daily_closes",
            latest_closes(quotes).select(*_TICKER_DAY_KEY, name_col, "y"),
        ),
        lambda: materialize(
            aggregate_daily_downloads(quotes.filter(finite_or_null("y").isNull())).drop(
                "y"
            )
        ),
    )
    # Failed downloads are usually few, so semi-join against them first to avoid shuffling closes.
    recovered_df = closes.join(failed_df, _TICKER_DAY_KEY, "left_semi")
    out.table(
        "missing_closes", failed_df.join(recovered_df, _TICKER_DAY_KEY, "left_anti")
    )
    return closes


def quote_panel_wide(
    spark: SparkSession, input_dir: str, *, tickers: Sequence[str] = MAJOR_PAIRS
) -> DataFrame:
    """Pivot the major pairs to wide format without filling gaps; flag days with a missing close."""
    columns = {
        ticker: f"{ticker.partition('=')[0].lower()}_close" for ticker in tickers
    }
    wide_df = gaps.pivot_to_wide(read_closes(spark, input_dir), "ticker", columns)
    null_flags = array(*[isnull(f"`{name}`") for name in columns.values()])
    return wide_df.withColumn("has_missing", array_contains(null_flags, True))


def closes_on_dates(
    spark: SparkSession, input_dir: str, *, dates: Sequence[str] = GAP_DATES
) -> DataFrame:
    """Return each ticker's close and download count on the given dates."""
    quotes = select_quotes(read_table(spark, input_dir, "fx_quotes"))
    date_filter = col("ds").isin(*[to_date(lit(day)) for day in dates])
    return aggregate_daily_downloads(quotes.filter(date_filter)).dropna(subset="y")


def series_head_tail(
    spark: SparkSession, input_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the first and last rows of each series."""
    head_tail_df = head_tail(read_closes(spark, input_dir), TICKER_KEY, rows)
    return head_tail_df.select("ticker", "side", "ds", "y", "row_no", "n_rows")


def describe_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each gap-filled series."""
    return describe(read_filled_closes(spark, input_dir), TICKER_KEY)


def forward_fill_closes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align all tickers to a shared calendar and forward-fill missing closes."""
    return gaps.forward_fill(
        gaps.align_to_calendar(read_closes(spark, input_dir), TICKER_KEY), TICKER_KEY
    )


def interpolate_closes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align all tickers to a shared calendar and interpolate gaps linearly by calendar position."""
    return gaps.interpolate(
        gaps.align_to_calendar(read_closes(spark, input_dir), TICKER_KEY), TICKER_KEY
    )


def impute_gaps_by_statistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean, median and mode imputations for each ticker's gaps in the shared calendar."""
    return gaps.compute_statistical_imputations(
        read_closes(spark, input_dir), TICKER_KEY
    )


def impute_gaps_along_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute backfill, nearest-neighbour and linear-trend imputations for each ticker's gaps."""
    return gaps.compute_temporal_imputations(read_closes(spark, input_dir), TICKER_KEY)


def forward_direction_labels(
    spark: SparkSession, input_dir: str, *, steps: int = 5
) -> DataFrame:
    """Label each close with whether the ticker closes strictly higher ``steps`` rows later."""
    return add_direction_label(read_closes(spark, input_dir), TICKER_KEY, steps)
