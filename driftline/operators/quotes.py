"""Deduplication of quote downloads to one close per ticker and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from driftline.functions.numeric import is_finite
from driftline.runtime import repartition_by_keys
from driftline.scratch import materialize

# Start dates of the price history and of the news-based study.
HISTORY_START = "2010-01-01"
STUDY_START = "2020-01-01"

# The seven major currency pairs.
MAJOR_PAIRS = (
    "EURUSD=X",
    "GBPUSD=X",
    "USDCHF=X",
    "USDJPY=X",
    "EURJPY=X",
    "USDCAD=X",
    "AUDUSD=X",
)

TICKER_KEY = ("ticker",)

# A single task can sort this many downloads of one ticker in a second or two.
MAX_UNREDUCED_DOWNLOADS = 1_000_000


def select_quotes(
    quotes: DataFrame,
    tickers: Sequence[str] | None = None,
    start: str | None = HISTORY_START,
    end: str | None = None,
) -> DataFrame:
    """Project quotes to ``ticker, ds, fetched_at, y`` and filter with :func:`select_series`."""
    downloads = quotes.selectExpr(
        "ticker", "quote_date as ds", "fetched_at", "close_rate as y"
    )
    return select_series(downloads, tickers, start, end)


def select_series(
    rows: DataFrame,
    tickers: Sequence[str] | None = None,
    start: str | None = HISTORY_START,
    end: str | None = None,
) -> DataFrame:
    """Filter rows to the date range ``[start, end)`` and, if given, to ``tickers``."""
    if start is not None:
        rows = rows.filter(col("ds") >= start)
    if end is not None:
        rows = rows.filter(col("ds") < end)
    return rows if tickers is None else rows.filter(col("ticker").isin(*tickers))


def latest_closes(downloads: DataFrame) -> DataFrame:
    """Return the last fetched finite close per ticker and day, breaking ties by highest close.

    Partial aggregation reduces the downloads before the shuffle, so a frequently downloaded ticker
    does not cause skew. The function can be reapplied to its own output.
    """
    grouped = downloads.filter(is_finite("y")).groupBy("ticker", "ds")
    latest = grouped.agg(F.max(struct("fetched_at", "y")).alias("latest"))
    return latest.select("ticker", "ds", "latest.*")


def latest_closes_by_ticker(downloads: DataFrame) -> DataFrame:
    """Return :func:`latest_closes` partitioned by ticker for per-series operations.

    Repartitioning before aggregating takes one shuffle and one sort instead of two shuffles and
    three sorts. Downloads are counted up front and aggregated first if any ticker has too many
    for a single task.
    """
    ticker_counts = downloads.groupBy("ticker").count()
    if ticker_counts.filter(col("count") > MAX_UNREDUCED_DOWNLOADS).isEmpty():
        return latest_closes(repartition_by_keys(downloads, TICKER_KEY))
    return repartition_by_keys(latest_closes(downloads), TICKER_KEY)


def get_closes_since(downloads: DataFrame, start: str) -> DataFrame:
    """Return :func:`latest_closes` from ``start`` onward, plus each ticker's last earlier close.

    This is sufficient to fill gaps from ``start`` onward. Earlier days form a single group, so
    a long history is reduced to one row before the shuffle.
    """
    day_key = when(col("ds") >= start, col("ds"))
    grouped = downloads.filter(is_finite("y")).groupBy("ticker", day_key)
    latest = grouped.agg(F.max(struct("ds", "fetched_at", "y")).alias("latest"))
    return latest.select("ticker", "latest.ds", "latest.y")


def aggregate_daily_downloads(downloads: DataFrame) -> DataFrame:
    """Return ``n_downloads`` and the latest finite close (null if none) per ticker and day."""
    latest = F.max(when(is_finite("y"), struct("fetched_at", "y")))
    return downloads.groupBy("ticker", "ds").agg(
        latest["y"].alias("y"), count("*").alias("n_downloads")
    )


def validate_closes(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the daily closes and the downloaded days with no valid close, aggregating once."""
    daily = materialize(aggregate_daily_downloads(downloads))
    is_missing = col("y").isNull()
    return daily.filter(~is_missing).drop("n_downloads"), daily.filter(is_missing).drop(
        "y"
    )
