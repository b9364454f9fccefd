"""Readers for the preprocessed inputs shared by multiple jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.functions.strings import ticker_symbol
from driftline.operators.gaps import align_to_calendar, interpolate
from driftline.operators.keywords import match_keywords
from driftline.operators.news import prepare_headlines
from driftline.operators.quotes import (
    HISTORY_START,
    TICKER_KEY,
    get_closes_since,
    latest_closes,
    latest_closes_by_ticker,
    select_quotes,
    select_series,
)
from driftline.operators.regressors import (
    ECONOMIC_REGRESSORS,
    join_lagged_regressors,
    compute_vaccination_rate,
)
from driftline.operators.windows import pct_change
from driftline.runtime import repartition_by_keys, repartition_small_scan
from driftline.sources.bucketed import Layout, read_bucketed
from driftline.sources.output import compute_fingerprint
from driftline.sources.tables import read_table, table_path
from driftline.text.corpus import (
    Categories,
    parse_labelled_lines,
    tokenise_labelled_lines,
)
from driftline.text.encoders import SpanEncoder, WordVectorEncoder, load_onnx_encoder
from driftline.text.vectors import DIMENSIONS, WordVectors

log = logging.getLogger(__name__)

BUCKETED_CLOSES_TABLE = "closes_by_ticker"


def quotes_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a digest that changes whenever an ``fx_quotes`` file changes."""
    return compute_fingerprint(spark, [table_path(input_dir, "fx_quotes")])


def read_closes(
    spark: SparkSession,
    input_dir: str,
    start: str = HISTORY_START,
    end: str | None = None,
    tickers: Sequence[str] | None = None,
    *,
    by_ticker: bool = False,
) -> DataFrame:
    """Return the latest valid close per ticker and day as ``ticker, ds, y``.

    Days without a valid close are omitted. Reads the bucketed closes table if ``input_dir`` has an
    up-to-date one. ``by_ticker`` returns the same rows, but is cheaper for jobs that process each
    ticker's full series.
    """
    if layout := Layout.find(
        spark, bucketed_path := f"{input_dir}/{BUCKETED_CLOSES_TABLE}"
    ):
        if layout.source == quotes_fingerprint(spark, input_dir):
            return select_series(
                read_bucketed(spark, bucketed_path), tickers, start, end
            )
        log.warning(
            "ignoring %s, because the downloads have changed since it was stored",
            bucketed_path,
        )
    quotes = select_quotes(
        read_table(spark, input_dir, "fx_quotes"), tickers, start, end
    )
    return (latest_closes_by_ticker if by_ticker else latest_closes)(quotes).drop(
        "fetched_at"
    )


def count_tickers(
    spark: SparkSession, input_dir: str, tickers: Sequence[str] | None = None
) -> int:
    """Count distinct tickers quoted since ``HISTORY_START``, optionally limited to ``tickers``."""
    quotes = select_quotes(read_table(spark, input_dir, "fx_quotes"), tickers)
    return quotes.select("ticker").distinct().count()


def read_filled_closes(
    spark: SparkSession, input_dir: str, since: str | None = None
) -> DataFrame:
    """Return closes interpolated on the shared calendar, within each ticker's date range.

    The calendar contains every day on which any ticker has a close. ``since`` filters out earlier
    days; a gap that starts before it is still filled.
    """
    closes = read_closes(spark, input_dir)
    if since is None:
        return interpolate(
            align_to_calendar(closes, TICKER_KEY, extend=False), TICKER_KEY
        )
    recent_closes = get_closes_since(
        select_quotes(read_table(spark, input_dir, "fx_quotes")), since
    )
    aligned = align_to_calendar(
        recent_closes, TICKER_KEY, extend=False, calendar=closes
    )
    return interpolate(aligned, TICKER_KEY).filter(col("ds") >= since)


def with_returns(filled_closes: DataFrame) -> DataFrame:
    """Add ``daily_return``, which is null on each ticker's first row and after a zero close."""
    return filled_closes.withColumn("daily_return", pct_change(TICKER_KEY))


def read_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the gap-filled closes with a non-null ``daily_return``."""
    return with_returns(read_filled_closes(spark, input_dir)).dropna(
        subset="daily_return"
    )


def with_lagged_regressors(
    spark: SparkSession, input_dir: str, closes: DataFrame
) -> DataFrame:
    """Add the five exogenous regressors, lagged by two weeks. Values may be null.

    The closes are repartitioned by ticker before the join, so the regressors are never shuffled.
    """
    return join_lagged_regressors(
        repartition_by_keys(closes, TICKER_KEY),
        read_table(spark, input_dir, "macro_series"),
        read_table(spark, input_dir, "case_counts"),
    )


def build_panel(spark: SparkSession, input_dir: str, closes: DataFrame) -> DataFrame:
    """Join the five lagged regressors to the closes and drop rows where any is missing."""
    return with_lagged_regressors(spark, input_dir, closes).dropna(
        subset=list(ECONOMIC_REGRESSORS)
    )


def read_panel(
    spark: SparkSession, input_dir: str, *, by_ticker: bool = False
) -> DataFrame:
    """Return the panel for all tickers. ``by_ticker`` is passed to :func:`read_closes`."""
    return build_panel(
        spark, input_dir, read_closes(spark, input_dir, by_ticker=by_ticker)
    )


def read_vaccination_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily vaccination rate across the countries in ``watch_countries``."""
    countries = read_table(spark, input_dir, "watch_countries")
    return compute_vaccination_rate(
        read_table(spark, input_dir, "vaccinations"), countries
    )


def read_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the study period's deduplicated, cleaned headlines with parsed dates."""
    return prepare_headlines(read_table(spark, input_dir, "news_raw"))


def with_mentioned_tickers(
    spark: SparkSession, input_dir: str, headlines: DataFrame
) -> DataFrame:
    """Return one row per headline and quoted ``ticker`` whose symbol appears in its text."""
    tickers = read_table(spark, input_dir, "fx_quotes").select("ticker").distinct()
    keywords = tickers.withColumn("keyword", ticker_symbol("ticker"))
    return match_keywords(headlines, keywords, text_id="news_id", keyword_id="ticker")


def read_mood_categories(spark: SparkSession, input_dir: str) -> Categories:
    """Read the category labels of the mood corpus."""
    return Categories.from_table(read_table(spark, input_dir, "mood_categories"))


def read_mood_documents(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Categories]:
    """Parse the valid mood corpus lines and return the documents and their categories."""
    categories = read_mood_categories(spark, input_dir)
    lines = repartition_small_scan(read_table(spark, input_dir, "mood_lines"))
    return parse_labelled_lines(lines, categories)[0], categories


def read_mood_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenise the valid mood corpus lines into documents without targets."""
    lines = repartition_small_scan(read_table(spark, input_dir, "mood_lines"))
    return tokenise_labelled_lines(
        lines, read_table(spark, input_dir, "mood_categories")
    )


def read_word_vectors(
    spark: SparkSession, input_dir: str, dimensions: int = DIMENSIONS
) -> WordVectors:
    """Read the valid word vectors of size ``dimensions``; pass 0 to infer it from the file."""
    return WordVectors.from_lines(
        read_table(spark, input_dir, "vector_lines"), dimensions
    )


def read_encoder(
    spark: SparkSession,
    input_dir: str,
    transformer_dir: str | None,
    dimensions: int = DIMENSIONS,
) -> SpanEncoder:
    """Load the transformer in ``transformer_dir``, or mean-pooled word vectors if it is unset."""
    if transformer_dir:
        return load_onnx_encoder(spark, transformer_dir)
    return WordVectorEncoder(read_word_vectors(spark, input_dir, dimensions))
