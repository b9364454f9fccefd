"""Jobs that extract clean headlines from crawled pages and match them to tickers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from driftline.operators import pages
from driftline.operators.joins import salted_join
from driftline.operators.news import (
    clean_headlines,
    deduplicate_stories,
    get_rejected_headlines,
)
from driftline.operators.quotes import STUDY_START
from driftline.operators.ranking import with_position
from driftline.plans.inputs import read_closes, read_headlines, with_mentioned_tickers
from driftline.runtime import run_concurrently, repartition_small_scan
from driftline.scratch import materialize, temporary_table
from driftline.sources.delimited import read_csv
from driftline.sources.output import Output
from driftline.sources.tables import SCHEMAS, read_table

# Pagination of the listing pages to crawl: start offset, end offset (exclusive) and page size.
FIRST_OFFSET = 2100
LAST_OFFSET = 3000
HEADLINES_PER_LISTING = 12

_SCRAPE_FILE = "news.csv"
_SCRAPE_FILE_SCHEMA = "row_no bigint, txt string, url string, date string"


def archive_page_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    start: int = FIRST_OFFSET,
    stop: int = LAST_OFFSET,
    step: int = HEADLINES_PER_LISTING,
    layout: pages.Layout = pages.DEFAULT_LAYOUT,
) -> DataFrame:
    """List each archive's expected listing pages and show which have not been fetched yet."""
    crawled_pages = read_table(spark, input_dir, "crawl_pages")
    return pages.compute_listing_coverage(
        crawled_pages, range(start, stop, step), layout
    )


def scrape_news_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    layout: pages.Layout = pages.DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract the headlines, with their URLs and article dates, from all fetched listing pages.

    Uses only the latest successful fetch of each page. Malformed pages never fail the job. Writes
    ``news.csv`` and the reports ``listings_without_table`` and ``links_without_date``.
    """
    return scrape_to_csv(Output(spark, output_dir), input_dir, layout).drop("row_no")


def scrape_to_csv(out: Output, input_dir: str, layout: pages.Layout) -> DataFrame:
    """Write the scraped CSV and reports, and return the scraped rows with their CSV ``row_no``."""
    spark = out.spark
    crawled_pages = repartition_small_scan(read_table(spark, input_dir, "crawl_pages"))
    with temporary_table(
        pages.extract_latest_content(crawled_pages, layout)
    ) as content:
        dated_links = pages.join_article_dates(
            pages.extract_listing_links(content, layout), content
        )
        invalid_listings = pages.listings_without_table(content, layout)
        news, _ = run_concurrently(
            spark,
            partial(with_position, dated_links, ["listing_url", "cell_no"], "row_no"),
            partial(out.table, "listings_without_table", invalid_listings),
        )
    export_df = news.select("row_no", "txt", "url", col("date_text").alias("date"))
    undated_links = news.filter(col("date_text").isNull()).select(
        "listing_url", "cell_no", "url"
    )
    run_concurrently(
        spark,
        partial(out.csv, _SCRAPE_FILE, export_df),
        partial(out.table, "links_without_date", undated_links),
    )
    return news


def read_scraped_csv(out: Output) -> DataFrame:
    """Read the CSV from :func:`scrape_to_csv` as raw news, using the row number as ``news_id``."""
    scraped_df = read_csv(out.spark, out.path(_SCRAPE_FILE), _SCRAPE_FILE_SCHEMA)
    return scraped_df.withColumnsRenamed({"row_no": "news_id", "date": "date_text"})


def report_repeats(out: Output, stories: DataFrame) -> None:
    """Write as ``row_counts.json`` how many rows there were before and after dropping repeats."""
    counts = stories.agg(
        zeroifnull(F.sum("n_copies")).alias("with_repeats"),
        count("*").alias("without_repeats"),
    )
    out.summary("row_counts", counts.first().asDict())


def prepare_news(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    news_csv: str | None = None,
    since: str = STUDY_START,
) -> DataFrame:
    """Deduplicate and clean headlines, parse their dates, and keep those since 2020 by default.

    Reads scraped news from the CSV files at ``news_csv``. If that is unset, the raw table is first
    exported to ``news_raw.csv``. Writes ``headlines``, a ``quarantine`` table of rows with no text
    or date, and ``row_counts.json``.
    """
    out = Output(spark, output_dir)
    if news_csv:
        raw_df = read_csv(spark, news_csv, SCHEMAS["news_raw"])
    else:
        raw_df = out.csv(
            "news_raw.csv",
            repartition_small_scan(read_table(spark, input_dir, "news_raw")),
        )
    stories, _ = run_concurrently(
        spark,
        partial(materialize, deduplicate_stories(raw_df)),
        partial(out.table, "quarantine", get_rejected_headlines(raw_df)),
    )
    headlines, _ = run_concurrently(
        spark,
        partial(out.table, "headlines", clean_headlines(stories, since)),
        partial(report_repeats, out, stories),
    )
    return headlines


def headline_ticker_relevance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match every ticker to the headlines that contain its symbol."""
    mentions = with_mentioned_tickers(
        spark, input_dir, read_headlines(spark, input_dir)
    )
    return mentions.select("news_id", "ticker", "news_date")


def closes_with_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each close to same-day headlines that mention its ticker, keeping unmatched closes."""
    mentions = with_mentioned_tickers(
        spark, input_dir, read_headlines(spark, input_dir)
    )
    events = materialize(mentions.withColumnRenamed("news_date", "ds"))
    closes = read_closes(spark, input_dir)
    joined = salted_join(
        events, closes, ["ticker", "ds"], "right", spread_by=["news_id"]
    )
    return joined.select("ticker", "ds", "y", "news_id", "txt")
