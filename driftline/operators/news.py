"""Cleaning, date parsing and deduplication of scraped headlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from driftline.functions.dates import parse_day_first
from driftline.functions.strings import clean_text, first_token
from driftline.operators.quotes import STUDY_START

# Deduplication key: rows that match on these raw columns are duplicates, regardless of link or file.
STORY_KEY = ("txt", "date_text")


def news_date() -> Column:
    """Parse the leading date in ``date_text``; null if it does not start with a date."""
    return parse_day_first(first_token("date_text"))


def has_text() -> Column:
    """Return whether the raw headline is neither null nor empty."""
    return col("txt").isNotNull() & (col("txt") != "")


def deduplicate_stories(raw_df: DataFrame) -> DataFrame:
    """Return one row per story, with its lowest ``news_id`` and its row count as ``n_copies``."""
    return raw_df.groupBy(*STORY_KEY).agg(
        F.min("news_id").alias("news_id"), count("*").alias("n_copies")
    )


def filter_dated_headlines(
    raw_df: DataFrame, since: str | None = STUDY_START
) -> DataFrame:
    """Add ``news_date`` and keep the rows that have text and a date on or after ``since``."""
    # Explode the date so the optimizer cannot inline the parsing expression into every filter on it.
    dated = raw_df.filter(has_text()).withColumn(
        "news_date", explode(array(news_date()))
    )
    date_filter = (
        col("news_date").isNotNull() if since is None else col("news_date") >= since
    )
    return dated.filter(date_filter)


def clean_headlines(raw_df: DataFrame, since: str | None = STUDY_START) -> DataFrame:
    """Return ``news_id``, cleaned ``txt`` and ``news_date`` for the dated headlines."""
    cleaned_text = clean_text("txt").alias("txt")
    return filter_dated_headlines(raw_df, since).select(
        "news_id", cleaned_text, "news_date"
    )


def get_rejected_headlines(raw_df: DataFrame) -> DataFrame:
    """Return the rows that lack text or a valid date, with the rejection ``reason``."""
    reason = when(~has_text(), "no text").when(news_date().isNull(), "no valid date")
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def prepare_headlines(raw_df: DataFrame, since: str | None = STUDY_START) -> DataFrame:
    """Return ``news_id, txt, news_date`` for each valid story, deduplicating before cleaning."""
    return clean_headlines(deduplicate_stories(raw_df), since)
