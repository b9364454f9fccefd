"""Extraction of dated headlines from fetched news archive pages.

A *listing* page contains a table of linked headlines, and each linked *article* page contains the
date. Joining the two avoids making one request per link.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    regexp_replace,
    replace,
    struct,
    when,
)

from driftline.functions.markup import CELLS_SCHEMA, element_text, table_cells
from driftline.operators.joins import salted_join

CONTENT_SCHEMA = f"""url string, fetched_at timestamp_ntz, fetch_id bigint,
    cells {CELLS_SCHEMA}, date_text string"""


@dataclass(frozen=True, kw_only=True)
class Layout:
    """URL and HTML structure of a news archive.

    Attributes:
        listing_path: The part of a listing URL between the base URL and the numeric offset.
        headline_table: Zero-based index of the listing table that contains the headlines.
        date_div: Zero-based index of the article ``div`` that contains the date.
    """

    listing_path: str = "newsarchive.php?start="
    headline_table: int = 1
    date_div: int = 3

    def is_listing(self) -> Column:
        """Return whether the row's ``url`` is a listing URL."""
        return col("url").rlike(self._listing_end)

    def base(self) -> Column:
        """Return the base URL: the part of a listing's ``url`` before the listing path."""
        return regexp_replace("url", self._listing_end, "").alias("base")

    @property
    def _listing_end(self) -> str:
        return re.escape(self.listing_path) + r"[0-9]+\z"


DEFAULT_LAYOUT = Layout()


def extract_latest_content(
    pages: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each ``url``'s latest successful fetch: ``cells`` for listings, else ``date_text``.

    Pages are parsed map-side, so only the extracted text is shuffled, never the HTML.
    """
    html = col("html")
    is_listing = layout.is_listing()
    parsed = pages.filter(html.isNotNull()).withColumns(
        {
            "cells": table_cells(when(is_listing, html), layout.headline_table),
            "date_text": element_text(when(~is_listing, html), "div", layout.date_div),
        }
    )
    latest = F.max(struct("fetched_at", "fetch_id", "cells", "date_text"))
    return parsed.groupBy("url").agg(latest.alias("newest")).select("url", "newest.*")


def extract_listing_links(
    content: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``listing_url, cell_no, txt, url`` for each cell that links to a non-listing page."""
    cells = content.select(
        col("url").alias("listing_url"),
        layout.base(),
        posexplode("cells").alias("cell_no", "cell"),
    )
    target_url = concat("base", replace("cell.href", lit("./")))
    links = cells.select("listing_url", "cell_no", "cell.txt", target_url.alias("url"))
    return links.filter(~col("url").contains(layout.listing_path))


def join_article_dates(links: DataFrame, content: DataFrame) -> DataFrame:
    """Add each linked article's ``date_text``. The join is salted as pinned stories are hot keys."""
    dates = content.filter(col("date_text").isNotNull()).select("url", "date_text")
    joined = salted_join(
        links, dates, ["url"], "left", spread_by=["listing_url", "cell_no"]
    )
    return joined.select(*links.columns, "date_text")


def listings_without_table(
    content: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the listings whose latest fetch has no headline table."""
    malformed = content.filter(layout.is_listing() & col("cells").isNull())
    return malformed.select(col("url").alias("listing_url"), "fetched_at", "fetch_id")


def compute_listing_coverage(
    pages: DataFrame, offsets: range, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the fetches per archive and expected listing, and flag whether any returned HTML."""
    fetch_stats = (
        pages.filter(layout.is_listing())
        .groupBy("url")
        .agg(count("*").alias("n_fetches"), (count("html") > 0).alias("has_html"))
    )
    expected = (
        fetch_stats.select(layout.base())
        .distinct()
        .withColumn("start_offset", explode(lit(list(offsets)).cast("array<int>")))
        .withColumn("url", concat("base", lit(layout.listing_path), "start_offset"))
    )
    coverage = expected.join(fetch_stats, "url", "left").fillna(
        {"n_fetches": 0, "has_html": False}
    )
    return coverage.select(*expected.columns, "n_fetches", "has_html")
