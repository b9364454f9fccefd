"""Tests for extracting and cleaning headlines from fetched pages."""

import csv
import json
from pathlib import Path

import pandas as pd

from driftline.operators.pages import Layout
from driftline.plans import news
from tests.awkward import LISTING_URL_PREFIX, SITE_URL
from tests.support import (
    FETCHED,
    assert_same_rows,
    collect_sorted_rows,
    write_input_tables,
)


def test_scrape_extracts_cells_from_edge_case_listings(awkward):
    df = awkward.frame(news.scrape_news_archive).sort_values(["listing_url", "cell_no"])
    assert df[df.listing_url.str.startswith(SITE_URL)].to_numpy().tolist() == [
        [f"{LISTING_URL_PREFIX}02136", 0, "deep", f"{SITE_URL}deep", ""],
        [
            f"{LISTING_URL_PREFIX}2100",
            0,
            " Tom & Jerry\nrise!",
            f"{SITE_URL}a?x=1&y=2",
            " 06-02-2024\r\n10:00",
        ],
        [f"{LISTING_URL_PREFIX}2100", 3, "dots", f"{SITE_URL}b/.c", None],
        [f"{LISTING_URL_PREFIX}2100", 5, "outerinner", SITE_URL, None],
        [f"{LISTING_URL_PREFIX}2100", 6, "inner", SITE_URL, None],
        [
            f"{LISTING_URL_PREFIX}2100",
            7,
            'say "unclosed", \\then end',
            f"{SITE_URL}lost",
            None,
        ],
    ]


def test_scrape_supports_custom_layout(spark, tmp_path):
    pages = [
        (
            0,
            f"{SITE_URL}page/1",
            FETCHED,
            "<table><tr></tr><tr><td><a href=story>Up</a></table>",
        ),
        (1, f"{SITE_URL}story", FETCHED, "<div>today</div>"),
    ]
    layout = Layout(listing_path="page/", headline_table=0, date_div=0)
    input_dir = write_input_tables(tmp_path, crawl_pages=pages)
    scraped_df = news.scrape_news_archive(spark, input_dir, layout=layout)
    assert collect_sorted_rows(scraped_df) == [
        (f"{SITE_URL}page/1", 0, "Up", f"{SITE_URL}story", "today")
    ]


def test_scrape_reports_missing_tables_and_dates(awkward):
    job = news.scrape_news_archive
    failed_urls = set(awkward.stored(job, "listings_without_table").listing_url)
    assert {url for url in failed_urls if url.startswith(SITE_URL)} == {
        f"{LISTING_URL_PREFIX}2112",
        f"{LISTING_URL_PREFIX}2124",
    }
    is_undated = awkward.frame(job).date_text.isna()
    assert len(awkward.stored(job, "links_without_date")) == is_undated.sum()


def test_scraped_csv_is_readable_by_stdlib_parser(awkward):
    records = []
    for part_path in Path(awkward.path(news.scrape_news_archive, "news.csv")).glob(
        "*.csv"
    ):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["row_no", "txt", "url", "date"]
        records += [[int(row_no), *fields] for row_no, *fields in rows]
    scraped_df = awkward.frame(news.scrape_news_archive).fillna("")
    sorted_df = scraped_df.sort_values(["listing_url", "cell_no"], ignore_index=True)
    assert (
        sorted(records)
        == sorted_df[["txt", "url", "date_text"]].reset_index().to_numpy().tolist()
    )


def test_prepare_news_counts_duplicates_and_quarantines_invalid_rows(awkward):
    raw_df = pd.read_parquet(f"{awkward.input_dir}/news_raw.parquet")
    counts = json.loads(
        Path(awkward.path(news.prepare_news, "row_counts.json")).read_text()
    )
    deduplicated_df = raw_df.drop_duplicates(["txt", "date_text"])
    assert counts == {
        "with_repeats": len(raw_df),
        "without_repeats": len(deduplicated_df),
    }

    rejected_df = awkward.stored(news.prepare_news, "quarantine")
    empty_text_ids = raw_df.news_id[raw_df.txt.fillna("") == ""]
    assert set(rejected_df.news_id[rejected_df.reason == "no text"]) == set(
        empty_text_ids
    )
    invalid_dates = set(rejected_df.date_text[rejected_df.reason == "no valid date"])
    assert {
        None,
        "29-02-2023",
        "2024-02-06",
    } <= invalid_dates and "31-12-2019" not in invalid_dates


def test_prepare_news_accepts_existing_csv_files(awkward, tmp_path):
    csv_path = awkward.path(news.prepare_news, "news_raw.csv")
    prepared_df = news.prepare_news(awkward.spark, str(tmp_path), news_csv=csv_path)
    assert_same_rows(prepared_df, awkward.table(news.prepare_news))
