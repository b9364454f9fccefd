"""Tests for importing files into input tables."""

from datetime import date

import pytest

from driftline.plans import imports, news, regressors
from driftline.plans.inputs import read_mood_categories
from driftline.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows


def test_import_csv_creates_input_table(spark, tmp_path):
    source = tmp_path / "cases.csv"
    tables_dir = str(tmp_path / "tables")
    source.write_text(
        "ISO_CODE,continent,location,date,total,new_cases\n"
        'XAA,Europe,"Upper, Land",2021-03-05,9,2.0\n'
        "XAB,Europe,Lower Land,2021-03-05,9,\n"
        "SUM,,World,2021-03-05,18,2.0\n"
    )
    derived_cols = ["report_date=date", "area_id=xxhash64(location)"]
    imports.import_csv(
        spark, str(source), tables_dir, table="case_counts", derive=derived_cols
    )
    totals = regressors.continent_case_totals(spark, tables_dir)
    assert collect_sorted_rows(totals) == [("Europe", date(2021, 3, 5), 2, 2.0)]
    with pytest.raises(ValueError, match="unknown table"):
        imports.import_csv(spark, str(source), tables_dir, table="cases")


def test_import_lines_creates_input_table(spark, tmp_path):
    source = tmp_path / "categories.txt"
    source.write_text("calm\nwild")
    imports.import_lines(spark, str(source), str(tmp_path), table="mood_categories")
    assert read_mood_categories(spark, str(tmp_path)).names == ("calm", "wild")


def test_import_scrapes_creates_raw_news_table(awkward, tmp_path):
    job = news.scrape_news_archive
    columns = ["txt", "url", "date_text"]
    imports.import_scrapes(awkward.spark, awkward.path(job, "news.csv"), str(tmp_path))
    raw_df = read_table(awkward.spark, str(tmp_path), "news_raw")
    assert_same_rows(raw_df.select(columns), awkward.table(job).select(columns))


def test_import_scrapes_assigns_ids_in_file_path_order(spark, tmp_path):
    scrapes_dir = tmp_path / "scrapes"
    scrapes_dir.mkdir()
    (scrapes_dir / "b.csv").write_text(",txt,url,date\r\n0,third,u,d\r\n", newline="")
    (scrapes_dir / "a.csv").write_text(
        ",txt,url,date\r\n9,first,u,d\r\n10,second,u,d\r\n", newline=""
    )
    raw_df = imports.import_scrapes(spark, str(scrapes_dir), str(tmp_path))
    assert collect_sorted_rows(raw_df.select("news_id", "txt", "date_text")) == [
        (0, "first", "d"),
        (1, "second", "d"),
        (2, "third", "d"),
    ]
