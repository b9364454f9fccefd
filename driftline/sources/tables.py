"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fx_quotes": "ticker string, quote_date date, close_rate double, fetched_at timestamp_ntz",
    "news_raw": "news_id bigint, scrape_file string, txt string, url string, date_text string",
    "crawl_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "phrase_lines": "line_id bigint, line_text string",
    "mood_lines": "line_id bigint, file_name string, line_text string",
    "mood_categories": "line_no bigint, label_name string",
    "vector_lines": "line_no bigint, line_text string",
    "macro_series": "obs_date date, cpiaucsl double, gdp double, t10yie double",
    "case_counts": (
        "area_id bigint, iso_code string, continent string, report_date date, new_cases double"
    ),
    "vaccinations": (
        "area_id bigint, iso_code string, report_date date, total_vaccinations_per_hundred double"
    ),
    "watch_countries": "iso_code string, continent string",
}


def table_file_name(name: str) -> str:
    """Return the name of an input table's Parquet file or directory."""
    return f"{name}.parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table_file_name(name)}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
