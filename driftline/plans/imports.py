"""Jobs that ingest external files into input tables.

``input_dir`` is a source file or a directory of source files. ``output_dir`` is the directory that
downstream jobs use as their input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from driftline.operators.ranking import with_position
from driftline.sources.delimited import read_csv, select_and_cast
from driftline.sources.lines import read_lines
from driftline.sources.output import Output
from driftline.sources.tables import SCHEMAS, table_file_name


def import_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    table: str,
    derive: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Import CSV files with a header, such as published case counts, into an input table.

    Columns are matched by name and extra columns are ignored. ``derive`` supplies SQL expressions
    for missing or differently named columns, e.g. ``report_date=date`` or
    ``area_id=xxhash64(location)``. Set ``multi_line`` if fields contain line breaks; each file is
    then read by a single task.
    """
    definitions = (definition.partition("=") for definition in derive)
    derived_columns = {name: expr(expression) for name, _, expression in definitions}
    raw_df = read_csv(spark, input_dir, multi_line=multi_line)
    return _write_input_table(raw_df.withColumns(derived_columns), output_dir, table)


def import_lines(
    spark: SparkSession, input_dir: str, output_dir: str, *, table: str
) -> DataFrame:
    """Import text files (phrases, posts, categories or vectors) into an input table by line."""
    lines = read_lines(spark, input_dir)
    aliases = {"line_no": col("line_id"), "label_name": col("line_text")}
    return _write_input_table(lines.withColumns(aliases), output_dir, table)


def import_scrapes(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Import scraped CSV files (row number, ``txt``, ``url``, ``date``) into ``news_raw``.

    Rows are renumbered across all files, ordered by file path and original row number.
    """
    scraped_df = read_csv(spark, input_dir)
    news_df = scraped_df.select(
        scraped_df[0].cast("bigint").alias("row_no"),
        col("_metadata.file_path").alias("scrape_file"),
        "txt",
        "url",
        col("date").alias("date_text"),
    )
    return _write_input_table(
        with_position(news_df, ["scrape_file", "row_no"], "news_id"),
        output_dir,
        "news_raw",
    )


def _write_input_table(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table}; choose from {', '.join(SCHEMAS)}")
    typed_df = select_and_cast(df, SCHEMAS[table])
    return Output(df.sparkSession, output_dir).table(table_file_name(table), typed_df)
