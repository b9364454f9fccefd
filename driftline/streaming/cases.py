"""Streaming aggregation of epidemic case reports."""

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.regressors import aggregate_cases_by_continent
from driftline.sources.keyed_table import KeyedTable
from driftline.sources.output import Output
from driftline.streaming.arrivals import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    foreach_batch,
    run,
    read_csv_stream,
)

_SCHEMA = "continent string, report_date date, n_reports bigint, new_cases double"


def stream_continent_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    multi_line: bool = False,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert daily case counts per continent into ``totals`` as CSV reports arrive.

    Reports are read from ``case_counts.csv``. The state is one row per continent and day, small
    enough to retain without a watermark, so a late report still updates its day. ``multi_line``
    allows line breaks inside fields, but makes files non-splittable.
    """
    out = Output(spark, output_dir)
    totals_table = KeyedTable(
        spark, out.path("totals"), _SCHEMA, ["continent", "report_date"]
    )
    reports_df = read_csv_stream(
        spark, input_dir, "case_counts", pace, multi_line=multi_line
    )
    totals_df = aggregate_cases_by_continent(reports_df)
    run(out, pace, totals=foreach_batch(totals_df, totals_table.upsert))
    return totals_table.read()
