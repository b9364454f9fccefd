"""Jobs that profile the raw input tables before downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.statistics import profile_columns
from driftline.operators.unions import stack
from driftline.sources.tables import table_path

PROFILED_TABLES = (
    "fx_quotes",
    "news_raw",
    "case_counts",
    "vaccinations",
    "macro_series",
)


def table_profile(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Report the data type, row count and missing-value rate of every input column.

    Tables are read with their stored schema, so schema drift (added, removed or retyped columns)
    shows up in the report.
    """
    profiles = {
        name: profile_columns(spark.read.parquet(table_path(input_dir, name)))
        for name in tables
    }
    return stack(profiles, "table_name")
