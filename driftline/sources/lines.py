"""Text file I/O that preserves line order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from driftline.operators.ranking import with_position
from driftline.sources import files


def read_lines(
    spark: SparkSession, path: str, index_col: str = "line_id", pattern: str = "*"
) -> DataFrame:
    """Read UTF-8 lines as ``index_col, file_name, line_text``, numbered from 0 in file order.

    Files matching ``pattern`` are ordered by path. Large files are still read in parallel: line
    order is restored by sorting on each split's byte offset, then on the position within the split.
    """
    lines_df = spark.read.text(path, pathGlobFilter=pattern).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
        "_metadata.file_name",
        col("value").alias("line_text"),
    )
    indexed_df = with_position(
        lines_df, ["file_path", "file_block_start", "read_order"], index_col
    )
    return indexed_df.select(index_col, "file_name", "line_text")


def write_categories(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write a category file with one name per line."""
    if any("\n" in name for name in names):
        raise ValueError("a category name cannot hold a line feed")
    files.write_text(spark, path, "".join(f"{name}\n" for name in names))


def read_categories(spark: SparkSession, path: str) -> list[str]:
    """Read the names in a category file, in order. The trailing newline is optional."""
    text = files.read_text(spark, path).replace("\r\n", "\n")
    return text.removesuffix("\n").split("\n") if text else []
