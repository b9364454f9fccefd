"""Read the input tables and deduplicate their rows into documents.

Operators that process each text independently return a result for every row. Operators that relate
documents to each other key them by ``doc_id``, following the *identity rules*:

- Rows with a null ``doc_id`` are dropped.
- Rows that share a ``doc_id`` are one document. If they differ, the text that sorts last is kept.
- A null text is treated as an empty string.
- Only ``doc_id`` and ``text`` are interpreted; no other column name has special meaning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from driftline.runtime import repartition_small_scan
from driftline.sources.tables import table_path


def read_input(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of an input table, repartitioning it across all cores if it is small."""
    return repartition_small_scan(spark.read.parquet(table_path(input_dir, name)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id`` under the identity rules, keeping all columns.

    Unless there are duplicate ids, only the ids are scanned and no text is shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return valid_docs
    rows = valid_docs.select("doc_id", "text", struct("*").alias("row"))
    max_row = max_by("row", struct("text", to_json("row"))).alias("row")
    return rows.groupBy("doc_id").agg(max_row).select("row.*")


def select_unique_id_texts(docs: DataFrame) -> DataFrame:
    """Return a unique, non-null ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
