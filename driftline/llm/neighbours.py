"""Pair each document with its predecessor by id, without using a single-partition window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    get,
    lag,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from driftline.llm.documents import select_unique_id_texts
from driftline.runtime import array_literal, get_parallelism

_RANGES_PER_PARTITION = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its full ``text`` and the ``next_text`` in descending id order.

    The smallest id wraps around to the largest, so a single document is paired with itself.
    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`, and empty input gives
    empty output. Each text is shuffled once, into one of many evenly sized id ranges.
    """
    range_window = Window.partitionBy("range").orderBy(desc("is_guest"), "doc_id")
    paired_df = _assign_id_ranges(select_unique_id_texts(docs)).withColumn(
        "next_text", lag("text").over(range_window)
    )
    return paired_df.filter("is_guest = 0").select("doc_id", "text", "next_text")


def _assign_id_ranges(texts_df: DataFrame) -> DataFrame:
    """Assign evenly sized id ranges, copying each range's last row into the next as ``is_guest``."""
    n_ranges = _RANGES_PER_PARTITION * get_parallelism(texts_df.sparkSession)
    quantiles = array_literal([i / n_ranges for i in range(1, n_ranges)], "double")
    (split_points,) = texts_df.agg(
        percentile_approx("doc_id", quantiles, 10 * n_ranges)
    ).first()
    # Percentiles of very large ids are rounded, so look up the actual last id of each range.
    last_ids_df = texts_df.groupBy(
        _count_smaller_ids(sorted(set(split_points or ())))
    ).agg(F.max("doc_id"))
    last_ids = sorted(last_id for _, last_id in last_ids_df.collect())
    range_id = col("own")

    is_last = get(array_literal(last_ids, "long"), range_id) == col("doc_id")
    target_ranges = when(
        is_last, array(range_id, (range_id + 1) % len(last_ids))
    ).otherwise(array(range_id))
    exploded_ranges = posexplode(target_ranges).alias("is_guest", "range")
    return texts_df.withColumn("own", _count_smaller_ids(last_ids)).select(
        "doc_id", "text", exploded_ranges
    )


def _count_smaller_ids(sorted_ids: list[int]) -> Column:
    """Count the values in ``sorted_ids`` that are smaller than ``doc_id``, using binary search."""
    values = array_literal(sorted_ids, "long")
    doc_id = col("doc_id")
    steps = [1 << bit for bit in reversed(range(len(sorted_ids).bit_length()))]
    return aggregate(
        array_literal(steps, "int"),
        lit(0),
        lambda acc, step: when(
            get(values, acc + step - 1) < doc_id, acc + step
        ).otherwise(acc),
    )
