"""Exact percentiles for groups that are too large for a single task.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here, a first pass
builds a quantile sketch per group, giving bounds (a bracket) guaranteed to contain each target rank.
A second pass counts the values below each bracket and keeps only those inside it, about 0.5%. These
are range-partitioned across the cluster, and each rank is looked up in the partition containing it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from driftline.operators.statistics import PERCENTILES
from driftline.scratch import materialize, scratch_scope

_PERCENTILE_KEY = ["_group", "percent"]


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the value count ``n`` and percentiles ``p05``, ``p25``, etc. per non-empty group.

    Percentile p is linearly interpolated at position p / 100 * (n - 1) of the sorted values.
    Null and NaN values are ignored, and a null key forms its own group. ``df`` is scanned twice.
    ``rank_error`` trades sketch size against bracket size and does not affect the result.
    """
    # The constant field supports an empty key list, and the struct makes joins on it null-safe.
    group_key = struct(lit(0).alias("_all"), *keys).alias("_group")
    values = df.select(
        group_key, col(value_column).cast("double").alias("value")
    ).dropna(subset="value")
    with scratch_scope(df.sparkSession) as persist_result:
        brackets = materialize(_estimate_brackets(values, percents, rank_error))
        percentiles = _look_up(
            materialize(_count_in_brackets(values, brackets, percents)), brackets
        )
        pivot_columns = [
            F.max(when(col("percent") == percent, col("value"))).alias(
                f"p{percent:02d}"
            )
            for percent in percents
        ]
        pivoted = percentiles.groupBy("_group", "n").agg(*pivot_columns)
        return persist_result(
            pivoted.select("_group.*", *pivoted.columns[1:]).drop("_all")
        )


def _estimate_brackets(
    values: DataFrame, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``low`` and ``high`` bounds on the percentile for each group and ``percent``.

    The bounds are twice the sketch's rank error from the target. If a group is so small that the
    rank error is under two rows, the bounds are infinite.
    """
    quantiles = [p / 100 + sign * 2 * rank_error for p in percents for sign in (-1, 1)]
    clamped_quantiles = [min(max(quantile, 0.0), 1.0) for quantile in quantiles]
    sketch = percentile_approx(
        "value", clamped_quantiles, math.ceil(1 / rank_error)
    ).alias("sketch")
    is_large = col("n") * rank_error >= 2

    def get_bound(i: int, name: str, fallback: float) -> Column:
        is_usable = is_large & lit(0 < quantiles[i] < 1)
        return when(is_usable, col("sketch")[i]).otherwise(fallback).alias(name)

    brackets = [
        struct(
            lit(percent).alias("percent"),
            get_bound(2 * i, "low", -math.inf),
            get_bound(2 * i + 1, "high", math.inf),
        )
        for i, percent in enumerate(percents)
    ]
    sketches = values.groupBy("_group").agg(F.count("*").alias("n"), sketch)
    return sketches.select("_group", "n", inline(array(*brackets)))


def _count_in_brackets(
    values: DataFrame, brackets: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Count each distinct value within a bracket and range-partition the counts.

    All values below the bracket are counted under null. Equal values are aggregated before the
    shuffle, so even a heavily skewed value becomes a single row.
    """
    value = col("value")
    exploded = values.withColumn("percent", explode(lit(list(percents))))
    candidates = exploded.join(brackets, _PERCENTILE_KEY).filter(value <= col("high"))
    counted = candidates.groupBy(
        *_PERCENTILE_KEY, when(value >= col("low"), value).alias("value")
    ).count()
    partitioned = counted.repartitionByRange(*_PERCENTILE_KEY, "value")
    return partitioned.withColumn("range_no", spark_partition_id())


def _look_up(counted: DataFrame, brackets: DataFrame) -> DataFrame:
    """Interpolate ``value`` per group and percent from cumulative partition and row counts."""
    rank_x100 = col("percent") * (col("n") - 1)
    count = col("count")
    offset = col("before")
    ranks = [
        call_function("div", rank_x100 + round_up, lit(100)) for round_up in (0, 99)
    ]
    contains_rank = [(offset <= rank) & (rank < offset + count) for rank in ranks]

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return (
            F.sum(count).over(Window.partitionBy(*partition_by).orderBy(order_by))
            - count
        )

    range_key = [*_PERCENTILE_KEY, "range_no"]
    ranges = counted.groupBy(*range_key).agg(F.sum(count).alias("count"))
    ranges = ranges.withColumn(
        "before", count_preceding(_PERCENTILE_KEY, "range_no")
    ).join(brackets, _PERCENTILE_KEY)
    candidates = counted.join(
        ranges.filter(contains_rank[0] | contains_rank[1]).drop("count"), range_key
    )
    candidates = candidates.withColumn(
        "before", offset + count_preceding(range_key, "value")
    )
    lower, upper = (F.max(when(condition, col("value"))) for condition in contains_rank)
    interpolated = lower + (upper - lower) * (rank_x100 % 100 / 100)
    bracket_error = raise_error(
        "a percentile lies outside its bracket; has the input changed?"
    )
    value = coalesce(when(lower == upper, lower), interpolated, bracket_error)
    return candidates.groupBy(*_PERCENTILE_KEY, "n").agg(value.alias("value"))
