"""Broadcast and salted joins for inputs with known size and skew characteristics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from driftline.runtime import get_parallelism, create_local_df

MIN_ROWS_PER_SALT = 10_000

# Use several salts per partition to reduce skew from hash partitioning.
_SALTS_PER_PARTITION = 4


def join_daily(
    df: DataFrame,
    daily: DataFrame,
    how: str = "inner",
    *,
    lag_days: int = 0,
    on: str = "ds",
) -> DataFrame:
    """Join the ``daily`` row dated exactly ``lag_days`` earlier, with no nearest-date fallback.

    ``daily`` has one row per ``ds``, so it is small enough to broadcast. ``df`` is not shuffled,
    which makes the join safe when some dates are heavily skewed.
    """
    shifted = daily.withColumn("ds", date_add("ds", lag_days)).withColumnRenamed(
        "ds", on
    )
    daily_cols = [name for name in daily.columns if name != "ds"]
    return df.join(broadcast(shifted), on, how).select(*df.columns, *daily_cols)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counted_in: str | None = None,
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join two large tables (inner, left or right), salting any hot keys in ``skewed``.

    A first pass counts the keys of ``skewed`` to find the hot ones. Their rows are salted by a hash
    of ``spread_by``, which is deterministic across task retries, and only the matching rows of
    ``other`` are replicated. Without hot keys this is a plain join. The first pass is skipped if
    ``other`` has one row per key and ``counted_in`` names its column of per-key row counts.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"unsupported join type: {how}")
    keys = list(on)
    key_counts = (
        other.select(*keys, counted_in) if counted_in else skewed.groupBy(*keys).count()
    )
    hot_keys = _find_hot_keys(key_counts.toDF(*keys, "_salts"), keys, min_rows_per_salt)
    if hot_keys is None:
        return skewed.join(other, keys, how)
    n_salts = coalesce("_salts", lit(1))
    # Struct comparison is null-safe, so rows with null join keys are salted too.
    salted = (
        skewed.join(broadcast(hot_keys), struct(*keys) == col("_key"), "left")
        .withColumns(
            {"_salt": pmod(xxhash64(*spread_by), n_salts), "_matched": lit(True)}
        )
        .drop("_key", "_salts")
    )
    replicated = other.join(
        broadcast(hot_keys.select("_key.*", "_salts")), keys, "left"
    )
    replicated = replicated.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    joined = salted.join(replicated, [*keys, "_salt"], how)
    # A hot key always matches under some salt, so drop its unmatched replicas as spurious.
    return joined.filter("_matched or _salts is null").drop(
        "_salt", "_salts", "_matched"
    )


def _find_hot_keys(
    key_counts: DataFrame, keys: list[str], min_rows_per_salt: int
) -> DataFrame | None:
    """Return the keys that need more than one salt, with their salt count in ``_salts``.

    The number of keys collected is capped at the number of partitions, since any further key has
    fewer rows than an average partition.
    """
    n_partitions = get_parallelism(key_counts.sparkSession)
    candidates = key_counts.filter(col("_salts") > min_rows_per_salt)
    counts = candidates.select(struct(*keys).alias("_key"), "_salts")
    top_keys = counts.orderBy(desc("_salts")).take(n_partitions)
    target_salts = n_partitions * _SALTS_PER_PARTITION
    rows_per_salt = max(
        min_rows_per_salt, sum(row[-1] for row in top_keys) // target_salts
    )
    hot_keys = [
        (tuple(key), math.ceil(n / rows_per_salt))
        for key, n in top_keys
        if n > rows_per_salt
    ]
    return (
        create_local_df(key_counts.sparkSession, hot_keys, counts.schema)
        if hot_keys
        else None
    )


def clip_to_date_range(daily: DataFrame, other: DataFrame) -> DataFrame:
    """Filter to the inclusive ``ds`` range of ``other``, returning no rows if it is empty."""
    date_range = other.agg(sequence(F.min("ds"), F.max("ds")).alias("days"))
    return daily.join(
        broadcast(date_range.select(explode("days").alias("ds"))), "ds", "left_semi"
    )
