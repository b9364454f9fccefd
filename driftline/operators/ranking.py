"""Exact global ranking without moving the data into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from driftline.runtime import array_literal
from driftline.scratch import materialize

# ``monotonically_increasing_id`` puts the row number in these low bits and the partition ID above.
_ROW_BITS = 33

_BITS_PER_PASS = 12


def with_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive 0-based row index, sorted by ``order``, as the first column.

    Rows are range-partitioned and numbered within each partition. The result is materialized to fix
    the sampled partition bounds, then each partition is offset by the row count of those before it.
    Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets, preceding_rows = [], 0
    for partition_index in range(max(partition_sizes, default=0) + 1):
        offsets.append(preceding_rows - (partition_index << _ROW_BITS))
        preceding_rows += partition_sizes.get(partition_index, 0)
    offset = array_literal(offsets, "bigint")[partition_id]
    return sorted_df.select((col("_slot") + offset).alias(name), *df.columns)


def assign_ids(
    df: DataFrame, order: Sequence[str], name: str = "text_id", prefix: str = "T"
) -> DataFrame:
    """Add the consecutive IDs ``T0``, ``T1``, ... in the given order."""
    return with_position(df, order, name).withColumn(name, concat(lit(prefix), name))


class HashQuantileSelector:
    """Finds exact quantiles of a unique 64-bit hash by radix selection, without sorting the rows.

    Each pass buckets the rows by the leading bits of the hash and counts them. Only the bucket that
    contains the target position is examined further. No pass collects more than 4,096 rows.
    """

    def __init__(self, df: DataFrame, key: Column):
        self._keys = df.select(key.alias("key"))
        self._shift = 64 - _BITS_PER_PASS
        self._buckets = self._count(self._keys, self._shift)
        self.size = sum(bucket.size for bucket in self._buckets)

    def key_at(self, position: int) -> int:
        """Return the hash at the 0-based ``position`` in ascending order."""
        if not 0 <= position < self.size:
            raise IndexError(f"position {position} is outside {self.size} rows")
        buckets, shift = self._buckets, self._shift
        while True:
            for bucket in buckets:
                if position < bucket.size:
                    break
                position -= bucket.size
            if position == 0 or bucket.low == bucket.high:
                return bucket.low
            bucket_keys = self._keys.filter(col("key").between(bucket.low, bucket.high))
            if bucket.size <= 1 << _BITS_PER_PASS:
                return sorted(bucket_keys.collect())[position].key
            shift = max(shift - _BITS_PER_PASS, 0)
            buckets = self._count(bucket_keys, shift)

    @staticmethod
    def _count(keys: DataFrame, shift: int) -> list:
        counts = keys.groupBy(shiftright("key", shift)).agg(
            count("*").alias("size"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        return sorted(counts.collect())
