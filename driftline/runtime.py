"""Spark execution helpers shared by the jobs."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

SMALL_SCAN_BYTES_PER_CORE = 4 << 20

# Metadata key on a bucketing column that holds the table's bucket count.
BUCKETS_TAG = "n_buckets"

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BYTES = 2**31 - 1


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any length without making one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions for a stage that should use the whole cluster."""
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = n_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before CPU-intensive work on a small volume of data.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    Requesting the same partitioning again after window functions or broadcast joins adds no
    shuffle. Neither does matching a bucketed table, whose key metadata holds its bucket count.
    """
    n_buckets = df.schema[keys[0]].metadata.get(BUCKETS_TAG)
    return df.repartition(n_buckets or get_parallelism(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Small files are not split across cores, however much text they contain. Large scans are returned
    unchanged. Hash partitioning on high-cardinality ``columns`` avoids the sort that round-robin
    partitioning requires, which matters when there are many narrow rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores, *columns)
        if size_bytes < n_cores * SMALL_SCAN_BYTES_PER_CORE
        else df
    )


@contextmanager
def shared_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit, so that loops do not leak broadcast variables."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only, for a block that sends only narrow rows to Python.

    Enforcing the byte limit makes Spark recompute the batch size after every row. A limit that the
    caller has set explicitly is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, _UNLIMITED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
