"""Intermediate tables, in the shared folder that ``spark.checkpoint.dir`` names.

Everything that a process puts there lies under one folder of its own, and nothing outside that
folder is ever removed.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from driftline.sources.files import locate

_PROCESS_FOLDER = f"driftline-{uuid.uuid4().hex}"

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="driftline-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this process's scratch directory under the shared checkpoint directory.

    The checkpoint directory is optional only in local mode, which falls back to a temporary
    directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{(checkpoint_dir or _get_local_root().name).rstrip('/')}/{_PROCESS_FOLDER}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. The planner knows its size, and later scans
    get column pruning and predicate pushdown. The table is deleted when the enclosing
    :func:`scratch_scope`, if any, exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    _scoped_tables.get([]).append(path)
    return _materialize_to_parquet(df, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete every table that :func:`materialize` created within the block.

    Yields a function that materializes a result in the parent scope, so it outlives the block.
    """
    parent_paths = _scoped_tables.get([])
    scope_paths = []

    def materialize_in_parent(result: DataFrame) -> DataFrame:
        parent_paths.append(path := new_scratch_path(spark, "table"))
        return _materialize_to_parquet(result, path)

    token = _scoped_tables.set(scope_paths)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for path in scope_paths:
            _delete_path(spark, path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`materialize`, and delete the table on exit."""
    path = new_scratch_path(df.sparkSession, "table")
    try:
        yield _materialize_to_parquet(df, path)
    finally:
        _delete_path(df.sparkSession, path)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames returned by jobs may be invalidated."""
    _delete_path(spark, get_scratch_root(spark))


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = locate(spark, scratch_path)
    fs.delete(hadoop_path, True)
