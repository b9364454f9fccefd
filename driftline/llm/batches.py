"""Helpers that bound the memory use of Python tasks and run initialisation once per worker."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from driftline.llm.ragged import lengths_to_offsets

BATCH_BYTES = 1 << 20


def byte_slices(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or only a single row."""
    for batch in batches:
        for rows in byte_slices(batch[column], max_bytes):
            yield batch[rows]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast plain ``data`` and return a getter that builds ``factory(*data)`` once per worker.

    The result is cached in the broadcast value, which a Python worker keeps while its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get
