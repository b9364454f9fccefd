"""NumPy conversion, serialization and distributed summation for Arrow batches of documents."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.text.features import BUCKET_OFFSETS

# A packed table stores serialized Arrow batches in a binary column. Spark passes binary values to
# Python as is, whereas it would convert array columns element by element on every pass.
_PACKED_COLUMN = "packed_batch"
PACKED_SCHEMA = f"{_PACKED_COLUMN} binary"

_BYTES_PER_PACKED_BATCH = 128 << 10
_BYTES_PER_UNPACKED_BATCH = 2 << 20

# Store multiple sums per shuffle row once there are enough of them to fill this many rows.
_ROWS_OF_SUMS, _MAX_SUMS_PER_ROW = 1 << 14, 16


class Entries(NamedTuple):
    """A batch of sparse vectors in COO format: each entry's document index, bucket and value."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, list_array: pa.ListArray) -> "Entries":
        """Build entries, L2-normalizing each document's attribute and context buckets separately.

        A model that ignores context therefore gives the same score on the full vector, so any set
        of models can share one pass.
        """
        row_indices = parent_row_indices(list_array)
        buckets = list_array.flatten().to_numpy().astype(np.intp)
        block_ids = 2 * row_indices + (buckets >= BUCKET_OFFSETS["context"])
        return cls(
            row_indices,
            buckets,
            (np.maximum(np.bincount(block_ids), 1) ** -0.5)[block_ids],
        )


def parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in a list array."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def lists_to_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each reaches ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def pack_rows(df: DataFrame) -> DataFrame:
    """Convert ``df`` to a packed table, to be stored for repeated :func:`sum_batches` passes."""
    return df.mapInArrow(pack_batches, PACKED_SCHEMA)


def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches in Arrow IPC format as the rows of a packed table."""
    for batch in filter(len, batches):
        rows_per_chunk = math.ceil(len(batch) * _BYTES_PER_PACKED_BATCH / batch.nbytes)
        payloads = []
        for offset in range(0, len(batch), rows_per_chunk):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), batch.schema
            ) as writer:
                writer.write_batch(batch.slice(offset, rows_per_chunk))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({_PACKED_COLUMN: payloads})


def unpack_rows(df: DataFrame, schema: str) -> DataFrame:
    """Deserialize ``df`` if it is a packed table; otherwise return it unchanged."""
    return (
        df.mapInArrow(_unpack_batches, schema) if df.columns == [_PACKED_COLUMN] else df
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    payloads = (value.as_py() for batch in batches for value in batch[_PACKED_COLUMN])
    chunks = (pa.ipc.open_stream(payload).read_next_batch() for payload in payloads)
    return coalesce_batches(chunks, _BYTES_PER_UNPACKED_BATCH)


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all batches in one pass. ``df`` may be packed.

    Partial sums are merged in a shuffle, so the driver collects one array regardless of task count.
    """
    is_packed = df.columns == [_PACKED_COLUMN]
    size = math.prod(shape)
    sums_per_row = min(size // _ROWS_OF_SUMS + 1, _MAX_SUMS_PER_ROW)
    value_cols = [f"value_{i}" for i in range(sums_per_row)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        for batch in _unpack_batches(batches) if is_packed else filter(len, batches):
            partial_sums += batch_fn(batch)
        partial_sums = np.pad(partial_sums.ravel(), (0, -size % sums_per_row)).reshape(
            -1, sums_per_row
        )
        row_indices = np.flatnonzero(partial_sums.any(axis=1))
        yield pa.record_batch(
            [row_indices, *partial_sums[row_indices].T], ["slot", *value_cols]
        )

    schema = ", ".join(["slot bigint", *[f"{name} double" for name in value_cols]])
    sums_table = (
        df.mapInArrow(sum_partition, schema).groupBy("slot").sum(*value_cols).toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in sums_table.columns)
    totals = np.zeros((math.ceil(size / sums_per_row), sums_per_row))
    totals[row_indices] = np.column_stack(columns)
    return totals.ravel()[:size].reshape(shape)
