"""Apply Python functions to Arrow chunks that each contain many complete series.

A grouped map calls Python once per series, and for short series the call overhead dominates.
Instead, each task streams its sorted partition and processes it in chunks of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from driftline.operators.windows import date_ordered_window
from driftline.runtime import repartition_by_keys

# A chunk is emitted once the buffer reaches this many rows. It can exceed this by at most one Arrow
# batch plus one series, whose length is bounded by its date range.
CHUNK_ROWS = 100_000

ChunkFunction = Callable[[pa.Table, np.ndarray], Iterable[pa.Table]]


def map_series(
    series: DataFrame,
    keys: Sequence[str],
    func: ChunkFunction,
    schema: StructType,
    *,
    adjacent: bool = False,
) -> DataFrame:
    """Call ``func(rows, series_ids)`` on chunks of complete series, each sorted by date.

    ``series_ids`` holds each row's zero-based series index within the chunk. ``func`` must yield
    tables with the columns of ``schema``. Set ``adjacent`` to skip the shuffle and sort when the
    rows of each series are already contiguous within one partition.
    """
    keys, output_cols = list(keys), schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, series_ids in iter_series_chunks(batches, keys):
            for result in func(
                rows if adjacent else rows.drop_columns("_place"), series_ids
            ):
                yield from result.select(output_cols).to_batches()

    if adjacent:
        return series.mapInArrow(map_partition, schema)
    # The window forces the planner to keep each series in one partition. Without it, a table
    # bucketed by the keys would have its shuffle optimized away and be read in arbitrary splits.
    partitioned_df = repartition_by_keys(series, keys).withColumn(
        "_place", row_number().over(date_ordered_window(keys))
    )
    return partitioned_df.sortWithinPartitions(*keys, "ds").mapInArrow(
        map_partition, schema
    )


def iter_series_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup record batches sorted by ``keys`` into chunks, without splitting any series."""
    buffer = None
    for batch in filter(len, batches):
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        if buffer.num_rows >= chunk_rows:
            series_ids = _assign_series_numbers(buffer, keys)
            last_series_start = np.searchsorted(series_ids, series_ids[-1])
            if last_series_start:
                yield buffer[:last_series_start].combine_chunks(), series_ids[
                    :last_series_start
                ]
                buffer = buffer[last_series_start:]
    if buffer is not None:
        yield buffer.combine_chunks(), _assign_series_numbers(buffer, keys)


def _assign_series_numbers(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    codes = [
        pc.dictionary_encode(rows[key].combine_chunks(), "encode").indices
        for key in keys
    ]
    return np.cumulative_sum(
        np.diff(np.vstack(codes)).any(axis=0), include_initial=True
    )


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Return the nullable schema of ``columns`` in ``df``, followed by the ``extra_ddl`` fields."""
    nullable_schema = df.schema.toNullable()
    return StructType(
        [nullable_schema[name] for name in columns]
        + StructType.fromDDL(extra_ddl).fields
    )


def append_columns(rows: pa.Table, **new_columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the Arrow table with ``new_columns`` appended."""
    return pa.table(
        dict(zip(rows.column_names, rows.columns, strict=True)) | new_columns
    )
