"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of *shards*, each holding the bit slices of a few thousand vectors. It is built
per partition, without a shuffle. A search hash-partitions the shards into lanes and the queries
into blocks. Each (lane, block) tile is a task of bounded size, so nothing is broadcast or collected
regardless of the number of queries, and each task outputs only k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from driftline.functions.numeric import is_finite
from driftline.llm.bit_slices import WORD_DTYPE, Slices, iter_top_k_rows
from driftline.llm.ragged import concat_ranges
from driftline.runtime import get_parallelism, repartition_by_keys
from driftline.scratch import materialize

# Target number of vector components per shard, per lane of shards, and per block of queries.
SHARD_VALUES = 1 << 18
LANE_VALUES = 1 << 23
BLOCK_VALUES = 1 << 18

# Use several tiles per core to reduce skew from hash partitioning.
_TILES_PER_CORE = 8

INDEX_SCHEMA = "ids array<long>, floors array<long>, n_digits int, bitmaps binary"

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each ``vec_id``'s ``embedding`` to ``codes``, using floor(scale * x) per component.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the lexicographically greatest vector. No other columns are read.
    """
    components = col("embedding").cast("array<double>")
    quantised = vectors.filter(
        forall(components, is_finite) & col("vec_id").isNotNull()
    ).select(
        col("vec_id").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("codes"),
    )
    if vectors.groupBy("vec_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return quantised
    return quantised.groupBy("vec_id").agg(F.max("codes").alias("codes"))


def build_index(quantised: DataFrame, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Bit-slice :func:`quantise` output into shards. Indexes with disjoint ids can be appended."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches, shard_values):
            rows = rows.sort_by("vec_id")
            width = pc.max(pc.list_value_length(rows["codes"])).as_py()
            floors, bitmaps = Slices.of(_to_padded_matrix(rows["codes"], width))
            yield pa.record_batch(
                {
                    "ids": [rows["vec_id"].to_numpy()],
                    "floors": [floors],
                    "n_digits": pa.array([len(bitmaps)], pa.int32()),
                    "bitmaps": [bitmaps.tobytes()],
                }
            )

    return quantised.select("vec_id", "codes").mapInArrow(index_partition, INDEX_SCHEMA)


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    lane_values: int = LANE_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` vectors by ``score`` for each ``query_id``, with a 1-based ``rank``.

    ``index`` should be a persisted table, and ``queries`` the output of :func:`quantise`. The score
    is the exact inner product of the codes, with ties broken by the smaller ``vec_id``.
    ``skip_own`` excludes the vector with the query's own id. A query returns fewer than ``k`` rows
    only if there are fewer candidates, so empty input gives an empty result. Shorter vectors are
    zero-padded. Scores that overflow are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    queries = materialize(queries.select("vec_id", "codes"))
    n_shards, index_size = _count_rows_and_size(
        index, F.size("ids").cast("long") * F.size("floors")
    )
    _, query_size = _count_rows_and_size(queries, F.size("codes") + k)
    n_lanes = max(
        math.ceil(index_size / lane_values), min(n_shards, get_parallelism(spark)), 1
    )
    min_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(query_size / block_values), min_tiles // n_lanes, 1)

    def group_by_tile(df: DataFrame, lane: Column, block: Column) -> GroupedData:
        tiled = df.withColumn("lane", lane).withColumn("block", block)
        return repartition_by_keys(tiled, ["lane", "block"]).groupBy("lane", "block")

    def search_tile(shards: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shards(shards, block, k, skip_own), _HITS_SCHEMA
        )

    lanes = group_by_tile(
        index, _hash_bucket(col("ids")[0], n_lanes), _explode_buckets(n_blocks)
    )
    blocks = group_by_tile(
        queries, _explode_buckets(n_lanes), _hash_bucket(col("vec_id"), n_blocks)
    )
    hits = lanes.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _count_rows_and_size(df: DataFrame, size: Column) -> tuple[int, int]:
    return tuple(df.agg(count("*"), zeroifnull(F.sum(size))).first())


def _hash_bucket(key: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _shards(batches: Iterator[pa.RecordBatch], shard_values: int) -> Iterator[pa.Table]:
    """Yield shards of at most ``shard_values`` padded matrix entries, or single oversized rows."""
    buffered, n_values = [], 0
    for batch in batches:
        buffered.append(batch)
        n_values += len(batch["codes"].flatten()) + len(batch)
        if n_values >= 2 * shard_values:
            *full_shards, remainder = _shard_by_width(buffered, shard_values)
            yield from full_shards
            buffered = remainder.to_batches()
            n_values = len(pc.list_flatten(remainder["codes"]))
    if buffered:
        yield from _shard_by_width(buffered, shard_values)


def _shard_by_width(
    batches: list[pa.RecordBatch], shard_values: int
) -> Iterator[pa.Table]:
    """Shard vectors longest first, so one long vector does not force padding on many short ones."""
    rows = pa.Table.from_batches(batches)
    lengths = pc.list_value_length(rows["codes"]).to_numpy()
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        stop = start + max(shard_values // max(int(lengths[order[start]]), 1), 1)
        yield rows.take(order[start:stop])
        start = stop


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    vectors = pc.list_slice(vectors, 0, max(width, 1))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, 1)), np.int64)
    flat_indices = concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.flat[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


def _search_shards(
    shards: pa.Table, block: pa.Table, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of each shard for every query in the block."""
    for queries in _shards(block.to_batches(), SHARD_VALUES):
        query_ids = queries["vec_id"].to_numpy()
        width = pc.max(pc.list_value_length(queries["codes"])).as_py()
        weights = _to_padded_matrix(queries["codes"], width)
        for shard in shards.to_struct_array() if len(shards) else ():
            ids, floors = (shard[name].values.to_numpy() for name in ("ids", "floors"))
            shape = shard["n_digits"].as_py(), len(floors), math.ceil(len(ids) / 64)
            bitmaps = np.frombuffer(shard["bitmaps"].as_py(), WORD_DTYPE).reshape(shape)
            slices = Slices(floors[:width], bitmaps[:, :width])
            self_rows = ids.searchsorted(query_ids)
            excluded = np.where(
                skip_own & (ids.take(self_rows, mode="clip") == query_ids),
                self_rows,
                -1,
            )
            hits = iter_top_k_rows(
                slices, len(ids), weights[:, : len(floors)], excluded, k
            )
            for query_rows, rows, scores in hits:
                yield pa.record_batch(
                    [query_ids[query_rows], ids[rows], scores], _HITS_SCHEMA
                )
