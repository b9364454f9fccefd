"""An on-disk tokenised corpus that can be queried without decoding it.

The token ids of all documents form one stream, ordered by ascending ``doc_id`` and split into
shards at document boundaries. Each shard is a single-row, Zstandard-compressed Parquet file holding
the bit planes of its wavelet matrix and its document ids and lengths. Spark writes the files, so
any storage backend works and retried tasks leave no partial output. ``manifest.json`` is written
last and records the start offset of each partition in the stream.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id

from driftline.llm.documents import select_unique_id_texts
from driftline.llm.ragged import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)
from driftline.llm.tokens import TOKEN_ID_DTYPE, Tokenizer, encode_batches
from driftline.llm.wavelet import WaveletMatrix, build_bit_planes
from driftline.runtime import array_literal, get_parallelism
from driftline.sources import files

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long,"
    " doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def write_token_store(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    *,
    end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write a token store to a new ``path``.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never
    split. ``docs`` follows the identity rules of :mod:`driftline.llm.documents`. An empty text is
    stored as just its end id, and an empty DataFrame produces an empty store.
    """
    spark = docs.sparkSession
    encoder = tokenizer.ship(spark)
    # Range-partition before encoding, since the range bounds are sampled in a separate pass.
    texts = select_unique_id_texts(docs).repartitionByRange(
        get_parallelism(spark), "doc_id"
    )
    sorted_texts = texts.sortWithinPartitions("doc_id").withColumns(
        {"text": make_valid_utf8("text"), "part": spark_partition_id()}
    )
    shards = sorted_texts.mapInArrow(
        lambda batches: _build_shards(
            encode_batches(batches, encoder, end_id), shard_tokens
        ),
        _SHARD_SCHEMA,
    )
    writer = shards.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(f"{path}/shards", compression="zstd")

    sizes = dict(_read_shards(spark, path).groupBy("part").sum("n_tokens").collect())
    starts = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
    ]
    manifest = {"n_tokens": starts.pop(), "end_id": end_id, "part_starts": starts}
    files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map shard-local positions to stream positions, document ids and in-document offsets."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "offset": positions - self.offsets[doc_indices],
        }


class TokenStore:
    """Query a store written by :func:`write_token_store`. Each task opens one shard at a time."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        self.n_tokens: int = manifest["n_tokens"]
        self._part_starts: list[int] = manifest["part_starts"]
        starts = array_literal(self._part_starts, "long")
        start = starts[col("part")] + col("start_in_part")
        self._shards = _read_shards(spark, path).withColumn("start", start)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset in the stream and its binary ``ids``."""

        def decode_shard(shard: _Shard) -> dict:
            ids = to_binary_array(
                shard.matrix.decode().astype(TOKEN_ID_DTYPE), shard.offsets
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "ids": ids,
            }

        return self._ask(decode_shard, "doc_id long, start long, ids binary")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each requested ``token``, omitting tokens that never occur."""
        token_ids = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token) for token in token_ids]
            return {
                "token": np.array(token_ids, np.int64),
                "count": np.array(counts, np.int64),
            }

        shard_counts = self._ask(count_tokens, "token long, count long").filter(
            "count > 0"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each stream ``position`` of the token, with its ``doc_id`` and ``offset``."""
        return self._ask(
            lambda shard: shard.locate(shard.matrix.occurrences(token)),
            "position long, doc_id long, offset long",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` and its document for each ``position`` in ``[start, stop)``.

        Files from other partitions of the stream are skipped using Parquet statistics.
        """

        def read_range(shard: _Shard) -> dict:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.size
            )
            positions = np.arange(*bounds)
            return shard.locate(positions) | {"token": shard.matrix.access(positions)}

        parts = (
            bisect_right(self._part_starts, position) - 1
            for position in (start, stop - 1)
        )
        overlaps = col("part").between(*parts)
        overlaps &= (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._ask(
            read_range, "position long, doc_id long, offset long, token long", overlaps
        )

    def _ask(
        self,
        query_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(query_fn(_open_shard(row)))

        return self._shards.filter(predicate).mapInArrow(query_partition, schema)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _open_shard(row: pa.StructScalar) -> _Shard:
    planes = [plane.as_buffer() for plane in row["planes"].values]
    return _Shard(
        row["start"].as_py(),
        row["doc_ids"].values.to_numpy(),
        lengths_to_offsets(row["lengths"].values.to_numpy()),
        WaveletMatrix(planes, row["n_tokens"].as_py()),
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    for docs in _rebatch_by_shard(batches, shard_tokens):
        ids, offsets = from_binary_array(docs["ids"], TOKEN_ID_DTYPE)
        list_offsets = np.array([0, docs.num_rows])
        yield pa.record_batch(
            {
                "part": docs["part"][:1],
                "start_in_part": [start],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(docs["doc_id"], list_offsets),
                "lengths": to_list_array(np.diff(offsets), list_offsets),
                "planes": [build_bit_planes(ids)],
            }
        )
        start += len(ids)


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the documents into one batch per shard."""
    buffered, remaining_tokens = [], shard_tokens
    for batch in batches:
        _, offsets = from_binary_array(batch["ids"], TOKEN_ID_DTYPE)
        start = 0
        while offsets[-1] - offsets[start] >= remaining_tokens:
            stop = int(np.searchsorted(offsets, offsets[start] + remaining_tokens))
            shard, buffered = pa.concat_batches([*buffered, batch[start:stop]]), []
            yield shard
            start, remaining_tokens = stop, shard_tokens
        buffered.append(batch[start:])
        remaining_tokens -= offsets[-1] - offsets[start]
    if any(batch.num_rows for batch in buffered):
        yield pa.concat_batches(buffered)
