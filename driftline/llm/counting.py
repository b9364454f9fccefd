"""Count key frequencies in a corpus and sum per-key weights for each document.

Shared by both language models, whose keys are words and byte n-grams. Key cardinality grows with
the corpus, so only the most frequent keys are broadcast and the rest use a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, inline, log2, octet_length

from driftline.llm.batches import cache_per_worker, split_batches_by_bytes
from driftline.llm.documents import null_to_empty
from driftline.llm.ragged import to_list_array, offsets_to_segment_ids, segment_sums
from driftline.llm.words import hash_strings
from driftline.operators.joins import salted_join
from driftline.scratch import materialize

MAX_BROADCAST_KEYS = 1 << 19

# Byte limits for broadcast keys, in total and per key.
# In a writing system without spaces, a single word can span a whole document.
MAX_BROADCAST_BYTES = 16 << 20
_MAX_BROADCAST_KEY_LENGTH = 256


@dataclass(frozen=True)
class KeyExtractor:
    """Defines how to split a batch of texts into keys of a Spark type, with per-text offsets."""

    of_texts: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    spark_type: str
    batch_bytes: int


def count_keys(docs: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key``, pre-aggregating every batch before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, max_bytes=extractor.batch_bytes):
            keys, _ = extractor.of_texts(batch["text"])
            yield pa.record_batch(keys.value_counts().flatten(), ["key", "count"])

    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_batches, f"key {extractor.spark_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_weights(
    texts: DataFrame,
    extractor: KeyExtractor,
    vocabulary: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame] | None = None,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_keys``, ``n_weighed`` (keys with a weight) and total ``weight`` per ``doc_id``.

    ``vocabulary`` has a ``count`` and a ``weight`` per ``key``. Up to ``broadcast_keys`` of its
    most frequent short keys are looked up map-side. The remaining keys are deduplicated per text
    and joined to ``vocabulary``. If given, ``weight_fn`` receives a DataFrame of the
    out-of-vocabulary keys and returns weights for them.
    """
    frequent = _collect_frequent_keys(vocabulary, broadcast_keys)
    partial_sums = materialize(_sum_frequent_weights(texts, extractor, frequent))
    rare_keys = partial_sums.select("doc_id", inline("rare"))
    weights = vocabulary.select("key", "weight")
    if weight_fn:
        oov_keys = rare_keys.select("key").distinct().join(weights, "key", "left_anti")
        weights = weights.unionByName(materialize(weight_fn(oov_keys)))
    joined = salted_join(rare_keys, weights, ["key"], spread_by=["doc_id"])
    terms = joined.selectExpr(
        "doc_id", "0L as n_keys", "n as n_weighed", "n * weight as weight"
    )
    return (
        terms.unionByName(partial_sums.drop("rare"))
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_keys", "n_weighed", "weight")])
    )


def _collect_frequent_keys(vocabulary: DataFrame, max_keys: int) -> pa.Table:
    """Collect the most frequent short keys that fit within the key-count and byte limits.

    The cutoff comes from a log-scale histogram of the counts, which avoids sorting the keys.
    """
    bucket = floor(4 * log2("count"))
    key_bytes = octet_length(col("key").cast("string"))
    short_keys = vocabulary.where(key_bytes <= _MAX_BROADCAST_KEY_LENGTH)
    n_keys, n_bytes, cutoff = 0, 0, -1
    for row in sorted(
        short_keys.groupBy(bucket).agg(count("*"), F.sum(key_bytes)).collect(),
        reverse=True,
    ):
        n_keys = n_keys + row[1]
        n_bytes = n_bytes + row[2]
        if n_keys > max_keys or n_bytes > MAX_BROADCAST_BYTES:
            cutoff = row[0]
            break
    return (
        short_keys.where(bucket > cutoff)
        .select("key", "weight")
        .toArrow()
        .combine_chunks()
    )


def _build_weight_lookup(frequent: pa.Table) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps keys to weights, returning NaN for keys not in the table."""

    def hash_keys(keys: pa.Array) -> np.ndarray:
        return keys.to_numpy() if pa.types.is_integer(keys.type) else hash_strings(keys)

    # On a hash collision only the first key is kept; the others are treated as rare keys.
    unique_hashes, row_indices = np.unique(
        hash_keys(frequent["key"].combine_chunks()), return_index=True
    )
    index = pd.Index(unique_hashes)
    table = frequent.take(row_indices)

    def lookup_weights(keys: pa.Array) -> np.ndarray:
        positions = index.get_indexer(hash_keys(keys))
        matches = table.take(pa.array(positions, mask=positions < 0))
        return pc.if_else(
            pc.equal(matches["key"], keys), matches["weight"], None
        ).to_numpy()

    return lookup_weights


def _sum_frequent_weights(
    texts: DataFrame, extractor: KeyExtractor, frequent: pa.Table
) -> DataFrame:
    get_lookup = cache_per_worker(texts.sparkSession, _build_weight_lookup, frequent)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, max_bytes=extractor.batch_bytes):
            keys, offsets = extractor.of_texts(batch["text"])
            encoded = keys.dictionary_encode()
            weights = get_lookup()(encoded.dictionary).take(encoded.indices.to_numpy())
            rare_indices = np.flatnonzero(np.isnan(weights))
            weights[rare_indices] = 0
            rare_offsets = np.searchsorted(rare_indices, offsets)
            rare_counts = _count_per_text(encoded.take(rare_indices), rare_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": np.diff(offsets),
                    "n_weighed": np.diff(offsets - rare_offsets),
                    "weight": segment_sums(weights, offsets),
                    "rare": rare_counts,
                }
            )

    sums_schema = "doc_id long, n_keys long, n_weighed long, weight double"
    return texts.mapInArrow(
        sum_batches,
        f"{sums_schema}, rare array<struct<key: {extractor.spark_type}, n: long>>",
    )


def _count_per_text(encoded: pa.DictionaryArray, offsets: np.ndarray) -> pa.ListArray:
    """Return each text's distinct keys with their occurrence counts."""
    n_codes = max(len(encoded.dictionary), 1)
    codes = encoded.indices.to_numpy()
    pairs, counts = np.unique(
        offsets_to_segment_ids(offsets) * n_codes + codes, return_counts=True
    )
    distinct_keys = encoded.dictionary.take(pairs % n_codes)
    entries = pa.StructArray.from_arrays([distinct_keys, counts], ["key", "n"])
    return to_list_array(
        entries, np.searchsorted(pairs, np.arange(len(offsets)) * n_codes)
    )
