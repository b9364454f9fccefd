"""Split a skewed group of documents by prefix filtering, without separating any similar pair.

Shingles are ordered from rarest to most frequent (Xiao et al., WWW 2008). Those that precede two
documents' first shared shingle are in their union but not their intersection. A document's prefix
ratio is the number of those shingles divided by the number remaining, so for a similarity of t the
two ratios sum to at most 1 / t - 1. Pages that only share a template exceed this bound before
reaching the template's shingles, and are therefore matched only with their own duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from driftline.llm.batches import split_batches_by_bytes
from driftline.llm.components import connected_components
from driftline.llm.ragged import offsets_to_segment_ids
from driftline.llm.words import build_shingle_sets
from driftline.operators.joins import salted_join
from driftline.scratch import materialize, scratch_scope

# Prevents a rounding error from separating a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

_SHINGLE_SCHEMA = "hash long, doc_id long, size long"


def split_skewed_group(
    texts_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Assign a ``group`` and its ``pivot`` to each ``doc_id`` that may be similar to another.

    Documents with a Jaccard similarity of at least ``threshold`` end up in the same group. Pairs
    are never enumerated: all candidates for a shingle link to its *hub*, the document with the
    lowest prefix ratio at that shingle. The pivot is the hub with the highest in-degree, so it is
    likely to be similar to most of its group.
    """
    with scratch_scope(texts_df.sparkSession) as keep:
        edges_df = materialize(
            _link_to_hubs(
                texts_df, shingle_words, 1 / threshold - 1 + _ROUNDING_TOLERANCE
            )
        )
        components_df = connected_components(edges_df)
        members_df = components_df.union(
            components_df.select("root", "root").distinct()
        ).toDF("doc_id", "group")
        in_degrees_df = edges_df.groupBy(col("root").alias("doc_id")).count()
        pivot = F.max(struct("count", "doc_id"))["doc_id"].alias("pivot")
        groups = members_df.join(in_degrees_df, "doc_id", "left").groupBy("group")
        pivots_df = materialize(groups.agg(count("*").alias("size"), pivot))
        result_df = salted_join(
            members_df, pivots_df, ["group"], spread_by=["doc_id"], counted_in="size"
        )
        return keep(result_df.drop("size"))


def _link_to_hubs(
    texts_df: DataFrame, shingle_words: int, max_prefix_ratio: float
) -> DataFrame:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, offsets = build_shingle_sets(batch["text"], shingle_words)
            row_indices = offsets_to_segment_ids(offsets)
            doc_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "size": np.diff(offsets)[row_indices],
            }
            yield pa.record_batch({"hash": hashes.view(np.int64), **doc_columns})

    def join_shared_shingle_stats(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Keep rows with a shared shingle, adding the per-shingle ``count`` and ``agg_exprs``."""
        stats_df = df.groupBy("hash").agg(count("*").alias("count"), *agg_exprs)
        shared_df = materialize(stats_df.filter("count > 1"))
        return salted_join(
            df, shared_df, ["hash"], spread_by=["doc_id"], counted_in="count"
        )

    shingles_df = texts_df.select("doc_id", "text").mapInArrow(
        explode_shingles, _SHINGLE_SCHEMA
    )
    # Rank from the most frequent end: unique shingles belong first but have been filtered out.
    n_remaining = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "hash")
    )
    prefix_ratio = ((col("size") - n_remaining) / n_remaining).alias("spent")
    ranked_df = join_shared_shingle_stats(shingles_df).select(
        "hash", "doc_id", prefix_ratio
    )
    prefixes_df = materialize(ranked_df.filter(col("spent") <= max_prefix_ratio))
    with_hubs_df = join_shared_shingle_stats(
        prefixes_df, F.min(struct("spent", "doc_id")).alias("hub")
    )
    candidates_df = with_hubs_df.filter(
        col("spent") + col("hub.spent") <= max_prefix_ratio
    )
    return candidates_df.selectExpr("doc_id", "hub.doc_id as root").distinct()
