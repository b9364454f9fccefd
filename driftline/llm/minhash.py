"""Find near duplicates with b-bit MinHash (Li and König, 2010), verified on full shingle sets.

Documents that share an LSH band are candidates. Candidates are compared on the lowest bits of all
their MinHash values, 64 bytes per document by default, and those that pass form candidate clusters.
Only texts in the same cluster are co-located and compared by exact Jaccard similarity. A skewed
cluster, such as pages built from one template, is first split by its rarest shingles.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, greatest, lit

from driftline.llm.batches import split_batches_by_bytes
from driftline.llm.components import connected_components
from driftline.llm.documents import select_unique_id_texts
from driftline.llm.id_filter import join_by_id
from driftline.llm.linking import PairPredicate, SimilaritySpec, link_within_groups
from driftline.llm.prefix_filter import split_skewed_group
from driftline.llm.ragged import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    segment_sums,
)
from driftline.llm.words import build_shingle_sets
from driftline.operators.joins import salted_join
from driftline.scratch import materialize, scratch_scope

# Minimum weight of a text in a block, however short it is. This bounds the number of texts per tile.
_MIN_SHINGLES = 1024

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
)


@dataclass(frozen=True, kw_only=True)
class MinHashSpec:
    """Parameters for near-duplicate matching and candidate generation.

    With the defaults, a pair exactly at the threshold shares no band about 3 times in a million,
    and it is rarer still for its estimate to be more than ``margin`` standard errors too low. The
    two block sizes bound per-task memory and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    band_rows: int = 6
    bits: int = 2
    margin: float = 5.5
    block_signatures: int = 1024
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if self.n_hashes % 64 or not 1 <= self.band_rows <= self.n_hashes:
            raise ValueError(
                "n_hashes must be a multiple of 64 and hold at least one band"
            )
        if not (
            1 <= self.bits <= 8 and 0 < self.threshold <= 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 1 to 8 bits, a threshold in (0, 1] and words in a shingle"
            )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is still compared exactly."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return self.threshold - self.margin * std_error


def near_duplicates(docs: DataFrame, spec: MinHashSpec = MinHashSpec()) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least the threshold.

    Each document gets ``n_shingles``, a ``component_id`` (the smallest id in its connected
    component), and ``kept``, which is true if that id is its own. Words are compared after ASCII
    lowercasing, and a text with fewer than ``shingle_words`` words forms a single shingle.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`. A null, empty or blank
    text has no shingles and is never linked. Empty input gives empty output.
    """
    texts_df = select_unique_id_texts(docs)
    with scratch_scope(docs.sparkSession) as keep:
        signatures_df = materialize(
            texts_df.mapInArrow(partial(_compute_signatures, spec), _SIGNATURE_SCHEMA)
        )
        unique_sets_df = materialize(_deduplicate_shingle_sets(signatures_df))
        components_df = connected_components(
            _find_verified_links(texts_df, unique_sets_df, spec)
        )
        labels_df = unique_sets_df.join(components_df, "doc_id", "left").select(
            "digest", coalesce("root", "doc_id").alias("root")
        )
        digests_df = signatures_df.select("doc_id", "n_shingles", "digest")
        component_id = coalesce("root", "doc_id")
        return keep(
            salted_join(
                digests_df, labels_df, ["digest"], "left", spread_by=["doc_id"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row per set: its minimum under each of ``n_hashes`` permutations, rehashed."""
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    values = hashes.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((n_hashes, len(offsets) - 1), np.uint64)
    for row, multiplier in zip(minhashes, seeds.astype(np.uint32) | 1, strict=True):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(minhashes.T + seeds)


def pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack signatures as (set, bit, word), where a word holds one bit from each of 64 MinHashes."""
    bit_planes = (
        minhashes.astype(np.uint8)[:, None, :]
        >> np.arange(bits, dtype=np.uint8)[:, None]
        & 1
    )
    return np.ascontiguousarray(np.packbits(bit_planes, axis=2)).view("<u8")


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity as the b-bit match rate, corrected for chance collisions."""
    _, bits, n_words = left.shape
    mismatches = left[:, 0] ^ right[:, 0]
    for bit in range(1, bits):
        mismatches |= left[:, bit] ^ right[:, bit]
    mismatch_rate = np.bitwise_count(mismatches) @ np.full(
        n_words, 1 / (64 * n_words), np.float32
    )
    return 1 - mismatch_rate / (1 - 0.5**bits)


def _compute_signatures(
    spec: MinHashSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bands = spec.n_hashes // spec.band_rows
    for batch in split_batches_by_bytes(batches, max_bytes=1 << 19):
        hashes, offsets = build_shingle_sets(batch["text"], spec.shingle_words)
        minhashes = compute_minhashes(hashes, offsets, spec.n_hashes)
        signatures = pack_low_bits(minhashes, spec.bits)
        row_offsets = np.arange(batch.num_rows + 1)
        bands = (
            minhashes[:, : n_bands * spec.band_rows]
            .reshape(-1, spec.band_rows)
            .sum(axis=1)
        )
        digests = [
            hashlib.sha256(hashes[start:stop]).digest() if stop > start else None
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "signature": to_binary_array(
                    signatures.ravel(), row_offsets * signatures[0].size
                ),
                "bands": to_list_array(bands.view(np.int64), row_offsets * n_bands),
            }
        )


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> DataFrame:
    """Keep one row per distinct shingle set, with its smallest id, so exact duplicates add no work."""
    first_values = [
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    non_empty_df = signatures_df.filter("n_shingles > 0")
    return non_empty_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )


def _find_verified_links(
    texts_df: DataFrame, unique_sets_df: DataFrame, spec: MinHashSpec
) -> DataFrame:
    buckets_df = unique_sets_df.selectExpr(
        "doc_id", "explode(bands) as `group`", "1L as weight"
    )
    estimated_similarity = SimilaritySpec(
        unique_sets_df.select("doc_id", "signature"),
        partial(_make_estimate_predicate, spec),
        spec.block_signatures,
        4 * spec.block_signatures,
        only_proposes=True,
    )
    clusters_df = connected_components(
        link_within_groups(buckets_df, estimated_similarity)
    )

    candidates_df = clusters_df.union(clusters_df.select("root", "root").distinct())
    candidates_df = materialize(
        candidates_df.join(
            unique_sets_df.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
    )
    candidate_texts_df = materialize(join_by_id(texts_df, candidates_df))

    def regroup(skewed_ids_df: DataFrame) -> DataFrame:
        skewed_texts_df = materialize(
            candidate_texts_df.join(skewed_ids_df, "doc_id", "left_semi").select(
                "doc_id", "text"
            )
        )
        return split_skewed_group(skewed_texts_df, spec.shingle_words, spec.threshold)

    weight = greatest("n_shingles", lit(_MIN_SHINGLES)).alias("weight")
    exact_similarity = SimilaritySpec(
        candidate_texts_df.select("doc_id", "signature", "text"),
        partial(_make_exact_predicate, spec),
        spec.block_shingles,
        spec.block_shingles,
        regroup=regroup,
    )
    members_df = candidate_texts_df.select("doc_id", col("root").alias("group"), weight)
    return link_within_groups(members_df, exact_similarity)


def _make_estimate_predicate(spec: MinHashSpec, batch: pa.RecordBatch) -> PairPredicate:
    words, _ = from_binary_array(batch["signature"], "<u8")
    signatures = words.reshape(batch.num_rows, spec.bits, -1)
    min_estimate = spec.least_estimate

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            estimate_similarity(signatures.take(left, 0), signatures.take(right, 0))
            >= min_estimate
        )

    return is_candidate


def _make_exact_predicate(spec: MinHashSpec, batch: pa.RecordBatch) -> PairPredicate:
    hashes, offsets = build_shingle_sets(batch["text"], spec.shingle_words)
    sizes = np.diff(offsets)
    is_candidate = _make_estimate_predicate(spec, batch)
    threshold = Fraction(spec.threshold).limit_denominator()

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros(len(left), np.int64)
        candidates = np.flatnonzero(is_candidate(left, right))
        for start, stop in pairwise(find_run_offsets(left[candidates])):
            pairs = candidates[start:stop]
            left_row = left[pairs[0]]
            right_rows = right[pairs]
            left_hashes = hashes[offsets[left_row] : offsets[left_row + 1]]
            right_hashes = hashes[concat_ranges(offsets[right_rows], sizes[right_rows])]
            is_shared = (
                left_hashes.take(
                    np.searchsorted(left_hashes, right_hashes), mode="clip"
                )
                == right_hashes
            )
            intersection[pairs] = segment_sums(
                is_shared, lengths_to_offsets(sizes[right_rows])
            )
        union = sizes[left] + sizes[right] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar
