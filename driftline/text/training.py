"""Train multi-label text classifiers.

Training on tokens has two stages, in the spirit of Wang and Manning, "Baselines and Bigrams", ACL
2012. A single aggregation counts co-occurrences of hash buckets and labels, giving each bucket a
smoothed log odds ratio. A small logistic regression per label then learns coefficients for the
summed ratios of each hash table and for the embedding. Both stages are linear, so they can be
combined into one weight per bucket.

There is no sampling or random initialisation, so the model is independent of row order and
cluster size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, explode

from driftline.scratch import new_scratch_path, temporary_table
from driftline.text.batches import (
    PACKED_SCHEMA,
    Entries,
    matrix_to_lists,
    lists_to_matrix,
    pack_batches,
)
from driftline.text.classifier import LABELS_PER_BLOCK, Classifier, Weights
from driftline.text.embedding import Embedder
from driftline.text.features import HASH_TABLES, N_BUCKETS
from driftline.text.logistic import LogisticProblem, fit_logistic

# Second-stage L2 penalty: a floor plus a term inversely proportional to the corpus size.
_L2_FLOOR, _L2_PER_DOCUMENT = 1e-4, 0.25

# Candidates are evaluated on held-out documents, where tighter convergence has no visible effect.
CANDIDATE_TOLERANCE = 1e-3

# Training broadcasts twice as many bytes per label as scoring does.
_LABELS_PER_FIT = LABELS_PER_BLOCK // 2


@dataclass(frozen=True)
class CandidateConfig:
    """Hyperparameters of a candidate model.

    Attributes:
        use_context: Whether to use token n-gram features.
        use_vectors: Whether to use the ``embedding``, such as pooled word vectors.
        smoothing: Pseudo-count added to each bucket, split according to the label prior. Higher
            values shrink the ratios of rare buckets more strongly.
    """

    use_context: bool = True
    use_vectors: bool = False
    smoothing: float = 16.0


DEFAULT_CANDIDATE_CONFIGS = tuple(
    CandidateConfig(use_context=use_context, smoothing=smoothing)
    for use_context in (False, True)
    for smoothing in (4.0, 64.0)
)


def train_on_tokens(
    train: DataFrame,
    labels: Sequence[str],
    settings: Sequence[CandidateConfig] = DEFAULT_CANDIDATE_CONFIGS,
    embedder: Embedder | None = None,
) -> list[Classifier]:
    """Train one classifier per config. All configs and all labels in a block share each pass.

    ``train`` has ``targets``, ``buckets`` and, if an ``embedder`` is given, its ``embedding``. It
    is scanned twice per block.
    """
    fit_block = partial(
        _fit_token_models, settings, embedder.dimensions if embedder else 0
    )
    embedders = [embedder if config.use_vectors else None for config in settings]
    return _train_in_blocks(train, labels, fit_block, embedders)


def train_on_embeddings(
    train: DataFrame,
    labels: Sequence[str],
    embedder: Embedder,
    penalties: Sequence[float],
    tolerance: float = 1e-10,
) -> list[Classifier]:
    """Train a one-vs-rest logistic classifier per L2 penalty, using only the ``embedding``."""
    feature_indices = range(embedder.dimensions)

    def fit_block(block_df: DataFrame, n_labels: int) -> list[Weights]:
        problems = [
            LogisticProblem(i, feature_indices, l2)
            for l2 in penalties
            for i in range(n_labels)
        ]
        solutions = fit_logistic(
            block_df.withColumnRenamed("embedding", "features"), problems, tolerance
        )
        return [
            Weights(coefs[:, -1], np.zeros((n_labels, 0)), coefs[:, :-1])
            for coefs in np.reshape(
                solutions, (len(penalties), n_labels, len(feature_indices) + 1)
            )
        ]

    return _train_in_blocks(train, labels, fit_block, [embedder] * len(penalties))


def _train_in_blocks(
    train: DataFrame,
    labels: Sequence[str],
    fit_block: Callable[[DataFrame, int], list[Weights]],
    embedders: Sequence[Embedder | None],
) -> list[Classifier]:
    """Fit candidates one label block at a time, spilling to scratch tables if there are several."""
    spark = train.sparkSession
    blocks_by_candidate = [[] for _ in embedders]
    for start in range(0, max(len(labels), 1), _LABELS_PER_FIT):
        block_labels = labels[start : start + _LABELS_PER_FIT]
        block_df = train.withColumn(
            "targets", F.slice("targets", start + 1, len(block_labels))
        )
        for blocks, weights in zip(
            blocks_by_candidate, fit_block(block_df, len(block_labels)), strict=True
        ):
            block_model = Classifier.of(block_labels, weights)
            if len(block_labels) < len(labels):
                block_model.save(spark, path := new_scratch_path(spark, "labels"))
                blocks.append(partial(_load_block_weights, spark, path))
            else:
                blocks.extend(block_model.blocks)
    return [
        Classifier(tuple(labels), *args)
        for args in zip(blocks_by_candidate, embedders, strict=True)
    ]


def _load_block_weights(spark: SparkSession, path: str) -> Weights:
    return next(Classifier.load(spark, path).weights())


def _fit_token_models(
    settings: Sequence[CandidateConfig],
    dimensions: int,
    train: DataFrame,
    n_labels: int,
) -> list[Weights]:
    counts = _BucketCounts.of(train, n_labels)
    smoothing_values = sorted({config.smoothing for config in settings})
    shape = (len(smoothing_values), n_labels, len(HASH_TABLES))
    ratio_index_grid = np.arange(np.prod(shape)).reshape(shape)
    l2 = _L2_FLOOR + _L2_PER_DOCUMENT / max(counts.n_documents, 1)

    def get_table_indices(config: CandidateConfig) -> list[int]:
        return [
            i
            for i, name in enumerate(HASH_TABLES)
            if name != "context" or config.use_context
        ]

    def build_problem(config: CandidateConfig, label_idx: int) -> LogisticProblem:
        ratio_indices = ratio_index_grid[
            smoothing_values.index(config.smoothing),
            label_idx,
            get_table_indices(config),
        ]
        embedding_indices = ratio_index_grid.size + np.arange(
            dimensions * config.use_vectors
        )
        return LogisticProblem(label_idx, [*ratio_indices, *embedding_indices], l2)

    problems = [
        build_problem(config, label_idx)
        for config in settings
        for label_idx in range(n_labels)
    ]
    with temporary_table(
        _build_leave_one_out_features(train, counts, smoothing_values, dimensions > 0)
    ) as examples_df:
        solutions = iter(fit_logistic(examples_df, problems, CANDIDATE_TOLERANCE))

    def combine_stage_weights(config: CandidateConfig) -> Weights:
        table_indices = get_table_indices(config)
        n_params = len(table_indices) + dimensions * config.use_vectors + 1
        coefs = np.array([next(solutions) for _ in range(n_labels)]).reshape(
            n_labels, n_params
        )
        table_weights = np.zeros(shape[1:])
        table_weights[:, table_indices] = coefs[:, : len(table_indices)]
        bucket_weights = (
            counts.ratios(config.smoothing)
            * table_weights[:, _hash_table_index_by_bucket()]
        )
        return Weights(coefs[:, -1], bucket_weights, coefs[:, len(table_indices) : -1])

    return [combine_stage_weights(config) for config in settings]


def _hash_table_index_by_bucket() -> np.ndarray:
    return np.repeat(np.arange(len(HASH_TABLES)), list(HASH_TABLES.values()))


@dataclass(frozen=True)
class _BucketCounts:
    """Document frequency of each hash bucket, overall and per label."""

    n_documents: int
    label_shares: np.ndarray
    totals: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(cls, train: DataFrame, n_labels: int) -> "_BucketCounts":
        """Count in one aggregation, collecting at most one row per bucket for any corpus size."""
        # Append a sentinel bucket to every document to get document counts in the same aggregation.
        bucket_col = explode(array_append("buckets", N_BUCKETS)).alias("bucket")
        label_sums = [F.sum(col("targets")[label_idx]) for label_idx in range(n_labels)]
        counts_df = (
            train.select(bucket_col, "targets")
            .groupBy("bucket")
            .agg(count("*"), *label_sums)
        )
        buckets, *columns = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        doc_freqs = np.zeros((1 + n_labels, N_BUCKETS + 1))
        doc_freqs[:, buckets] = columns
        label_priors = (doc_freqs[1:, -1:] + 0.5) / (doc_freqs[0, -1] + 1)
        return cls(
            int(doc_freqs[0, -1]), label_priors, doc_freqs[0, :-1], doc_freqs[1:, :-1]
        )

    def ratios(
        self, smoothing: float, held_out_target: int | None = None
    ) -> np.ndarray:
        """Return the smoothed log odds ratio for each label and bucket.

        If ``held_out_target`` is given, one document with that target is excluded from every count.
        """
        totals = np.maximum(self.totals - (held_out_target is not None), 0)
        positives = np.clip(self.positives - (held_out_target or 0), 0, totals)
        positive_term = np.log1p(positives / (smoothing * self.label_shares))
        return positive_term - np.log1p(
            (totals - positives) / (smoothing * (1 - self.label_shares))
        )


def _build_leave_one_out_features(
    train: DataFrame,
    counts: _BucketCounts,
    smoothing_values: Sequence[float],
    include_embedding: bool,
) -> DataFrame:
    """Build packed ``features``: ratio sums by smoothing, label and hash table, then the embedding.

    Each document is excluded from its own ratios to prevent target leakage, which would make the
    second stage overfit to rare buckets.
    """
    held_out_ratios = np.array(
        [[counts.ratios(s, target) for target in (0, 1)] for s in smoothing_values]
    )
    broadcast_ratios = train.sparkSession.sparkContext.broadcast(
        held_out_ratios.astype(np.float32)
    )
    shape = (len(smoothing_values), len(counts.positives), len(HASH_TABLES))

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, buckets, values = Entries.of(batch["buckets"])
            bin_indices = (
                row_indices * shape[-1] + _hash_table_index_by_bucket()[buckets]
            )
            sums = np.empty((len(batch), *shape))
            for label_idx, targets in enumerate(lists_to_matrix(batch["targets"]).T):
                ratio_indices = targets[row_indices] * N_BUCKETS + buckets
                for smoothing_idx, ratios in enumerate(
                    broadcast_ratios.value[:, :, label_idx]
                ):
                    terms = ratios.ravel()[ratio_indices] * values
                    sums[:, smoothing_idx, label_idx].flat = np.bincount(
                        bin_indices, terms, len(batch) * shape[-1]
                    )
            features = sums.reshape(len(batch), np.prod(shape))
            if include_embedding:
                features = np.c_[features, lists_to_matrix(batch["embedding"])]
            yield pa.record_batch(
                {"features": matrix_to_lists(features), "targets": batch["targets"]}
            )

    input_df = train.select(
        "buckets", "targets", *(["embedding"] if include_embedding else [])
    )
    return input_df.mapInArrow(
        lambda batches: pack_batches(compute_features(batches)), PACKED_SCHEMA
    )
