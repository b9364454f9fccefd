"""Save, load, combine and score trained text classifiers.

Each label's weights take about 0.5 MB regardless of corpus size. The number of labels is unbounded,
so weights are loaded, broadcast and written in blocks of limited size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, zeroifnull

from driftline.functions.tokens import tokenize
from driftline.scratch import materialize
from driftline.sources import files
from driftline.text.batches import (
    Entries,
    matrix_to_lists,
    lists_to_matrix,
    parent_row_indices,
)
from driftline.text.embedding import Embedder
from driftline.text.features import N_BUCKETS, with_buckets
from driftline.text.logistic import sigmoid

LABELS_PER_BLOCK = 128

_SCHEMA = """label_no int, label_name string, intercept double,
    buckets array<int>, bucket_weights array<double>, embedding_weights array<double>"""

# The leading underscore makes Parquet readers skip this folder when loading the weights.
_EMBEDDER_FOLDER = "_embedder"


@dataclass(frozen=True, eq=False)
class Weights:
    """Logistic regression weights for a block of labels.

    Attributes:
        intercepts: One intercept per label.
        buckets: One weight per label and hash bucket. Empty if token features are not used.
        embedding: One weight per label and ``embedding`` dimension. Empty if the model does not
            use embeddings.
    """

    intercepts: np.ndarray
    buckets: np.ndarray
    embedding: np.ndarray

    def __len__(self) -> int:
        return len(self.intercepts)

    def scores(self, documents: DataFrame) -> Column:
        """Return a column of this block's scores, computed from ``buckets`` and ``embedding``."""
        if self.embedding.size and "embedding" not in documents.columns:
            raise ValueError("this classifier needs the `embedding` of every document")
        sc = documents.sparkSession.sparkContext
        broadcast_weights = sc.broadcast(
            (self.intercepts, self.buckets, self.embedding)
        )

        @arrow_udf("array<double>")
        def score_batch(buckets: pa.Array, embeddings: pa.Array) -> pa.Array:
            intercepts, bucket_weights, embedding_weights = broadcast_weights.value
            rows, cols, values = Entries.of(buckets)
            margins = intercepts + np.matvec(
                embedding_weights, lists_to_matrix(embeddings)
            )
            for label_no, weights in enumerate(bucket_weights):
                margins[:, label_no] += np.bincount(
                    rows, weights[cols] * values, len(buckets)
                )
            return matrix_to_lists(sigmoid(margins))

        buckets = col("buckets") if self.buckets.shape[1] else F.array()
        embedding = col("embedding") if self.embedding.shape[1] else F.array()
        return score_batch(buckets.cast("array<int>"), embedding.cast("array<double>"))


@dataclass(frozen=True, eq=False)
class Classifier:
    """A multi-label classifier with an independent logistic regression model per label.

    Attributes:
        labels: Label names, in the same order as the scores.
        blocks: Weight loaders in label order, each covering at most ``LABELS_PER_BLOCK`` labels.
        embedder: Computes the ``embedding`` column, if the model uses one.
    """

    labels: tuple[str, ...]
    blocks: Sequence[Callable[[], Weights]]
    embedder: Embedder | None = None

    @classmethod
    def of(cls, labels: Sequence[str], weights: Weights) -> "Classifier":
        """Create a classifier from a single in-memory weight block."""
        return cls(tuple(labels), [lambda: weights])

    @classmethod
    def of_margins(
        cls, labels: Sequence[str], intercepts: np.ndarray, embedder: Embedder
    ) -> "Classifier":
        """Create a classifier whose embedding holds each label's margin before the intercept."""

        def build_block(start: int) -> Weights:
            bias = intercepts[start : start + LABELS_PER_BLOCK]
            return Weights(
                bias, np.zeros((len(bias), 0)), np.eye(len(bias), len(labels), start)
            )

        starts = range(0, max(len(labels), 1), LABELS_PER_BLOCK)
        return cls(
            tuple(labels), [partial(build_block, start) for start in starts], embedder
        )

    @classmethod
    def combine(cls, models: Mapping[str, "Classifier"]) -> "Classifier":
        """Merge classifiers that share the same features, naming the labels ``name/label``.

        Use :mod:`driftline.text.annotator` to combine models with different features.
        """
        embedders = {model.embedder for model in models.values()} - {None}
        if len(embedders) > 1:
            raise ValueError(
                "classifiers with different embeddings cannot share a pass"
            )
        labels = [
            f"{name}/{label}"
            for name, model in models.items()
            for label in model.labels
        ]
        blocks = [block for model in models.values() for block in model.blocks]
        return cls(tuple(labels), blocks, *embedders)

    @cached_property
    def uses_buckets(self) -> bool:
        """Whether any label has weights for hashed token features."""
        return any(block.buckets.size for block in self.weights())

    def narrowed(self) -> "Classifier":
        """Return a smaller equivalent model if the word vectors are too large to broadcast.

        The model is linear in the vectors, so each can be projected in advance to its contribution
        to every label's margin. With 12 labels, a 300-dimensional vector shrinks to 12 dimensions.
        """
        vectors = self.embedder and self.embedder.vectors
        if (
            not vectors
            or not 0 < len(self.labels) < vectors.dimensions
            or vectors.fits_broadcast
        ):
            return self
        stacked = _stack_weights(list(self.weights()))
        projected = stacked.intercepts, stacked.buckets, np.eye(len(stacked))
        blocks = [
            partial(
                Weights,
                *[array[start : start + LABELS_PER_BLOCK] for array in projected],
            )
            for start in range(0, len(stacked), LABELS_PER_BLOCK)
        ]
        embedder = self.embedder.with_vectors(vectors.projected(stacked.embedding))
        return Classifier(self.labels, blocks, embedder)

    def weights(self) -> Iterator[Weights]:
        """Yield the weight blocks in order, merging small adjacent blocks."""
        pending = []
        for block in (load() for load in self.blocks):
            if pending and sum(map(len, pending)) + len(block) > LABELS_PER_BLOCK:
                yield _stack_weights(pending)
                pending = []
            pending.append(block)
        yield _stack_weights(pending)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table with one row per label, saving any embedder in a subfolder."""
        start = 0
        for block in self.weights():
            table = _weights_to_table(
                block, start, self.labels[start : start + len(block)]
            )
            mode = "append" if start else "errorifexists"
            spark.createDataFrame(table, _SCHEMA).write.parquet(path, mode)
            start += len(block)
        if self.embedder:
            self.embedder.save(spark, f"{path}/{_EMBEDDER_FOLDER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved model. If it has multiple blocks, they are read lazily."""
        model_df = spark.read.schema(_SCHEMA).parquet(path)
        folder = f"{path}/{_EMBEDDER_FOLDER}"
        embedder = Embedder.load(spark, folder) if files.exists(spark, folder) else None

        def read_block(start: int) -> pa.Table:
            in_block = zeroifnull("label_no").between(
                start, start + LABELS_PER_BLOCK - 1
            )
            return model_df.filter(in_block).toArrow().sort_by("label_no")

        first_block = read_block(0)
        if first_block["buckets"].null_count:
            raise ValueError(f"{path} does not hold a classifier of this version")
        if len(first_block) < LABELS_PER_BLOCK:
            return cls(
                tuple(first_block["label_name"].to_pylist()),
                [partial(_weights_from_table, first_block)],
                embedder,
            )
        labels = [
            name
            for _, name in sorted(model_df.select("label_no", "label_name").collect())
        ]
        starts = range(0, len(labels), LABELS_PER_BLOCK)
        blocks = [
            lambda start=start: _weights_from_table(read_block(start))
            for start in starts
        ]
        return cls(tuple(labels), blocks, embedder)

    def score_texts(self, texts: DataFrame) -> DataFrame:
        """Add ``scores`` between 0 and 1, computed on the full text in ``txt``."""
        scored = self.score_tokens(
            texts.drop("buckets").withColumn("tokens", tokenize("txt"))
        )
        return scored.select(*texts.columns, "scores")

    def score_tokens(self, documents: DataFrame) -> DataFrame:
        """Add feature columns and ``scores`` from ``tokens``, reusing ``buckets`` if present."""
        model = self.narrowed()
        embedded = model.embedder.embed(documents) if model.embedder else documents
        has_buckets = "buckets" in documents.columns
        return model.score(embedded if has_buckets else with_buckets(embedded))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``scores`` to documents that already have the required ``buckets`` and ``embedding``.

        Each weight block is scored in a separate pass, so no task holds more than one in memory.
        """
        blocks = self.weights()
        scored = documents.withColumn("scores", next(blocks).scores(documents))
        for block in blocks:
            scored = materialize(scored)
            scored = scored.withColumn("scores", concat("scores", block.scores(scored)))
        return scored


def _stack_weights(blocks: Sequence[Weights]) -> Weights:
    """Stack weight blocks vertically, filling missing weights with zeros."""

    def pad_and_stack(matrices: Sequence[np.ndarray]) -> np.ndarray:
        width = max(matrix.shape[1] for matrix in matrices)
        return np.vstack([m if m.size else np.zeros((len(m), width)) for m in matrices])

    return Weights(
        np.concatenate([block.intercepts for block in blocks]),
        pad_and_stack([block.buckets for block in blocks]),
        pad_and_stack([block.embedding for block in blocks]),
    )


def _weights_to_table(block: Weights, start: int, labels: Sequence[str]) -> pa.Table:
    """Convert a block to an Arrow table matching ``_SCHEMA``, omitting zero-weight buckets."""
    rows, buckets = np.nonzero(block.buckets)
    offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    return pa.table(
        {
            "label_no": pa.array(range(start, start + len(block)), pa.int32()),
            "label_name": pa.array(labels, pa.string()),
            "intercept": block.intercepts,
            "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
            "bucket_weights": pa.ListArray.from_arrays(
                offsets, block.buckets[rows, buckets]
            ),
            "embedding_weights": matrix_to_lists(block.embedding),
        }
    )


def _weights_from_table(table: pa.Table) -> Weights:
    buckets, values, embedding = (
        table[name].combine_chunks() for name in table.column_names[3:]
    )
    bucket_weights = np.zeros((len(table), N_BUCKETS if len(buckets.flatten()) else 0))
    bucket_weights[parent_row_indices(buckets), buckets.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )
    widths = embedding.value_lengths().to_numpy()
    embedding_weights = np.zeros((len(table), widths.max(initial=0)))
    embedding_weights[widths > 0] = lists_to_matrix(embedding.filter(widths > 0))
    return Weights(table["intercept"].to_numpy(), bucket_weights, embedding_weights)
