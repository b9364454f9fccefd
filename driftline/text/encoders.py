"""Frozen models that encode token spans as vectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import PurePosixPath
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size, transform

from driftline.scratch import new_scratch_path
from driftline.sources import files
from driftline.text.batches import matrix_to_lists
from driftline.text.vectors import WordVectors

# Maps a batch of spans (token lists) to a matrix with one row per span.
EncodeBatch = Callable[[list[list[str]]], np.ndarray]


class SpanEncoder(Protocol):
    """Encodes a span's ``tokens`` as a vector of length ``dimensions``."""

    dimensions: int

    def encode(self, spans: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return each span's ``encoding`` with the ``id_columns`` that identify it."""


@dataclass(frozen=True)
class WordVectorEncoder:
    """Encodes a span as the mean of its word vectors. Unknown tokens count as zero vectors."""

    vectors: WordVectors

    @property
    def dimensions(self) -> int:
        return self.vectors.dimensions

    def encode(self, spans: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        encoding = transform("vector_sum", lambda total: total / size("tokens"))
        return self.vectors.with_sums(spans, id_columns).select(
            *id_columns, encoding.alias("encoding")
        )


@dataclass(frozen=True)
class ModelEncoder:
    """Runs a user-supplied model on the executors. ``load`` is called once per task."""

    load: Callable[[], EncodeBatch]
    dimensions: int
    batch_size: int = 64

    def encode(self, spans: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        @arrow_udf("array<double>")
        def encode_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for batch in batches:
                # Batch spans of similar length together to reduce padding overhead.
                order = np.argsort(batch.value_lengths().to_numpy(), kind="stable")
                encodings = np.empty((len(batch), self.dimensions))
                for start in range(0, len(batch), self.batch_size):
                    indices = order[start : start + self.batch_size]
                    encodings[indices] = model(batch.take(indices).to_pylist())
                yield matrix_to_lists(encodings)

        return spans.select(*id_columns, encode_spans("tokens").alias("encoding"))


class TransformerEncoder:
    """A pretrained transformer, exported into a folder as ``model.onnx`` and ``tokenizer.json``.

    A span's encoding is the mean of the model's first output over its word pieces. A span of more
    than ``max_pieces`` is run in several windows, so nothing is cut off.

    On first use the folder is copied to the scratch space, from where Spark takes it to every
    executor; these need ``onnxruntime`` and ``tokenizers``. So folders may have equal names, and
    changing or removing one afterwards affects nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pieces: int,
        dimensions: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self.max_pieces = max_pieces
        self.dimensions = dimensions or self._load()([["."]]).shape[1]

    def encode(self, spans: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        return ModelEncoder(self._load, self.dimensions).encode(spans, id_columns)

    def copy_to(self, folder: str) -> None:
        """Copy the transformer's files to a new folder."""
        files.copy(self._spark, self._folder, folder)

    @cached_property
    def _load(self) -> Callable[[], EncodeBatch]:
        self.copy_to(snapshot := new_scratch_path(self._spark, "transformer"))
        self._folder = snapshot
        self._spark.sparkContext.addFile(snapshot, recursive=True)
        return partial(_load_transformer, PurePosixPath(snapshot).name, self.max_pieces)


def load_onnx_encoder(
    spark: SparkSession, folder: str, max_pieces: int = 512
) -> TransformerEncoder:
    """Load the transformer in ``folder``, running it once to infer its output dimensions."""
    return TransformerEncoder(spark, folder, max_pieces)


def _load_transformer(name: str, max_pieces: int) -> EncodeBatch:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(SparkFiles.get(f"{name}/model.onnx"), options)
    tokenizer = Tokenizer.from_file(SparkFiles.get(f"{name}/tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_pieces)

    def encode(spans: list[list[str]]) -> np.ndarray:
        tokenized = [tokenizer.encode(" ".join(tokens)) for tokens in spans]
        windows = [
            (i, w.ids)
            for i, enc in enumerate(tokenized)
            for w in (enc, *enc.overflowing)
        ]
        span_indices, token_ids = map(list, zip(*windows, strict=True))
        lengths = np.array(list(map(len, token_ids)))
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        padded = np.zeros(mask.shape, np.int64)
        padded[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": padded,
            "attention_mask": mask * 1,
            "token_type_ids": padded * 0,
        }
        states = model.run(
            None, {arg.name: inputs[arg.name] for arg in model.get_inputs()}
        )[0]
        sums = np.zeros((len(spans), states.shape[-1]))
        np.add.at(
            sums, span_indices, states.sum(axis=1, where=mask[..., None], dtype=float)
        )
        return sums / np.maximum(np.bincount(span_indices, lengths), 1)[:, None]

    return encode
