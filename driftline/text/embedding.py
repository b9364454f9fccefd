"""Compute document embeddings. An embedder is saved alongside the classifier that uses it."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)

from driftline.scratch import materialize
from driftline.sources import files
from driftline.text.encoders import (
    SpanEncoder,
    TransformerEncoder,
    WordVectorEncoder,
    load_onnx_encoder,
)
from driftline.text.features import token_features
from driftline.text.spans import encode_and_pool, split_into_spans
from driftline.text.vectors import VECTORS_SCHEMA, WordVectors

_SETTINGS_FILE = "settings.json"
_VECTORS_TABLE = "word_vectors"
_TRANSFORMER_FOLDER = "transformer"


@dataclass(frozen=True, eq=False)
class Embedder:
    """Embeds documents by mean-pooling span encodings, or word vectors if there is no ``encoder``.

    If ``features`` is set to "exact" or "hashed", the vectors are keyed by token feature name and
    the embedding is their sum.
    """

    vectors: WordVectors | None = None
    encoder: SpanEncoder | None = None
    features: str | None = None

    @classmethod
    def of_vector_spans(cls, vectors: WordVectors) -> "Embedder":
        """Create an embedder that encodes spans with word vectors."""
        return cls(vectors, WordVectorEncoder(vectors))

    @classmethod
    def of_transformer(cls, spark: SparkSession, folder: str) -> "Embedder":
        """Create an embedder that encodes spans with the pretrained transformer in ``folder``."""
        return cls(None, load_onnx_encoder(spark, folder))

    @property
    def dimensions(self) -> int:
        """The number of embedding dimensions."""
        return (self.encoder or self.vectors).dimensions

    def with_vectors(self, vectors: WordVectors) -> "Embedder":
        """Return a copy that uses ``vectors`` with the same pooling strategy."""
        return replace(
            self, vectors=vectors, encoder=self.encoder and WordVectorEncoder(vectors)
        )

    def embed(self, documents: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
        """Add an ``embedding`` computed from ``tokens``, or a zero vector if there are no tokens.

        Word vector averaging also adds ``n_known``, the number of tokens averaged. If
        ``id_columns`` is empty, a temporary row id is generated; broadcast lookups do not need one.
        """
        if not id_columns and (self.encoder or not self.vectors.fits_broadcast):
            with_row_ids = documents.withColumn("_row", monotonically_increasing_id())
            return self.embed(materialize(with_row_ids), ["_row"]).drop("_row")
        if self.features:
            feature_names = token_features(
                col("tokens"), hashed=self.features == "hashed"
            )
            with_features = documents.withColumns(
                {"_tokens": "tokens", "tokens": feature_names}
            )
            summed = self.vectors.with_sums(with_features, id_columns).withColumn(
                "tokens", col("_tokens")
            )
            return summed.select(
                *documents.columns, col("vector_sum").alias("embedding")
            )
        if not self.encoder:
            return self.vectors.with_means(documents, id_columns)
        pooled = encode_and_pool(split_into_spans(documents), self.encoder, id_columns)
        embedding = coalesce("embedding", array_repeat(lit(0.0), self.dimensions))
        joined = documents.join(pooled, list(id_columns), "left")
        return joined.select(*documents.columns, embedding.alias("embedding"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a self-contained copy of the word vectors or transformer to ``folder``."""
        settings = {"dimensions": self.dimensions, "by_span": bool(self.encoder)}
        if self.vectors:
            self.vectors.table.write.parquet(f"{folder}/{_VECTORS_TABLE}")
            settings["features"] = self.features
        elif isinstance(self.encoder, TransformerEncoder):
            self.encoder.copy_to(f"{folder}/{_TRANSFORMER_FOLDER}")
            settings["max_pieces"] = self.encoder.max_pieces
        else:
            raise ValueError(
                "only word vectors and transformers in ONNX form can be stored"
            )
        files.write_text(spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Embedder":
        """Load an embedder written by :meth:`save`. Version 0.2 saved only a transformer's path."""
        settings = json.loads(files.read_text(spark, f"{folder}/{_SETTINGS_FILE}"))
        if settings.get("transformer_dir"):
            return cls.of_transformer(spark, settings["transformer_dir"])
        if "max_pieces" in settings:
            shape = settings["max_pieces"], settings["dimensions"]
            return cls(
                None,
                TransformerEncoder(spark, f"{folder}/{_TRANSFORMER_FOLDER}", *shape),
            )
        df = spark.read.schema(VECTORS_SCHEMA).parquet(f"{folder}/{_VECTORS_TABLE}")
        vectors = WordVectors(df, settings["dimensions"])
        if settings["by_span"]:
            return cls.of_vector_spans(vectors)
        return cls(vectors, features=settings.get("features"))
