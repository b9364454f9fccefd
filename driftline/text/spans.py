"""Split documents into overlapping spans, encode the spans and pool them per document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from driftline.text.encoders import SpanEncoder
from driftline.text.vectors import divide_vector, vector_sum

# Span length, stride between spans, and the exclusive upper bound on the length of a training
# document, all in tokens.
SPAN_TOKENS = 128
SPAN_STRIDE = 96
MAX_TRAINING_TOKENS = 500


def split_into_spans(
    documents_df: DataFrame, window: int = SPAN_TOKENS, stride: int = SPAN_STRIDE
) -> DataFrame:
    """Return one row per span, with its ``span_no``, ``first_token``, ``tokens`` and ``n_tokens``.

    Spans cover the whole document, stopping at the first span that reaches its end. A document
    without tokens produces no spans.
    """
    if not 0 < stride <= window:
        raise ValueError("the stride must be positive and no longer than the window")
    last_span_no = greatest(ceil((size("tokens") - window) / stride), lit(0)).cast(
        "int"
    )
    token_slices = transform(
        sequence(lit(0), last_span_no),
        lambda i: F.slice("tokens", i * stride + 1, window),
    )
    other_cols = [name for name in documents_df.columns if name != "tokens"]
    spans_df = documents_df.select(
        *other_cols, posexplode(token_slices).alias("span_no", "tokens")
    )
    return spans_df.withColumns(
        {"first_token": col("span_no") * stride, "n_tokens": size("tokens")}
    ).filter(col("n_tokens") > 0)


def encode_and_pool(
    spans_df: DataFrame, encoder: SpanEncoder, id_cols: Sequence[str]
) -> DataFrame:
    """Encode spans and mean-pool them by ``id_cols``, returning ``n_spans`` and ``embedding``."""
    encoded_df = encoder.encode(spans_df, [*id_cols, "span_no"])
    pooled_df = encoded_df.groupBy(*id_cols).agg(
        count("*").cast("int").alias("n_spans"),
        vector_sum("encoding", encoder.dimensions).alias("embedding"),
    )
    return pooled_df.withColumn("embedding", divide_vector("embedding", col("n_spans")))
