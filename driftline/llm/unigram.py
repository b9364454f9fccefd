"""A word unigram model with add-one smoothing, used as a baseline for stronger models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from driftline.llm.counting import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    count_keys,
    sum_weights,
)
from driftline.llm.documents import select_unique_id_texts
from driftline.llm.words import folded_words
from driftline.scratch import materialize

_WORD_KEYS = KeyExtractor(folded_words, "string", batch_bytes=1 << 21)


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, *, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score ``docs`` using the word frequencies of ``train_docs``.

    A text's tokens are its ASCII-lowercased words plus one end token. A token seen c times among N
    training tokens with vocabulary size V has probability (c + 1) / (N + V + 1). The result has
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and
    ``base_score``, the sum of the log10 probabilities.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`; every row of
    ``train_docs`` is counted. A null or empty text consists of just the end token. If
    ``train_docs`` is empty, every score is 0.
    """
    counts = materialize(count_keys(train_docs, _WORD_KEYS))
    n_end_tokens = train_docs.count()
    n_words, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    n_tokens = (n_words or 0) + n_end_tokens
    log_denominator = math.log10(n_tokens + vocab_size + bool(n_end_tokens) + 1)

    weights = counts.withColumn("weight", log10(col("count") + 1))
    sums = sum_weights(
        select_unique_id_texts(docs), _WORD_KEYS, weights, broadcast_keys=broadcast_keys
    )
    length = col("n_keys") + 1
    return sums.select(
        "doc_id",
        length.alias("n_tokens"),
        (col("n_weighed") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (col("weight") + math.log10(n_end_tokens + 1) - length * log_denominator).alias(
            "base_score"
        ),
    )
