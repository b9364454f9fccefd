"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

See Cleary and Witten (1984) and Moffat (1990). A context seen n times with d distinct next bytes
assigns probability c / (n + d) to a byte with count c. With probability d / (n + d) it escapes to
the context without its oldest byte, where the bytes seen in the longer context are excluded.
Escaping from the empty context falls back to a uniform distribution over the remaining bytes.

The trie is a table with one row per context, so it can far exceed one machine's memory. A byte
n-gram is encoded as an integer: a leading 1, followed by the bytes from oldest to newest.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log10,
    map_from_entries,
    map_keys,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from driftline.llm.counting import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    count_keys,
    sum_weights,
)
from driftline.llm.documents import select_unique_id_texts
from driftline.llm.ragged import to_list_array, sliding_uint64, from_binary_array
from driftline.llm.words import folded_words
from driftline.operators.joins import salted_join
from driftline.scratch import materialize

MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY_SYMBOL = 0xFF
_N_SYMBOLS = 256


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model. Its ``trie`` can be saved and loaded like any other table.

    The trie has one row per ``context``, with its ``order``, the next-byte ``counts``, their
    ``mass`` (n + d), and ``escape``: the log10 of the escape probability divided by the shorter
    context's remaining probability after exclusion. With ``fold``, each text is normalised to its
    words, ASCII-lowercased and joined by single spaces.
    """

    trie: DataFrame
    order: int
    fold: bool


def train_ppm(docs_df: DataFrame, *, order: int = 4, fold: bool = False) -> PpmModel:
    """Train a model by counting each byte of ``text`` in its contexts of up to ``order`` bytes.

    Counts are not pruned, rows are not deduplicated, and null text is treated as empty. Empty input
    produces a model with a uniform distribution over bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    edges_df = (
        _explode_contexts(
            count_keys(docs_df, _byte_ngram_extractor(order, fold)), order
        )
        .groupBy("context", "order", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    nodes_df = materialize(
        edges_df.groupBy("context", "order").agg(
            map_from_entries(collect_list(struct("symbol", "count"))).alias("counts"),
            (F.sum("count") + count("*")).alias("mass"),
        )
    )
    return PpmModel(materialize(_add_escape_probabilities(nodes_df)), order, fold)


def ppm_scores(
    docs_df: DataFrame, model: PpmModel, *, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Compute the code length of each full text, including its end-of-text symbol.

    Returns ``doc_id``, ``score`` (the log10 probability), ``code_bits`` and ``bits_per_byte``,
    where the end-of-text symbol counts as one byte. ``docs_df`` follows the identity rules of
    :mod:`driftline.llm.documents`. An empty text is scored on its end-of-text symbol alone, and
    empty input returns no rows.
    """
    max_order_df = model.trie.filter(col("order") == model.order)
    known_ngrams_df = max_order_df.select(
        "context", "mass", explode("counts").alias("symbol", "count")
    ).select(
        (shiftleft("context", 8) + col("symbol")).alias("key"),
        "count",
        log10(col("count") / col("mass")).alias("weight"),
    )
    extractor = _byte_ngram_extractor(model.order, model.fold)
    totals_df = sum_weights(
        select_unique_id_texts(docs_df),
        extractor,
        known_ngrams_df,
        partial(_predict_log_probabilities, model),
        broadcast_keys,
    )
    code_bits = col("weight") * -math.log2(10)
    return totals_df.select(
        "doc_id",
        col("weight").alias("score"),
        code_bits.alias("code_bits"),
        (code_bits / col("n_keys")).alias("bits_per_byte"),
    )


def _byte_ngram_extractor(order: int, fold: bool) -> KeyExtractor:
    """Build an extractor for each byte (end-of-text included) with its ``order``-byte context."""

    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if fold:
            texts = pc.binary_join(
                to_list_array(*folded_words(texts)), pa.scalar(" ", texts.type)
            )
        data, offsets = from_binary_array(texts)
        padded = np.insert(
            data, np.concatenate([np.zeros(order, int), offsets[1:]]), _BOUNDARY_SYMBOL
        )
        ngrams = sliding_uint64(padded)[: len(padded) - order]
        ngrams >>= 8 * (7 - order)
        ngrams |= 1 << 8 * (order + 1)
        offsets = offsets + np.arange(len(offsets))
        for prefix_len in range(1, order + 1):
            # Replace context bytes that belong to preceding texts with the boundary symbol.
            indices = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
            ngrams[indices] |= (1 << 8 * (order + 1)) - (1 << 8 * prefix_len)
        return pa.array(ngrams.view(np.int64)), offsets

    return KeyExtractor(extract_ngrams, "long", batch_bytes=1 << 19)


def _ngram_suffix(ngram: Column, n_bytes: Column) -> Column:
    """Return the last ``n_bytes`` of an n-gram, in the same integer encoding."""
    leading_bit = call_function("shiftleft", lit(1).cast("long"), 8 * n_bytes)
    return ngram.bitwiseAND(leading_bit - 1) + leading_bit


def _explode_contexts(runs: DataFrame, order: int) -> DataFrame:
    """Explode each ``key`` into one row per ``order``, with its ``context`` and last ``symbol``."""
    return runs.withColumn("order", explode(lit(list(range(order + 1))))).withColumns(
        {
            "context": _ngram_suffix(shiftright("key", 8), col("order")),
            "symbol": col("key").bitwiseAND(0xFF).cast("int"),
        }
    )


def _add_escape_probabilities(nodes_df: DataFrame) -> DataFrame:
    """Add ``escape`` by joining each context to its backoff context (at most 256 rows per key)."""
    backoff_df = nodes_df.select(
        col("context").alias("link"), struct("*").alias("shorter")
    )
    suffix_link = when(
        col("order") > 0, _ngram_suffix(col("context"), col("order") - 1)
    )
    counts = col("shorter.counts")
    mass = col("shorter.mass")
    n_distinct = size("counts")
    remaining_mass = aggregate(
        map_keys("counts"), mass, lambda acc, symbol: acc - counts[symbol]
    )
    remaining_prob = coalesce(
        remaining_mass / mass, greatest(_N_SYMBOLS - n_distinct, lit(1)) / _N_SYMBOLS
    )
    escape = log10(n_distinct / col("mass") / remaining_prob).alias("escape")
    joined_df = nodes_df.withColumn("link", suffix_link).join(
        backoff_df, "link", "left"
    )
    return joined_df.select(*nodes_df.columns, escape)


def _predict_log_probabilities(model: PpmModel, runs: DataFrame) -> DataFrame:
    """Compute ``weight``, the log10 probability of each ``key``'s last byte given its context."""
    contexts_df = _explode_contexts(materialize(runs), model.order)
    joined_df = salted_join(
        contexts_df, model.trie.drop("order"), ["context"], "left", spread_by=["key"]
    )
    match_log_prob = log10(col("counts")[col("symbol")] / col("mass")).alias("match")
    steps = sort_array(collect_list(struct("order", match_log_prob, "escape")))
    # Shortest context first: a match resets the accumulator; any other node adds its escape term.
    weight = aggregate(
        steps,
        lit(-math.log10(_N_SYMBOLS)),
        lambda acc, step: coalesce(step["match"], acc + step["escape"], acc),
    )
    return joined_df.groupBy("key").agg(weight.alias("weight"))
