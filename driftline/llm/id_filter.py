"""Join or filter documents by a small set of ids without shuffling the other documents' texts.

A Bloom filter of the ids is broadcast, and only possible matches go on to the exact join. Each id
sets a few bits in one 64-bit word, so the filter has at most ``BLOOM_FILTER_WORDS`` rows regardless
of the number of ids. With five million ids the false positive rate is about 1%. With far more, the
filter saturates and this degrades to a plain join, with the same result and about the same cost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

BLOOM_FILTER_WORDS = 1 << 20

_BITS_PER_ID = 4


def join_by_id(
    rows: DataFrame, few: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Inner join on ``doc_id``. ``few`` is scanned twice and should be materialized."""
    return _bloom_filter_join(rows, few, n_words, "left_semi").join(few, "doc_id")


def drop_ids(
    rows: DataFrame, few: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Anti join on ``doc_id``, keeping the columns of ``rows``. ``few`` should be materialized."""
    candidates, non_matches = (
        _bloom_filter_join(rows, few, n_words, how)
        for how in ("left_semi", "left_anti")
    )
    return non_matches.unionByName(candidates.join(few, "doc_id", "left_anti"))


def _bloom_filter_join(
    rows: DataFrame, few: DataFrame, n_words: int, how: str
) -> DataFrame:
    word, mask = _bloom_word_and_mask(few["doc_id"], n_words)
    bloom_filter = few.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    word, mask = _bloom_word_and_mask(col("doc_id"), n_words)
    might_contain = (bloom_filter["word"] == word) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def _bloom_word_and_mask(doc_id: Column, n_words: int) -> tuple[Column, Column]:
    id_hash = xxhash64(doc_id.cast("long"))
    # shiftleft uses only the lowest six bits of the shift amount, so no masking is needed.
    shifts = [
        shiftrightunsigned(id_hash, 58 - 6 * i).cast("int") for i in range(_BITS_PER_ID)
    ]
    bits = [call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts]
    return pmod(id_hash, lit(n_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)
