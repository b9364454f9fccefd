"""Bottom-k sketches of word shingles, following Broder (1997) and Beyer et al. (2007).

A sketch is an ascending ``array<long>`` of a text's k smallest shingle hashes. The k smallest
values across several sketches form the sketch of their union, so fragments, documents and entire
sources can all be compared the same way. A sketch with fewer than k values holds the complete set
and gives exact metrics; otherwise the standard error is at most about 1 / sqrt(k). Use the same k
for all sketches.

The column expressions are deterministic, return one result per row, and leave other columns
unchanged.
"""

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    element_at,
    explode_outer,
    least,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from driftline.llm.batches import byte_slices
from driftline.llm.documents import null_to_empty
from driftline.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from driftline.llm.words import build_shingle_sets

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = 2.0**63


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of a full text, ignoring ASCII case and whitespace differences.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank
    texts produce an empty sketch.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, shingle_words)
        sizes = np.minimum(np.diff(offsets), k)
        smallest_hashes = hashes[concat_ranges(offsets[:-1], sizes)] >> 1
        return to_list_array(smallest_hashes.view(np.int64), lengths_to_offsets(sizes))

    @arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_batch(texts[row_slice]) for row_slice in byte_slices(texts)]
        )

    return bottom_k(null_to_empty(text))


def merge(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, treating null sketches as empty.

    Each partition keeps only k values per key before the final shuffle, so groups can be any size.
    """
    hashes = df.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
    )
    ranked = hashes.select(struct("*").alias("row"), rank.alias("place"))
    smallest_hashes = ranked.filter(col("place") <= k).select("row.*")
    return smallest_hashes.groupBy(*keys).agg(
        sort_array(collect_list("sketch")).alias("sketch")
    )


def distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    estimate = (k - 1) * _HASH_RANGE / (array_max(sketch) + 1.0)
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(estimate)


def estimate_jaccard(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketched sets, or return 1 if both are empty."""
    return coalesce(_estimate_overlap(array_union(a, b), a, b, k), lit(1.0))


def estimate_containment(
    a: Column | str, b: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``a`` contained in ``b``, or return 1 if ``a`` is empty.

    Returns null if ``a`` is so much smaller than ``b`` that none of its hashes can be compared.
    """
    return when(size(a) == 0, 1.0).otherwise(_estimate_overlap(a, a, b, k))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per value."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def compare_texts(
    df: DataFrame, text: str, other_columns: Mapping[str, str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Compare each row's ``text`` column with ``other_columns``, a mapping of name to text column.

    Adds ``fingerprint`` and ``distinct_shingles`` for ``text``. For each name, also adds
    ``<name>_fingerprint``, ``near_<name>`` (Jaccard similarity) and ``contained_in_<name>``.
    Existing columns with these names are overwritten.
    """
    sketches = array(
        *[build_sketch(column, k) for column in (text, *other_columns.values())]
    )
    temp_column = f"sketches_{uuid.uuid4().hex}"
    text_sketch = col(temp_column)[0]
    metrics = {
        "fingerprint": sketch_to_hex(text_sketch),
        "distinct_shingles": distinct_shingles(text_sketch, k),
    }
    for index, name in enumerate(other_columns, 1):
        other_sketch = col(temp_column)[index]
        metrics[f"{name}_fingerprint"] = sketch_to_hex(other_sketch)
        metrics[f"near_{name}"] = estimate_jaccard(text_sketch, other_sketch, k)
        metrics[f"contained_in_{name}"] = estimate_containment(
            text_sketch, other_sketch, k
        )
    return df.withColumn(temp_column, sketches).withColumns(metrics).drop(temp_column)


def _estimate_overlap(
    reference: Column | str, a: Column | str, b: Column | str, k: int
) -> Column:
    """Estimate the size of the intersection of ``a`` and ``b`` as a fraction of ``reference``.

    Only hashes up to the lower of the two sketches' cutoffs are counted, because both sketches are
    complete in that range.
    """
    cutoffs = [when(size(sketch) >= k, element_at(sketch, -1)) for sketch in (a, b)]
    cutoff = least(*cutoffs, lit(np.iinfo(np.int64).max))

    def count_within_cutoff(hashes: Column | str) -> Column:
        return size(F.filter(hashes, lambda value: value <= cutoff))

    return try_divide(
        count_within_cutoff(array_intersect(a, b)), count_within_cutoff(reference)
    )
