"""Feature hashing for documents. No vocabulary is needed, so each is processed independently."""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    xxhash64,
)

from driftline.functions.strings import lower_case
from driftline.functions.tokens import (
    attribute_arrays,
    map_sliding_windows,
    ngrams,
    run_lengths,
    token_prefix,
    token_shape,
    token_suffix,
)

# Number of hash buckets for each token attribute.
ATTRIBUTE_BUCKETS = {"norm": 10_000, "prefix": 5_000, "suffix": 5_000, "shape": 5_000}

CONTEXT_SIZES = {"bigram": 2, "trigram": 3}
CONTEXT_BUCKETS = 40_000

# The classifier's feature space is the concatenation of these hash tables.
HASH_TABLES = {**ATTRIBUTE_BUCKETS, "context": CONTEXT_BUCKETS}
BUCKET_OFFSETS = dict(
    zip(HASH_TABLES, accumulate(HASH_TABLES.values(), initial=0), strict=False)
)
N_BUCKETS = sum(HASH_TABLES.values())


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct token with its count and attributes, computed once per token."""
    token = col("token")
    # With a plain explode, the optimizer adds an empty-array filter that would tokenise again.
    occurrences = documents.select(explode_outer("tokens").alias("token")).dropna()
    return (
        occurrences.groupBy("token")
        .agg(count("*").alias("n_occurrences"))
        .withColumns(
            {
                "norm": lower_case(token),
                "prefix": token_prefix(token),
                "suffix": token_suffix(token),
                "shape": token_shape(token),
            }
        )
    )


def estimate_vocabulary_sizes(
    documents: DataFrame, group_by: str, sketch_bits: int = 14
) -> DataFrame:
    """Return exact occurrence counts and approximate distinct counts per group and feature type.

    The theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact up to that many
    distinct values; above that, its standard error is under 1% with the default size.
    """
    tokens = col("tokens")
    hashes = {
        name: transform(values, lambda value: xxhash64(value))
        for name, values in attribute_arrays(tokens).items()
    } | {
        name: map_sliding_windows(tokens, size, xxhash64)
        for name, size in CONTEXT_SIZES.items()
    }
    sketch = theta_sketch_agg("hash", sketch_bits)
    return (
        documents.select(group_by, _explode_named_arrays(hashes, "feature"))
        .select(group_by, "feature", explode("values").alias("hash"))
        .groupBy(group_by, "feature")
        .agg(
            count("*").alias("n_occurrences"),
            theta_sketch_estimate(sketch).alias("n_distinct"),
        )
    )


def count_hashed_features(documents: DataFrame, id_column: str) -> DataFrame:
    """Return the sorted non-empty ``buckets`` and their ``counts`` per document and attribute."""
    sizes = create_map(
        *[lit(item) for entry in ATTRIBUTE_BUCKETS.items() for item in entry]
    )
    buckets = transform("values", lambda value: pmod(F.hash(value), "n_buckets"))
    hashed = (
        documents.select(
            id_column,
            _explode_named_arrays(attribute_arrays(col("tokens")), "attribute"),
        )
        .withColumn("n_buckets", sizes[col("attribute")])
        .withColumn("hashed", sort_array(buckets))
    )
    return hashed.select(
        id_column,
        "attribute",
        "n_buckets",
        F.size("values").alias("n_tokens"),
        F.size(array_distinct("values")).alias("n_values"),
        array_distinct("hashed").alias("buckets"),
        run_lengths(col("hashed")).alias("counts"),
    )


def count_ngrams(documents: DataFrame, id_column: str) -> DataFrame:
    """Count the occurrences of each bigram and trigram per document, without a shuffle."""
    by_size = {
        size: sort_array(ngrams(col("tokens"), size)) for size in CONTEXT_SIZES.values()
    }
    distinct = array_distinct("values")
    counts = run_lengths(col("values"))
    ngram_counts = arrays_zip(distinct.alias("gram"), counts.alias("n_occurrences"))
    return (
        documents.select(id_column, _explode_named_arrays(by_size, "gram_size"))
        .select(id_column, "gram_size", inline(ngram_counts))
        .select(id_column, "gram", "gram_size", "n_occurrences")
    )


def token_features(tokens: Column, hashed: bool = False) -> Column:
    """Return distinct features such as ``suffix:ing``, with bucket ids as values if ``hashed``."""

    def build_feature_names(attribute: str, values: Column) -> Column:
        n_buckets = ATTRIBUTE_BUCKETS[attribute]
        if hashed:
            values = transform(
                values, lambda value: pmod(F.hash(value), lit(n_buckets))
            )
        distinct = array_distinct(values).cast("array<string>")
        return transform(distinct, lambda value: concat(lit(f"{attribute}:"), value))

    return concat(
        *[build_feature_names(*entry) for entry in attribute_arrays(tokens).items()]
    )


def with_buckets(documents: DataFrame) -> DataFrame:
    """Add the distinct hash ``buckets`` for the attributes and n-grams of ``tokens``."""

    def hash_to_bucket(table: str, *values: Column) -> Column:
        return pmod(F.hash(*values), lit(HASH_TABLES[table])) + BUCKET_OFFSETS[table]

    def hash_attribute(table: str, values: Column) -> Column:
        return transform(values, lambda value: hash_to_bucket(table, value))

    attributes = attribute_arrays(col("tokens"))
    norms = col("_norms")
    attribute_buckets = [
        hash_attribute(*entry) for entry in (attributes | {"norm": norms}).items()
    ]
    ngram_buckets = [
        map_sliding_windows(norms, n, partial(hash_to_bucket, "context"))
        for n in CONTEXT_SIZES.values()
    ]
    return (
        documents.withColumn("_norms", attributes["norm"])
        .withColumn(
            "buckets", array_distinct(concat(*attribute_buckets, *ngram_buckets))
        )
        .drop("_norms")
    )


def _explode_named_arrays(arrays: Mapping[object, Column], key_column: str) -> Column:
    """Generate one row per array, with its key in ``key_column`` and the array in ``values``."""
    rows = [
        struct(lit(key).alias(key_column), array.alias("values"))
        for key, array in arrays.items()
    ]
    return inline(F.array(*rows))
