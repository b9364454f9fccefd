"""Find exact duplicates: prefilter with counting quotient filters, then compare the full texts."""

from collections.abc import Iterator
from dataclasses import asdict
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    substring,
    xxhash64,
)

from driftline.llm.documents import select_unique_id_texts
from driftline.llm.id_filter import join_by_id
from driftline.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from driftline.llm.ragged import find_run_offsets
from driftline.operators.joins import salted_join
from driftline.runtime import get_parallelism
from driftline.scratch import materialize, temporary_table

FINGERPRINTS_PER_SHARD = 1 << 20
TEXTS_PER_SALT = 1000

_BATCHES_PER_FILTER = 200
_DIGEST_BITS = 60

# Matches any whitespace run other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def exact_duplicates(docs: DataFrame, *, remainder_bits: int = 8) -> DataFrame:
    """Group documents whose texts are equal after collapsing ASCII whitespace runs to one space.

    Each document gets ``keep_id`` (the smallest id in its group), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. About one in ``2 ** remainder_bits`` unique texts has a
    fingerprint collision. These false positives cost an extra comparison; the result stays exact.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`, so a repeated row is not
    its own duplicate, and null and empty texts form one group. Empty input gives empty output.
    """
    texts = select_unique_id_texts(docs)
    normalised_text = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    digests = materialize(
        texts.select("doc_id", sha2(normalised_text, 256).alias("text_sha256"))
    )

    n_docs = digests.count()
    fingerprint_bits = min(max(n_docs.bit_length() + remainder_bits, 2), _DIGEST_BITS)
    n_shards = max(get_parallelism(docs.sparkSession), n_docs // FINGERPRINTS_PER_SHARD)
    digest_prefix = conv(substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10).cast(
        "long"
    )
    fingerprints = digests.select(
        "doc_id",
        shiftright(digest_prefix, _DIGEST_BITS - fingerprint_bits).alias("print"),
    )
    with temporary_table(
        _find_duplicate_fingerprints(
            fingerprints, max(fingerprint_bits - n_shards.bit_length(), 2)
        )
    ) as duplicates:
        candidate_ids = salted_join(
            fingerprints,
            duplicates,
            ["print"],
            spread_by=["doc_id"],
            counted_in="count",
        )
        candidates = join_by_id(texts, materialize(candidate_ids))

    groups = _group_by_exact_text(candidates.withColumn("text", normalised_text))
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each fingerprint (``print``) that occurs more than once, with its ``count``.

    The bits above the lowest ``bits`` are the shard id. Each partition builds one filter per shard
    and only the filters are shuffled, so a text with a billion copies takes one entry per filter.
    """

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_FILTER):
            values = np.concatenate([batch["print"].to_numpy() for batch in chunk])
            unique_values, counts = np.unique(values, return_counts=True)
            shards, low_bits = np.divmod(unique_values, 1 << bits)
            yield pa.RecordBatch.from_pylist(
                [
                    {"shard": shards[start]}
                    | asdict(
                        QuotientFilter.build(
                            low_bits[start:stop], counts[start:stop], bits
                        )
                    )
                    for start, stop in pairwise(find_run_offsets(shards))
                ]
            )

    def merge_filters(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter(**row) for row in rows.drop_columns("shard").to_pylist()
        ]
        low_bits, counts = QuotientFilter.merge(filters, bits).entries()
        entries = pa.table(
            {"print": shard_key[0].as_py() << bits | low_bits, "count": counts}
        )
        return entries.filter(counts > 1)

    filters = fingerprints.select("print").mapInArrow(
        build_filters, f"shard long, {FILTER_SCHEMA}"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "print long, count long"
    )


def _group_by_exact_text(candidates: DataFrame) -> DataFrame:
    """Group by full ``text`` and join each group back to its members, salting large groups."""
    group_keys = ["print", "count", "text"]
    n_salts = ceil(col("count") / TEXTS_PER_SALT)
    groups = (
        candidates.groupBy(*group_keys)
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    members = candidates.withColumn("salt", pmod(xxhash64("doc_id"), n_salts))
    return members.join(groups, ["salt", *group_keys]).select(
        "doc_id", "keep_id", "group_size"
    )
