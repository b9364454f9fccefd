"""Tests for counting quotient filters and exact duplicate detection."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm import id_filter
from driftline.llm.exact_duplicates import exact_duplicates
from driftline.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import collect_by_doc_id, documents, make_dirty_documents


def build(counts: Counter, bits: int) -> QuotientFilter:
    return QuotientFilter.build(
        *np.array(sorted(counts.items()), int).reshape(-1, 2).T, bits
    )


def contents(found: QuotientFilter) -> list[tuple]:
    return list(zip(*found.entries(), strict=True))


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.data(), st.sampled_from([2, 6, 13, 40, 58]))
def test_filters_of_any_size_merge_losslessly(data, bits):
    multisets = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), max_size=70
    )
    counters = list(
        map(Counter, data.draw(st.lists(multisets, min_size=1, max_size=4)))
    )
    filters = [build(counts, bits) for counts in counters]
    assert list(map(contents, filters)) == [
        sorted(counts.items()) for counts in counters
    ]
    assert QuotientFilter.merge(filters, bits) == build(sum(counters, Counter()), bits)


def test_filter_uses_under_two_bytes_per_fingerprint():
    qf = build(
        Counter(np.random.default_rng(0).integers(0, 2**24, 50_000).tolist()), 24
    )
    assert len(qf.slots + qf.occupied + qf.run_ends + qf.is_digit) < 2 * 50_000


def test_groups_are_exact_with_fingerprint_collisions_and_hot_key(spark):
    texts = ["hot  text" if n % 3 == 1 else f"text {n % 9000}" for n in range(36_000)]
    first_ids = {text: n for n, text in reversed(list(enumerate(texts)))}
    group_sizes = Counter(texts)
    result_df = exact_duplicates(documents(spark, texts), remainder_bits=-8)
    assert collect_by_doc_id(result_df, "keep_id", "group_size") == {
        doc_id: (first_ids[text], group_sizes[text])
        for doc_id, text in enumerate(texts)
    }


def test_handles_dirty_rows(spark):
    actual = collect_by_doc_id(
        exact_duplicates(make_dirty_documents(spark)), "keep_id", "group_size"
    )
    assert actual == {0: (0, 2), 1: (0, 2), 2: (2, 2), 3: (3, 1), 4: (2, 2)}


@pytest.mark.parametrize(
    "n_words", [1, id_filter.BLOOM_FILTER_WORDS], ids=["saturated", "roomy"]
)
def test_joins_are_exact_for_any_bloom_filter_size(spark, n_words):
    df = spark.range(-500, 500).selectExpr(
        "id as word", "int(id) as doc_id", "0 as bits"
    )
    ids_df = spark.range(-600, 600, 3).toDF("doc_id")
    matched_df, unmatched_df = (
        join_fn(df, ids_df, n_words)
        for join_fn in (id_filter.join_by_id, id_filter.drop_ids)
    )
    assert collect_by_doc_id(matched_df, "word") == {
        n: n for n in range(-500, 500) if n % 3 == 0
    }
    assert collect_by_doc_id(unmatched_df, "word") == {
        n: n for n in range(-500, 500) if n % 3
    }
    assert unmatched_df.dtypes == df.dtypes
    n_shuffled = id_filter._bloom_filter_join(df, ids_df, n_words, "left_semi").count()
    assert n_shuffled == (1000 if n_words == 1 else 333)
