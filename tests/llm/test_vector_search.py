"""Tests comparing bit-sliced search with brute-force inner products on synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm import bit_slices, jobs
from driftline.llm.vector_search import build_index, quantise, search_top_k
from driftline.runtime import create_local_df
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    vectors: dict, query_ids, k: int, exclude_self: bool = True
) -> list[tuple]:
    codes = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    hits = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(codes[query_id], candidate, strict=False)),
                vec_id,
            )
            for vec_id, candidate in codes.items()
            if vec_id != query_id or not exclude_self
        )
        hits += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return hits


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(st.integers(0, 2**32), st.sampled_from([0, 1, 2, 9, 28, 63]), st.integers(1, 70))
def test_bit_sliced_scores_and_top_k_are_exact(seed, n_bits, k):
    rng = np.random.default_rng(seed)
    n_rows = rng.integers(1, 200)
    n_dims = rng.integers(0, 10)
    bound = 2**n_bits
    matrix, weights = (rng.integers(-bound, bound, (n, n_dims)) for n in (n_rows, 4))
    excluded = rng.integers(-1, n_rows, 4)
    batches = bit_slices.iter_top_k_rows(
        bit_slices.Slices.of(matrix), n_rows, weights, excluded, k
    )
    expected = []
    for query, products in enumerate(weights.astype(object) @ matrix.astype(object).T):
        ranked = sorted(
            (-score, row)
            for row, score in enumerate(products)
            if row != excluded[query]
        )
        expected += [
            (query, row, max(min(-neg_score, 2**63 - 1), -(2**63)))
            for neg_score, row in ranked[:k]
        ]
    assert sorted(
        hit for batch in batches for hit in zip(*batch, strict=True)
    ) == sorted(expected)


def test_search_job_returns_top_five_for_every_fiftieth_vector(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"], strict=True))
    hits_df = jobs.search_vectors(spark, sample_dir)
    assert hits_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert collect_sorted_rows(hits_df) == brute_force_search(
        vectors, [n for n in vectors if n % 50 == 0], 5
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_small_shards_lanes_and_blocks_match_brute_force_with_ties(spark, skip_own):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (300, 6)) / 256
    matrix[::3] = matrix[0]
    vectors = dict(
        zip((rng.permutation(300) - 100).tolist(), matrix.tolist(), strict=True)
    )
    quantised_df = quantise(create_local_df(spark, list(vectors.items()), SCHEMA))
    index = build_index(quantised_df, shard_values=100)
    tiling = {"lane_values": 300, "block_values": 100}
    hits_df = search_top_k(
        index, quantised_df.filter("vec_id % 7 = 0"), 9, skip_own=skip_own, **tiling
    )
    assert index.selectExpr("max(size(ids)), sum(size(ids))".split(", ")).first() == (
        16,
        300,
    )
    assert collect_sorted_rows(hits_df) == brute_force_search(
        vectors, [n for n in vectors if n % 7 == 0], 9, skip_own
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid = {
        0: [0.5, -0.001],
        1: [1.0],
        2: [],
        3: [0.1] * 5000,
        2**62: [1e6, -0.0],
        5: [0.0, 0.0],
    }
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [*valid.items(), *invalid, (0, valid[0]), (1, [0.5]), (1, None)]
    conflicting_columns = (
        "codes string, lane string, block string, score string, rank string, n string"
    )
    input_df = create_local_df(
        spark, [(*row, *"xxxxxx") for row in rows], f"{SCHEMA}, {conflicting_columns}"
    )
    quantised_df = quantise(input_df)
    hits_df = search_top_k(
        build_index(quantised_df.coalesce(1), shard_values=1000), quantised_df, 10
    )
    assert collect_sorted_rows(hits_df) == brute_force_search(valid, valid, 10)


def test_single_vector_has_no_hits_and_plan_ranks_before_shuffle(spark, capsys):
    quantised_df = quantise(create_local_df(spark, [(0, [1.0])], SCHEMA))
    hits_df = search_top_k(build_index(quantised_df), quantised_df, 5)
    hits_df.explain()
    plan = capsys.readouterr().out
    assert hits_df.collect() == []
    assert "Partial" in plan and "Join" not in plan and "Broadcast" not in plan
