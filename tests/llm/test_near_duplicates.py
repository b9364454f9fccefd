"""Tests for MinHash signatures, within-group similarity linking and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from driftline.llm import linking, minhash
from driftline.llm.components import connected_components
from driftline.llm.linking import SimilaritySpec, link_within_groups
from driftline.llm.minhash import MinHashSpec, near_duplicates
from driftline.llm.prefix_filter import split_skewed_group
from driftline.llm.words import build_shingle_sets
from driftline.runtime import create_local_df
from driftline.scratch import get_scratch_root
from driftline.sources.files import list_names
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    random_text,
    make_dirty_documents,
)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 160])
def test_similarity_estimates_and_band_collision_rates_match_theory(bits, shared):
    starts = [
        base + shift for base in range(0, 10**6, 1000) for shift in (0, 180 - shared)
    ]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(map(str, range(start, start + 180))) for start in starts]), 1
    )
    minhashes = minhash.compute_minhashes(*shingle_sets, 256)
    similarity = shared / (360 - shared)
    signatures = minhash.pack_low_bits(minhashes, bits)
    estimates = minhash.estimate_similarity(signatures[::2], signatures[1::2])
    match_prob = 0.5**bits + (1 - 0.5**bits) * similarity
    std_error = np.sqrt(match_prob * (1 - match_prob) / 256) / (1 - 0.5**bits)
    assert signatures[0].nbytes == 32 * bits
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() == pytest.approx(std_error, rel=0.1)
    band_matches = (
        (minhashes[::2] == minhashes[1::2])[:, :252].reshape(-1, 6).all(axis=1)
    )
    assert band_matches.mean() == pytest.approx(similarity**6, abs=0.01)


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((999, leaf) for leaf in range(900, 999)),
    ]
    edges += [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)
    ] + [(7, 7)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, edges * 2, "doc_id long, root long")
    )
    assert collect_by_doc_id(result_df, "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_blocking_and_tiling_preserve_components(spark):
    def make_matcher(batch):
        x = batch["x"].to_numpy()
        return lambda left, right: np.abs(x[left] - x[right]) <= 3

    rng = random.Random(1)
    groups = {0: range(400), 1: range(390, 410), 2: [410], 3: range(500, 900)}
    values = {doc_id: rng.randrange(900) * (doc_id < 500) for doc_id in range(900)}
    pairs = (pair for group in groups.values() for pair in combinations(group, 2))
    expected = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 3]

    rows = [
        (group, doc_id, 1) for group, doc_ids in groups.items() for doc_id in doc_ids
    ]
    members_df = create_local_df(spark, rows, "`group` long, doc_id long, weight long")
    features_df = create_local_df(spark, list(values.items()), "doc_id long, x long")
    edges = link_within_groups(
        members_df, SimilaritySpec(features_df, make_matcher, 50, 120)
    ).collect()
    assert brute_force.components(values, edges) == brute_force.components(
        values, expected
    )
    assert sum(edge.doc_id >= 500 for edge in edges) == 399


def link_and_count_comparisons(
    spark, values: list[int], **options
) -> tuple[dict[int, int], int]:
    """Link equal values within one group; return its components and the comparison count."""
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(batch):
        def is_match(left, right):
            n_comparisons.add(len(left))
            return x[left] == x[right]

        x = batch["x"].to_numpy()
        return is_match

    features_df = create_local_df(spark, list(enumerate(values)), "doc_id long, x long")
    members_df = features_df.selectExpr("0L as `group`", "doc_id", "1L as weight")
    edges = link_within_groups(
        members_df, SimilaritySpec(features_df, make_matcher, 20, 200, **options)
    ).collect()
    return brute_force.components(range(len(values)), edges), n_comparisons.value


def test_outlier_with_smallest_id_does_not_cause_quadratic_comparisons(spark):
    roots, n_comparisons = link_and_count_comparisons(spark, [7, *[0] * 1998, 7])
    assert roots == {doc_id: int(0 < doc_id < 1999) for doc_id in range(2000)}
    assert n_comparisons < 5 * 2000


def test_members_excluded_by_regrouping_are_compared_only_within_their_block(spark):
    def regroup(ids_df):
        pair_df = ids_df.filter("doc_id in (500, 1500)")
        return pair_df.selectExpr("doc_id", "0L as `group`", "1500L as pivot")

    values = [500 if doc_id == 1500 else doc_id for doc_id in range(2000)]
    roots, n_comparisons = link_and_count_comparisons(spark, values, regroup=regroup)
    assert roots == dict(enumerate(values))
    assert n_comparisons < 30 * 2000


def test_prefix_filter_keeps_pair_exactly_at_threshold(spark):
    # The first pair shares exactly 80 of 100 shingles, and the second 80 of 101.
    text_params = [(6, 10, 10), (6, 11, 10), (7, 12, 10), (7, 13, 11)]
    docs_df = documents(
        spark,
        [
            f"{random_text(prefix_seed, 84)} {random_text(*suffix_args)}"
            for prefix_seed, *suffix_args in text_params
        ],
    )
    assert collect_by_doc_id(split_skewed_group(docs_df, 5, 0.8), "group") == {
        0: 0,
        1: 0,
    }


def test_shuffle_volume_is_bounded_for_duplicates_among_templated_pages(
    spark, monkeypatch
):
    # All pages share one template: many near-duplicate pairs, plus two large, dissimilar clusters.
    pages = [
        f"{random_text(9, 110)} {random_text(seed, 20)}" for seed in range(100, 402)
    ]
    texts = [f"{page} {i}" for page in pages[2:] for i in range(2)]
    texts += [f"{page} {i}" for page in pages[:2] for i in range(200)]
    shuffle_counts = Counter()
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(tiles_df, similarity):
        shuffle_counts[
            "texts" if "text" in tiles_df.columns else "signatures"
        ] += tiles_df.count()
        return original_link_tiles(tiles_df, similarity)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    tables_before = set(list_names(spark, get_scratch_root(spark)))
    spec = MinHashSpec(block_signatures=16, block_shingles=16_000)
    result_df = near_duplicates(documents(spark, texts), spec)
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), 5)
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )
    # Comparing all block pairs would shuffle each text 64 times. Each signature is in 42 buckets.
    assert shuffle_counts["texts"] < 2.5 * len(texts) and shuffle_counts[
        "signatures"
    ] < 2 * 42 * len(texts)
    assert len(set(list_names(spark, get_scratch_root(spark))) - tables_before) == 1


def test_finds_near_duplicates_among_templated_pages(spark):
    texts = [
        f"{random_text(9, 110)} {random_text(seed, 20)}" for seed in range(100, 400)
    ]
    texts += [f"{text} and more" for text in texts[::30]]
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), 5)
    spec = MinHashSpec(block_signatures=16, block_shingles=16_000)
    result_df = near_duplicates(documents(spark, texts), spec)
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )
    assert sum(is_kept for *_, is_kept in expected.values()) == 300


def test_large_group_near_threshold_matches_brute_force(spark):
    rng = random.Random(2)
    words = random_text(5, 120).split()
    texts = [
        random_text(6, 104),
        random_text(6, 84),
        random_text(7, 104),
        random_text(7, 83),
    ]
    for variant in range(250):
        edit_positions = rng.sample(range(120), rng.choice([1, 2, 2, 3, 3, 4]))
        texts.append(
            " ".join(
                f"x{variant}" if i in edit_positions else w for i, w in enumerate(words)
            )
        )
    texts += [
        f"{random_text(8, 60)} {random_text(seed, 30)}" for seed in range(100, 200)
    ] + texts[4:9]
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), 5)
    spec = MinHashSpec(block_signatures=32, block_shingles=40_000)
    result_df = near_duplicates(documents(spark, texts), spec)
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )
    # The first pair shares exactly 80 of 100 shingles, and the second 79.
    assert [expected[doc_id][1] for doc_id in range(4)] == [0, 0, 2, 3]


def test_handles_dirty_rows(spark):
    assert collect_by_doc_id(
        near_duplicates(make_dirty_documents(spark)), "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


@pytest.mark.parametrize("wrong", [{"n_hashes": 100}, {"bits": 0}, {"threshold": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        MinHashSpec(**wrong)
