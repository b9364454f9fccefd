"""Tests comparing bottom-k sketches with exact shingle sets."""

import pytest
from pyspark.sql.functions import lit

from driftline.llm import jobs, sketches
from driftline.llm.neighbours import with_next_text
from driftline.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CLEANED_TEXTS,
    collect_by_doc_id,
    random_text,
    make_dirty_documents,
)


def estimate_overlap(spark, pairs, k: int) -> list[tuple]:
    texts_df = create_local_df(spark, pairs, "a string, b string")
    sketches_df = texts_df.select(
        *[sketches.build_sketch(name, k).alias(name) for name in "ab"]
    )
    metrics = sketches.estimate_jaccard("a", "b", k), sketches.estimate_containment(
        "a", "b", k
    )
    return sketches_df.select(*metrics, sketches.distinct_shingles("a", k)).collect()


def exact_overlap(text_a: str | None, text_b: str | None) -> tuple[float, float, int]:
    a, b = (brute_force.shingles(text or "", 5) for text in (text_a, text_b))
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        random_text(0, 100),
        random_text(0, 60),
        f"{random_text(0, 50)} {random_text(9, 70)}",
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert list(map(tuple, estimate_overlap(spark, pairs, 128))) == [
        exact_overlap(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (random_text(n, 30_000), f"{random_text(n, n)} {random_text(-1, 10_000)}")
        for n in (0, 9000, 30_000)
    ]
    for actual, pair in zip(estimate_overlap(spark, pairs, 1024), pairs, strict=True):
        *similarities, cardinality = exact_overlap(*pair)
        assert actual[:2] == pytest.approx(similarities, abs=0.05)
        assert actual[2] == pytest.approx(cardinality, rel=0.1)


def test_containment_of_small_set_in_large_set_can_be_null(spark):
    assert tuple(estimate_overlap(spark, [("word", random_text(0, 30_000))], 4)[0]) == (
        0,
        None,
        1,
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_text(4, 900).split()
    texts = [" ".join(words[offset : offset + 304]) for offset in (0, 300, 300, 600)]
    chunks = [(key, text) for text in texts for key in (1, None)]
    chunks_df = create_local_df(spark, [*chunks, (2, None)], "place int, text string")
    sketches_df = chunks_df.withColumn("sketch", sketches.build_sketch("text"))
    left, right, full = (
        sketches.build_sketch(lit(" ".join(chunk)))
        for chunk in (words[:504], words[500:], words)
    )
    merged, expected = chunks_df.select(sketches.merge(left, right), full).first()
    assert merged == expected and len(expected) == sketches.SKETCH_SIZE
    by_key = dict(sketches.merge_sketches(sketches_df, ["place"]).collect())
    assert by_key == {1: expected, None: expected, 2: []}


def test_fingerprints_text_of_every_dirty_row(spark):
    rows = (
        make_dirty_documents(spark)
        .select("text", sketches.sketch_to_hex(sketches.build_sketch("text")))
        .collect()
    )
    assert len(rows) == 10 and len(set(rows)) == len(dict(rows))
    assert all(
        len(fingerprint) == 16 * exact_overlap(text, "")[2]
        for text, fingerprint in rows
    )


def test_source_sketch_estimates_distinct_shingles_across_documents(spark, corpus):
    union = set().union(
        *[brute_force.shingles(text, 5) for text in corpus.texts.values()]
    )
    (row,) = jobs.sketch_sources(spark, corpus.folder, k=900).collect()
    assert row.distinct_shingles == pytest.approx(len(union), rel=0.1)


@pytest.mark.parametrize("n_documents", [0, 1, 150])
def test_compares_each_document_with_next_smaller_id(spark, n_documents):
    doc_ids = sorted((-1) ** i * (2**62 + i) for i in range(n_documents))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(random_text(i // 3, i % 100) for i in range(150)),
    ][:n_documents]
    docs = create_local_df(
        spark, list(zip(doc_ids, texts, strict=True)), "doc_id long, text string"
    )
    compared_df = sketches.compare_texts(
        with_next_text(docs), "text", {"next": "next_text"}
    )
    assert collect_by_doc_id(
        compared_df, "next_text", "near_next", "contained_in_next", "distinct_shingles"
    ) == {
        doc_id: (texts[i - 1] or "", *exact_overlap(texts[i], texts[i - 1]))
        for i, doc_id in enumerate(doc_ids)
    }


def test_dirty_documents_have_one_neighbour_each(spark):
    actual = collect_by_doc_id(with_next_text(make_dirty_documents(spark)), "next_text")
    assert actual == {doc_id: CLEANED_TEXTS[doc_id - 1] for doc_id in range(5)}
