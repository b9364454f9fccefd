"""Tests for ordinal regression and document quality grading."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from driftline.llm import jobs, ordinal
from driftline.llm.documents import read_input
from driftline.llm.quality import (
    HASH_BITS,
    QualityModel,
    QualitySpec,
    fit_quality_model,
    hashed_features,
)
from driftline.llm.ragged import GOLDEN_GAMMA, mix64
from driftline.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_dirty_documents,
)


def make_ratings(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, grade double")


def make_synthetic_data(n: int) -> tuple[tuple, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 3))
    levels = np.searchsorted(
        [-1.0, 0.0, 2.0], x @ [1.5, -0.5, 0] + rng.logistic(size=n)
    )
    return (np.tile(np.arange(3), n), x.ravel(), np.arange(n + 1) * 3), levels


def test_fit_recovers_true_weights_and_thresholds():
    weights, thresholds = ordinal.fit_cumulative_link(
        *make_synthetic_data(40_000), 1e-8, 1e-12
    )
    assert_allclose([*weights, *thresholds], [1.5, -0.5, 0, -1, 0, 2], atol=0.05)


def reference_probabilities(score: float, thresholds) -> list[float]:
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
        0,
    ]
    return [p_at_least - p_above for p_at_least, p_above in pairwise(tail_probs)]


def reference_features(text: str) -> dict[int, float]:
    def hash_to_index(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0]) >> 64 - HASH_BITS

    def classify_byte(byte: int) -> int:
        char = bytes([min(byte, 128)])
        return ord(
            re.sub(rb"\d", b"0", re.sub(b"[a-z]", b"a", re.sub(b"[A-Z]", b"A", char)))
        )

    words, counts = text.encode().split(), Counter()
    for prev_word, word in pairwise([None, *words]):
        normalized = word.lower().strip(string.punctuation.encode())
        shape = (
            classify_byte(word[0]) << 16
            | classify_byte(word[-1]) << 8
            | min(len(word), 15)
        )
        stems = [
            int.from_bytes(normalized[:n]) + int(GOLDEN_GAMMA)
            for n in (4, 5, 6)
            if len(normalized) >= n
        ]
        counts[xxhash.xxh3_64_intdigest(normalized) >> 64 - HASH_BITS] += 1
        counts.update(
            [hash_to_index(shape) ^ (word == prev_word), *map(hash_to_index, stems)]
        )
    return {index: math.sqrt(count / len(words)) for index, count in counts.items()}


def test_reference_loss_gradient_is_zero_at_fitted_parameters():
    (features, levels), l2 = make_synthetic_data(300), 0.01

    def reference_loss(params: np.ndarray) -> float:
        scored = zip(features[1].reshape(-1, 3) @ params[:3], levels, strict=True)
        likelihoods = [
            reference_probabilities(score, params[3:])[level] for score, level in scored
        ]
        return -np.log(likelihoods).mean() + l2 / 2 * params[:3] @ params[:3]

    optimum = np.concatenate(ordinal.fit_cumulative_link(features, levels, l2, 1e-14))
    central_diffs = [
        reference_loss(optimum + step) - reference_loss(optimum - step)
        for step in np.eye(6) * 1e-5
    ]
    assert_allclose(central_diffs, 0, atol=1e-11)


def test_predictions_match_reference_model(spark):
    weights = np.random.default_rng(0).normal(size=1 << HASH_BITS).astype(np.float32)
    model = QualityModel((1, 2, 5, 6), (-1, 0.5, 2), weights)
    texts = [*EDGE_CASE_TEXTS, "Very very very long-windedness, (1984) ... x X"]
    scored_df = documents(spark, texts).withColumn("score", model.score("text"))
    prediction_cols = {
        "mean": model.expected_grade("score"),
        "tail": model.tail_probability("score", 3),
    }
    actual = collect_by_doc_id(
        scored_df.withColumns(prediction_cols), "score", *prediction_cols
    )
    for doc_id, text in enumerate(texts):
        score = sum(
            float(weights[index]) * x
            for index, x in reference_features(text or "").items()
        )
        probs = reference_probabilities(score, model.thresholds)
        expected = score, np.dot(probs, model.grades), sum(probs[2:])
        assert actual[doc_id] == pytest.approx(expected, abs=1e-5)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(ordinal, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        ordinal.fit_cumulative_link(*make_synthetic_data(100), 1e-8, 1e-12)


def test_held_out_predictions_increase_with_true_grade(spark, sample_dir):
    docs_df = read_input(spark, sample_dir)
    ratings_df = jobs.read_ratings(spark, sample_dir)
    model = fit_quality_model(docs_df, ratings_df.where("doc_id % 4 > 0"))
    held_out_df = docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id")
    scored_df = held_out_df.withColumn("score", model.score("text"))
    is_kept = model.tail_probability("score", jobs.CLEAN) >= 0.5
    predictions_df = scored_df.select("grade", model.expected_grade("score"), is_kept)
    means = (
        predictions_df.toDF("grade", "expected", "kept")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    assert means.expected.is_monotonic_increasing
    assert means.kept[jobs.CLEAN] >= 0.95 and means.kept[jobs.JUNK] <= 0.1


def test_unseen_inflections_of_predictive_word_lower_the_grade(spark):
    def make_text(doc_id: int) -> str:
        # Every fourth text contains a synthetic toxic word: a fixed stem with a random suffix.
        separator = f" zyxwv{random_text(-doc_id, 1)} " if doc_id % 4 == 0 else " "
        return separator.join(random_text(3 * doc_id + part, 30) for part in range(3))

    docs_df = documents(spark, map(make_text, range(800)))
    model = fit_quality_model(
        docs_df, make_ratings(spark, [(n, min(n % 4, 1)) for n in range(400)])
    )
    tail_prob = model.tail_probability(model.score("text"), 1)
    kept_by_id = collect_by_doc_id(
        docs_df.where("doc_id >= 400").withColumn("kept", tail_prob >= 0.5), "kept"
    )
    assert kept_by_id == {doc_id: doc_id % 4 > 0 for doc_id in range(400, 800)}


def test_selects_all_predictive_features_and_no_noise_features(spark):
    signal_texts = [random_text(seed, 1500) for seed in (0, 1)]
    noise_texts = [random_text(seed, 50) for seed in (2, 3, 4)]
    docs_df = documents(
        spark, [f"{signal_texts[n % 2]} {noise_texts[n % 3]}" for n in range(24)]
    )
    model = fit_quality_model(
        docs_df, make_ratings(spark, [(n, n % 2) for n in range(24)])
    )
    negative, positive, *noise = (
        set(reference_features(text)) for text in signal_texts + noise_texts
    )
    selected = set(np.flatnonzero(model.weights))
    assert (negative ^ positive).difference(
        *noise
    ) <= selected <= negative ^ positive and len(selected) > 5000


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["word ...", "?!"]
    indices, values, offsets = hashed_features(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        single_indices, single_values, _ = hashed_features(pa.array([text]))
        assert single_indices.tolist() == indices[start:stop].tolist()
        assert single_values.tolist() == values[start:stop].tolist()


def test_saved_model_reproduces_grades_and_handles_edge_cases(
    spark, small_dir, corpus, tmp_path
):
    original_grades = collect_by_doc_id(
        jobs.grade_documents(spark, small_dir, str(tmp_path)), "expected_grade"
    )
    graded_df = jobs.grade_documents(
        spark, corpus.folder, model_dir=f"{tmp_path}/quality_model"
    )
    actual = collect_by_doc_id(graded_df, "expected_grade", "tail_probability", "kept")
    assert actual.keys() == corpus.texts.keys()
    assert {doc_id: actual[doc_id][0] for doc_id in original_grades} == original_grades
    assert all(
        0 <= 2 * tail_prob <= mean <= 2 for mean, tail_prob, _ in actual.values()
    )
    assert all(
        is_kept == (tail_prob >= 0.5) for _, tail_prob, is_kept in actual.values()
    )


def test_handles_dirty_rows_and_ratings(spark):
    ratings_df = make_ratings(
        spark, [(0, 5), (0, 1), (1, None), (2, 3), (4, np.nan), (None, 9), (77, 9)]
    )
    model = fit_quality_model(make_dirty_documents(spark), ratings_df)
    graded_df = make_dirty_documents(spark).withColumn(
        "mean", model.expected_grade(model.score("text"))
    )
    assert model.grades == (1, 3)
    assert [row.mean for row in graded_df.collect()] == pytest.approx([2] * 10)


@pytest.mark.parametrize(
    ("spec", "n_grades"),
    [(QualitySpec(max_examples=1), 1), (QualitySpec(max_features=1), 0)],
    ids=["examples", "features"],
)
def test_sample_is_capped_and_model_without_thresholds_predicts_zero_or_one(
    spark, spec, n_grades
):
    grades = [0, 5] * 3
    docs_df = documents(spark, [random_text(grade, 10) for grade in grades])
    model = fit_quality_model(docs_df, make_ratings(spark, enumerate(grades)), spec)
    tail_probs = [model.tail_probability(lit(0), grade) for grade in (0, 6)]
    assert len(model.grades) == n_grades
    assert tuple(docs_df.select(*tail_probs).first()) == (1, 1 - n_grades)
