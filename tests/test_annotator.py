"""Tests for combining and saving classifiers with separate features, using synthetic weights."""

import shutil

import numpy as np
import pytest
from numpy.testing import assert_allclose
from driftline.runtime import create_local_df
from driftline.text.classifier import Classifier, Weights
from driftline.text.embedding import Embedder
from driftline.text.encoders import ModelEncoder
from driftline.text.features import N_BUCKETS
from driftline.text.vectors import VECTORS_SCHEMA, WordVectors
from tests.support import collect_sorted_rows

WORDS = ["up", "down", "flat", "rate", "Up"]
TEXTS = [
    None,
    "",
    "unknown words",
    "up up down",
    "Up rate",
    "rate flat ? " * 90,
    "up up down",
]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def make_classifier(
    embedder: Embedder | None, seed: int, n_buckets: int = 0
) -> Classifier:
    rng = np.random.default_rng(seed)
    n_dims = embedder.dimensions if embedder else 0
    weights = Weights(
        *[rng.normal(size=shape) for shape in (2, (2, n_buckets), (2, n_dims))]
    )
    return Classifier(("a", "b"), [lambda: weights], embedder)


def make_word_vectors(spark, n_dims: int, **options) -> WordVectors:
    matrix = np.random.default_rng(n_dims).normal(size=(len(WORDS), n_dims))
    rows = list(zip(WORDS, matrix.tolist(), strict=True))
    return WordVectors(create_local_df(spark, rows, VECTORS_SCHEMA), n_dims, **options)


def collect_scores(scored_df, column: str = "scores") -> np.ndarray:
    return np.array(
        [scores for _, scores in collect_sorted_rows(scored_df.select("id", column))]
    )


@pytest.fixture
def texts(spark):
    return create_local_df(spark, list(enumerate(TEXTS)), "id int, txt string")


@pytest.mark.parametrize(
    "embed", [Embedder, Embedder.of_vector_spans], ids=["means", "spans"]
)
def test_joined_and_broadcast_vectors_give_same_scores(spark, texts, embed):
    broadcast_model = make_classifier(embed(make_word_vectors(spark, 70)), 0, N_BUCKETS)
    join_model = make_classifier(
        embed(make_word_vectors(spark, 70, max_broadcast_bytes=0)), 0, N_BUCKETS
    )
    assert (
        broadcast_model.narrowed() is broadcast_model
        and join_model.narrowed().embedder.dimensions == 2
    )
    join_scores = collect_scores(join_model.score_texts(texts))
    assert_allclose(
        join_scores, collect_scores(broadcast_model.score_texts(texts)), rtol=1e-11
    )
    assert (join_scores[3] == join_scores[6]).all()


def test_saving_code_only_encoder_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="can be stored"):
        Embedder(encoder=ModelEncoder(lambda: np.zeros, 2)).save(spark, str(tmp_path))
