"""Shared document fixtures for the training-data operator tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, Corpus, write_corpus


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the 1,000-document sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(small_dir, tmp_path_factory) -> Corpus:
    """Build a corpus from the smallest sample plus edge-case texts with extreme IDs."""
    sample = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    texts = dict(zip(sample["doc_id"], sample["text"], strict=True))
    texts |= {(-1) ** i * (2**62 + i): text for i, text in enumerate(EDGE_CASE_TEXTS)}
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts)
