"""Tests for per-word encoding, wavelet matrices and the token store built on them."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from driftline.llm import tokens
from driftline.llm.ragged import to_list_array
from driftline.llm.token_store import TokenStore, write_token_store
from driftline.llm.tokens import TokenizerFile, encode_documents
from driftline.llm.wavelet import WaveletMatrix, build_bit_planes
from tests.llm.corpus import (
    CLEANED_TEXTS,
    collect_by_doc_id,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
    make_dirty_documents,
)
from tests.support import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"

FRAGMENTS = [
    *" \n\t\r\v.,'aZs1é\x1c\x85\xa0\u0301\u1680\u2003\u3000Σ日",
    " ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 200)
    encoder = TokenizerFile(tokenizer_path(name)).ship(spark)()
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))

    @settings(deadline=None, derandomize=True, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
        )
    )
    @example(["a b\uffff c", "\uffff"])
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert to_list_array(*encoder(pa.array(texts))).to_pylist() == expected

    assert_matches_reference()
    assert encoder.by_word


def test_encodes_full_text_when_tokens_span_words(spark, tmp_path):
    model = tokenizers.models.WordLevel({"?": 0, "a b": 1}, unk_token="?")
    tokenizers.Tokenizer(model).save(path := str(tmp_path / "phrases.json"))
    assert TokenizerFile(path).ship(spark)()(pa.array(["a b"]))[0].tolist() == [1]


def test_special_tokens_and_invalid_utf8_can_be_encoded_as_plain_text(spark):
    docs = spark.sql(
        "select 0 as doc_id, concat('<|endoftext|>', string(X'FF')) as text"
    )
    ids = (
        encode_documents(docs, TokenizerFile(tokenizer_path(BYTE_BPE), True))
        .first()
        .ids
    )
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    assert reference.decode(np.frombuffer(ids, "<u4")) == "<|endoftext|>\ufffd"


@pytest.mark.parametrize("size", [0, 1, 512, 513, 70_001])
@pytest.mark.parametrize("n_symbols", [1, 256, 70_000])
def test_wavelet_matrix_queries_match_plain_array(size, n_symbols):
    ids = np.random.default_rng(size).zipf(1.3, size) % n_symbols
    matrix = WaveletMatrix(build_bit_planes(ids), size)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(0, size, 7)), ids[::7])
    for token in {*ids[:5].tolist(), -1, 0, 255, n_symbols, 2**40}:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.count_nonzero(ids == token)


def test_queries_token_store_across_shards(spark, tmp_path):
    texts = [random_text(seed, seed % 40) for seed in range(60)]
    encoded = [ids + [0] for ids in reference_token_ids(BYTE_BPE, texts)]
    stream = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    token_rows = [(position, *entry) for position, entry in enumerate(stream)]
    tokenizer = TokenizerFile(tokenizer_path(BYTE_BPE))
    write_token_store(
        documents(spark, texts), tokenizer, str(tmp_path), end_id=0, shard_tokens=200
    )

    store = TokenStore(spark, str(tmp_path))
    token = encoded[5][1]
    assert (
        store.n_tokens == len(stream)
        and len(list(Path(tmp_path).glob("*/*.parquet"))) > 12
    )
    assert collect_by_doc_id(store.documents(), "ids") == {
        doc_id: np.array(ids, "<u4").tobytes() for doc_id, ids in enumerate(encoded)
    }
    assert collect_sorted_rows(store.tokens_between(150, 900)) == token_rows[150:900]
    assert collect_sorted_rows(store.tokens_between(-5, 1)) == token_rows[:1]
    assert (
        collect_sorted_rows(store.tokens_between(len(token_rows) - 1, 10**12))
        == token_rows[-1:]
    )
    occurrences = collect_sorted_rows(store.occurrences(token))
    assert occurrences == [row[:3] for row in token_rows if row[3] == token]
    assert collect_sorted_rows(store.counts([0, token, 0, 50_000])) == [
        (0, 60),
        (token, len(occurrences)),
    ]


def test_stores_dirty_documents_without_end_id(spark, tmp_path):
    write_token_store(
        make_dirty_documents(spark),
        TokenizerFile(tokenizer_path(BYTE_BPE)),
        str(tmp_path),
    )
    actual = collect_by_doc_id(TokenStore(spark, str(tmp_path)).documents(), "ids")
    expected = dict(enumerate(reference_token_ids(BYTE_BPE, CLEANED_TEXTS)))
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in actual.items()
    } == expected
