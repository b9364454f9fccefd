"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` library."""

from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from driftline.llm.piece_model import PieceCodec, SentencePieceModel
from driftline.llm.ragged import to_list_array
from driftline.llm.tokens import TOKEN_ID_LIST_TYPE, encode_documents, count_token_ids
from tests.llm.corpus import (
    CLEANED_TEXTS,
    collect_by_doc_id,
    random_text,
    tokenizer_path,
    make_dirty_documents,
)

FRAGMENTS = [
    *" ▁\n\r.,;)=-aent1é日🙂\U0010ffff\xa0",
    "the",
    "ing",
    " " * 17,
    "=" * 300,
    " " * 300,
]

thorough_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path) -> PieceCodec:
    return PieceCodec(Path(path).read_bytes())


@thorough_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example([" " * 100_000, random_text(0, 20_000).replace(" ", "")])
def test_encoding_matches_library(library, codec, texts):
    assert to_list_array(*codec.encoder(pa.array(texts))).to_pylist() == library.encode(
        texts
    )


def test_encoding_matches_library_for_entire_vocabulary(library, codec):
    texts = library.id_to_piece(list(range(library.vocab_size())))
    assert to_list_array(*codec.encoder(pa.array(texts))).to_pylist() == library.encode(
        texts
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([1, 198, 172, 28705, 31999]))
    )
)
def test_decoding_matches_library(library, codec, id_lists):
    assert codec.decode(pa.array(id_lists, TOKEN_ID_LIST_TYPE)).to_pylist() == list(
        map(library.decode, id_lists)
    )


def test_dirty_rows_round_trip(spark, library, path):
    model = SentencePieceModel(path)
    encoded_df = make_dirty_documents(spark).withColumn("ids", model.encode("text"))
    rows = encoded_df.select("text", "ids", model.decode("ids")).collect()
    assert len(rows) == 10
    for text, ids, decoded in rows:
        assert (ids, decoded) == (library.encode(text or ""), text or "")
    null_ids_df = spark.sql("select explode(array(null, array(null, 264))) as ids")
    assert [text for (text,) in null_ids_df.select(model.decode("ids")).collect()] == [
        "",
        "a",
    ]


def test_encode_documents_accepts_sentencepiece_model(spark, library, path):
    encoded_df = encode_documents(
        make_dirty_documents(spark), SentencePieceModel(path), end_id=2
    )
    expected = {
        doc_id: len(library.encode(text)) + 1
        for doc_id, text in enumerate(CLEANED_TEXTS)
    }
    assert (
        collect_by_doc_id(encoded_df.withColumn("n", count_token_ids("ids")), "n")
        == expected
    )


def test_rejects_model_with_normalization(spark, path, tmp_path):
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="only plain BPE"):
        SentencePieceModel(str(tmp_path / "other.model")).encode("text")
