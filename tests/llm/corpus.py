"""Helpers for building test documents. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from driftline.runtime import create_local_df


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstuéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "A",
    "one two three",
    " One  two\tthree\n",
    "one two three",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 a\u00a0b \u2003 c\u3000 d\u0085 e\x1c f\x00g",
    "🙂 日本語のテキスト \U0010ffff \ufeff \ufffd ▁x ▁ ▁▁ y",
    "it's <|endoftext|> we'll <s> <unk> 1,000.5 a.b,c\r\n\r\n  \n end.  ",
    " " * 3000,
    "a" * 3000,
    "ab " * 2000,
    random_text(1, 300).replace(" ", ""),
    random_text(2, 30_000),
]

# Extra column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row count key score kept keep_id group root spans start stop ids piece offset sequence_id"
    " n_shingles signature print salt _salt sketch bytes grade part length a.b"
    " n form framed digest parts output node leaf tree tile position size top proof"
).split()


class Corpus(NamedTuple):
    """An input directory and its document texts by ID, with nulls replaced by empty strings."""

    folder: str
    texts: dict[int, str]


def write_corpus(
    corpus_dir: Path, texts: Mapping[int, str | None], labels: Iterable[tuple] = ()
) -> Corpus:
    """Write ``documents``, ``labels``, ``pages`` (texts as HTML) and empty ``embeddings`` tables."""
    ids = pa.array(texts, pa.int64())
    text_array = pa.array(texts.values(), pa.string())
    nulls = pa.nulls(len(ids), pa.string())
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    metadata = {
        "lang": nulls,
        "source": nulls,
        "n_chars": pc.utf8_length(text_array).cast(pa.int64()),
    }
    embedding_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    tables = {
        "documents": pa.table({"doc_id": ids, "text": text_array} | metadata),
        "embeddings": embedding_schema.empty_table(),
        "pages": pa.table({"page_id": ids, "url": nulls, "html": text_array}),
        "labels": pa.Table.from_struct_array(
            pa.array(list(labels), pa.struct(label_schema))
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return Corpus(
        str(corpus_dir), {doc_id: text or "" for doc_id, text in texts.items()}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


PASSAGE = random_text(3, 60)

# Texts from `make_dirty_documents` after dropping null IDs, deduplicating by ID and filling nulls.
CLEANED_TEXTS = [PASSAGE, PASSAGE, "", "the greater text", ""]


def make_dirty_documents(spark: SparkSession) -> DataFrame:
    """Create documents with duplicate rows and IDs, nulls in every column and name conflicts."""
    rows = [(0, PASSAGE), (0, PASSAGE), (1, PASSAGE), (2, None), (3, "a lesser text")]
    rows += [(3, "the greater text"), (3, None), (4, ""), (None, PASSAGE), (None, None)]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *[row[1] and "x"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_local_df(
        spark, padded_rows, f"doc_id long, text string, {extra_schema}"
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value (a tuple for several), asserting IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts: Iterable[str]) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return its token IDs."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
