"""Corpus tokenisation with a pretrained tokenizer.

Most words in a corpus are repeats, so each worker encodes a word once and caches its token ids. A
text's ids are packed into one binary value of little-endian unsigned 32-bit integers, which Spark
can shuffle and slice without per-element overhead and ``numpy.frombuffer`` can read zero-copy.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, make_valid_utf8

from driftline.llm.batches import byte_slices, cache_per_worker, split_batches_by_bytes
from driftline.llm.documents import select_unique_id_texts
from driftline.llm.ragged import to_binary_array, to_list_array, from_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.int32())

TEXT_BYTES_PER_BATCH = 4 << 20
REMEMBERED_WORDS = 1_500_000
MAX_CACHED_WORD_LENGTH = 40

# A Unicode noncharacter, so very rare in text. Words that do contain it are encoded individually.
_SEPARATOR = "\uffff"
_WORDS_PER_LINE = 32

# Covers every kind of boundary where `pretokenize` splits or must not split.
_PROBE_TEXT = (
    " It's a test,  no?\nYes.\n\n So... e.g. 1,000 2.5 x,y \u00a0 é. \u3000 z\r\n\tq "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids packed in a binary value."""
    return (length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's word offsets.

    A word starts at a space or line feed that follows a visible character, and at a comma or full
    stop that follows an ASCII letter.
    """
    data, offsets = from_binary_array(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    after_visible = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_start = after_visible & ((data == ord(" ")) | (data == ord("\n")))
    is_start = np.append(
        is_start | after_letter & ((data == ord(",")) | (data == ord("."))), True
    )
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordEncoder:
    """Encode texts word by word, passing only cache misses to ``encode``, ``batch_bytes`` at a time."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        batch_bytes: int,
        by_word: bool = True,
    ):
        self._encode = encode
        self._batch_bytes = batch_bytes
        self.by_word = by_word
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        words, offsets = (
            pretokenize(texts) if self.by_word else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_ID_LIST_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = (
            new_words[rows] for rows in byte_slices(new_words, self._batch_bytes)
        )
        new_ids = pa.concat_arrays([self._ids[:0], *map(self._encode, batches)])
        all_ids = pa.concat_arrays([self._ids.filter(word_indices.is_valid()), new_ids])

        cacheable = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, new_words.filter(cacheable)])
        self._ids = pa.concat_arrays([self._ids, new_ids.filter(cacheable)])
        # Otherwise the allocator would retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))


class Tokenizer(Protocol):
    """A pretrained tokenizer whose file is readable from the submitting machine."""

    def ship(self, spark: SparkSession) -> Callable[[], WordEncoder]:
        """Distribute the vocabulary to the executors and return an encoder factory for tasks."""


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer defined by a Hugging Face ``tokenizers`` JSON file.

    With ``special_as_text``, special tokens that appear in a text are encoded as ordinary text. If
    word-by-word encoding changes the ids of a probe text, whole texts are encoded instead.
    """

    path: str
    special_as_text: bool = False

    def ship(self, spark: SparkSession) -> Callable[[], WordEncoder]:
        """Distribute the file to the executors and return an encoder factory for tasks."""
        definition = Path(self.path).read_text(encoding="utf-8")
        return cache_per_worker(
            spark, _build_hf_encoder, definition, self.special_as_text
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int | None = None
) -> DataFrame:
    """Return the token ``ids`` of each ``doc_id``'s full text, with ``end_id`` appended if given.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`. An empty text produces no
    ids of its own, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    encoder = tokenizer.ship(docs.sparkSession)
    texts = select_unique_id_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        lambda batches: encode_batches(batches, encoder, end_id),
        "doc_id long, ids binary",
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], WordEncoder],
    end_id: int | None,
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column of each batch with binary token ``ids``."""
    for batch in split_batches_by_bytes(batches, max_bytes=TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder()(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        packed = to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets)
        yield batch.drop_columns("text").append_column("ids", packed)


def _build_hf_encoder(definition: str, special_as_text: bool) -> WordEncoder:
    # Spark allocates a single core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    base_tokenizer, sep_tokenizer = (
        tokenizers.Tokenizer.from_str(definition) for _ in range(2)
    )
    for tokenizer in (base_tokenizer, sep_tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = special_as_text
    sep_tokenizer.add_tokens([tokenizers.AddedToken(_SEPARATOR, normalized=False)])

    def encode_each(texts: list[str]) -> pa.ListArray:
        encodings = base_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([enc.ids for enc in encodings], TOKEN_ID_LIST_TYPE)

    def encode_joined(words: list[str]) -> pa.ListArray:
        """Join words with a separator token to amortise call overhead (about one word's cost)."""
        lines = [
            _SEPARATOR.join([*chunk, ""]) for chunk in batched(words, _WORDS_PER_LINE)
        ]
        encodings = sep_tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
        ends = np.flatnonzero(ids == sep_tokenizer.token_to_id(_SEPARATOR))
        if len(ends) != len(words):
            return encode_each(words)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    added_tokens = [
        token.content for token in base_tokenizer.get_added_tokens_decoder().values()
    ]
    probe_texts = [_PROBE_TEXT + " \n ".join([*added_tokens, "end"])]
    word_encoder = WordEncoder(lambda words: encode_joined(words.to_pylist()), 1 << 13)
    if np.array_equal(
        word_encoder(pa.array(probe_texts))[0], encode_each(probe_texts).values
    ):
        return word_encoder
    return WordEncoder(
        lambda texts: encode_each(texts.to_pylist()), 1 << 13, by_word=False
    )
