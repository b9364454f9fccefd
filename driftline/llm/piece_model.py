"""Vectorized encoding and decoding with a SentencePiece BPE model.

BPE repeatedly merges the best-ranked pair of adjacent symbols (leftmost on ties) until no pair is
in the vocabulary. Words are independent, so the symbols of all words are stored in one array, and
each round applies one merge to every word that still has a mergeable pair.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    make_valid_utf8,
)
from sentencepiece import sentencepiece_model_pb2

from driftline.llm.batches import byte_slices, cache_per_worker
from driftline.llm.documents import null_to_empty
from driftline.llm.ragged import to_list_array, from_binary_array, lengths_to_offsets
from driftline.llm.tokens import TEXT_BYTES_PER_BATCH, WordEncoder, pretokenize

# A word needs up to one round per character, so longer words fall back to a heap-based merge.
MAX_VECTORIZED_WORD_LENGTH = 256

_SPACE_SYMBOL = "▁"
_NO_RANK = 1 << 30
_WORD_BYTES_PER_BATCH = 1 << 17
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE ``.model`` file with byte fallback and no character or whitespace normalisation.

    Other model types are rejected. Every row produces a result, and other columns are unaffected.
    """

    path: str

    def ship(self, spark: SparkSession) -> Callable[[], WordEncoder]:
        """Distribute the vocabulary to the executors and return an encoder getter for tasks."""
        get_codec = self._codec(spark)
        return lambda: get_codec().encoder

    def encode(self, text: Column | str, *, round_trip: bool = False) -> Column:
        """Encode text as token ids without BOS or EOS. Null or empty text gives an empty array.

        With ``round_trip``, return a struct of the ``ids`` and their ``decoded`` text.
        """
        get_codec = self._codec(SparkSession.active())

        @arrow_udf("ids array<int>, decoded string" if round_trip else "array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in byte_slices(texts, TEXT_BYTES_PER_BATCH):
                    ids = to_list_array(*get_codec().encoder(texts[row_slice]))
                    if round_trip:
                        fields = [ids, get_codec().decode(ids)]
                        yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])
                    else:
                        yield ids

        return encode_pieces(make_valid_utf8(null_to_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null ids are skipped, and a null array is treated as empty.

        Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. An
        out-of-vocabulary id raises an error.
        """
        get_codec = self._codec(SparkSession.active())

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decode_pieces(coalesce(array_compact(ids), array()).cast("array<int>"))

    def _codec(self, spark: SparkSession) -> Callable[[], "PieceCodec"]:
        model_bytes = Path(self.path).read_bytes()
        _parse_model_proto(model_bytes)
        return cache_per_worker(spark, PieceCodec, model_bytes)


class PieceCodec:
    """Batch encoder and decoder backed by a model's lookup tables."""

    def __init__(self, model_bytes: bytes):
        proto = _parse_model_proto(model_bytes)
        piece_types = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._prefix = " " * proto.normalizer_spec.add_dummy_prefix
        self._byte_ids = np.zeros(256, np.int32)
        surfaces = []
        vocab = {}
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == piece_types.NORMAL:
                vocab[text := entry.piece.replace(_SPACE_SYMBOL, " ")] = piece_id
                surfaces.append(text.encode())
            elif entry.type == piece_types.BYTE:
                self._byte_ids[byte_value := int(entry.piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte_value]))
            else:
                is_unknown = entry.type == piece_types.UNKNOWN
                surfaces.append(proto.trainer_spec.unk_surface.encode() * is_unknown)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array(
            [entry.type == piece_types.CONTROL for entry in proto.pieces]
        )
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [piece_id for text, piece_id in vocab.items() if text[0] == " "]
        ] = True
        self._index_merges(vocab, np.array([entry.score for entry in proto.pieces]))
        pieces_stay_intact = len(pretokenize(pa.array(list(vocab)))[0]) == len(vocab)
        self._by_word = WordEncoder(
            self._encode_words, _WORD_BYTES_PER_BATCH, pieces_stay_intact
        )

    def encoder(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        return self._by_word(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        data, byte_offsets = from_binary_array(self._surfaces.take(ids))
        texts = []
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            is_control = self._is_control[ids[start:stop]]
            # Split at control ids so that bytes on either side never combine into one character.
            bounds = byte_offsets[[start, *(start + np.flatnonzero(is_control)), stop]]
            text = "".join(
                _decode_utf8(data[a:b])
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            )
            has_space_prefix = (
                text and self._opens_word[ids[start + is_control.argmin()]]
            )
            texts.append(text.removeprefix(self._prefix) if has_space_prefix else text)
        return pa.array(texts, pa.string())

    def _index_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        """Index every pair of pieces that merges into a piece. The last entry means no merge."""
        self._no_piece = len(scores)
        self._char_ids = np.full(0x110000, self._no_piece, np.int32)
        self._merges = {}
        for text, piece_id in vocab.items():
            if len(text) == 1:
                self._char_ids[ord(text)] = piece_id
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    self._merges[vocab[text[:split]] << 32 | vocab[text[split:]]] = (
                        piece_id
                    )
        self._char_ids[ord(_SPACE_SYMBOL)] = self._char_ids[ord(" ")]
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._merged = np.array([*self._merges.values(), self._no_piece])
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_RANK)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = from_binary_array(words)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        lengths = np.diff(np.searchsorted(char_starts, offsets))
        symbols = self._merge_in_rounds(
            self._char_ids[code_points].astype(np.int64), lengths
        )
        # One slot per byte: a piece fills its first slot, a byte-fallback character all its slots.
        is_fallback = np.repeat(symbols == self._no_piece, np.diff(char_starts))
        slots = np.full(len(data), -1, np.int32)
        slots[char_starts[:-1]] = symbols
        slots[is_fallback] = self._byte_ids[data[is_fallback]]
        used_slots = np.flatnonzero(slots >= 0)
        return to_list_array(slots[used_slots], np.searchsorted(used_slots, offsets))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges; return the piece id starting at each character (-1 inside a piece)."""
        result = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= MAX_VECTORIZED_WORD_LENGTH
        for word_idx in np.flatnonzero(~is_short):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            result[span] = self._merge_by_heap(symbols[span].tolist())
        is_active = np.repeat(is_short, lengths)
        lengths = lengths[is_short & (lengths > 0)]
        while len(lengths):
            symbols = symbols.compress(is_active)
            positions = positions.compress(is_active)
            offsets = lengths_to_offsets(lengths)
            merged = self._merged[
                self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ]
            merged[offsets[1:] - 1] = self._no_piece
            sort_keys = self._ranks[merged] << 32 | np.arange(len(symbols))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = min_keys >> 32 < _NO_RANK
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF
            is_active = np.repeat(has_merge, lengths)
            result[positions[~is_active]] = symbols[~is_active]
            symbols[merge_idx], is_active[merge_idx + 1], lengths = (
                merged[merge_idx],
                False,
                lengths[has_merge] - 1,
            )
        return result

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Heap-based equivalent of :meth:`_merge_in_rounds` for a single long word."""
        size, heap = len(symbols), []
        symbols.append(self._no_piece)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 2))

        def push_candidate(left: int, right: int) -> None:
            if (
                piece_id := self._merges.get(symbols[left] << 32 | symbols[right])
            ) is not None:
                heapq.heappush(heap, (int(self._ranks[piece_id]), left, piece_id))

        for left in range(size):
            push_candidate(left, left + 1)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            right = next_idx[left]
            if self._merges.get(symbols[left] << 32 | symbols[right]) == piece_id:
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return symbols[:size]


def _parse_model_proto(model_bytes: bytes) -> "sentencepiece_model_pb2.ModelProto":
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    if (
        trainer.model_type != trainer.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or {entry.type for entry in proto.pieces}
        & {piece_types.USER_DEFINED, piece_types.UNUSED}
    ):
        raise ValueError(
            "only plain BPE models with byte fallback and no normaliser are supported"
        )
    return proto


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", str(data, "utf-8", "surrogateescape")
        )
