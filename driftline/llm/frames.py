"""Store texts as independent Zstandard frames, so seeking to a unit decompresses only one frame.

A *framed text* is a struct of its ``frames`` and, per frame, the cumulative counts of ``units`` and
``chars`` (code points) that start in or before it. With ``by_words``, a unit is a run of ASCII
letters or any other single character; otherwise it is always a single character. Frames end on
character boundaries, so a long unit may span several frames.

Concatenated frames form a valid Zstandard stream, so parts of a text can be reordered with Spark's
array functions without decompressing them. The functions here are deterministic column expressions:
they return a result for every row and leave other columns unchanged.
"""

import hashlib
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, try_element_at, zeroifnull

from driftline.llm.batches import byte_slices
from driftline.llm.documents import null_to_empty
from driftline.llm.ragged import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

FRAME_BYTES = 1 << 14
COMPRESSION_LEVEL = 3

_FRAMED_SCHEMA = (
    "frames array<binary>, units array<long>, chars array<long>, by_words boolean"
)
_PART_TYPE = pa.struct({"frames": pa.list_(pa.binary()), "chars": pa.int64()})
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MAX_UTF8_CHAR_BYTES = 4
_ROWS_PER_STEP = 256


def frame_text(
    text: Column | str, frame_bytes: int = FRAME_BYTES, *, by_words: bool = True
) -> Column:
    """Compress text into frames of about ``frame_bytes`` of input each (none if null or empty)."""
    if frame_bytes < _MAX_UTF8_CHAR_BYTES:
        raise ValueError("a frame must have room for any character")

    @arrow_udf(_FRAMED_SCHEMA)
    def compress_frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        for texts in batches:
            for row_slice in byte_slices(texts):
                yield _frame_batch(texts[row_slice], frame_bytes, by_words, compressor)

    return compress_frames(null_to_empty(text))


def constant_frame(text: str) -> Column:
    """Return a literal column holding ``text`` compressed as a single frame."""
    return lit(zstandard.compress(text.encode(), COMPRESSION_LEVEL))


def count_units(framed: Column) -> Column:
    """Return the number of units without decompressing any frame."""
    return zeroifnull(try_element_at(framed["units"], lit(-1)))


def split_frames(framed: Column, split_points: Column) -> Column:
    """Split a framed text at ascending unit offsets into parts with ``frames`` and ``chars``.

    Only frames containing a split point are decompressed, and their slices are recompressed as new
    frames. A split point past the last unit is clamped to the end. An empty part has no frames.
    """

    @arrow_udf("array<struct<frames: array<binary>, chars: long>>")
    def split_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        splitter = _FrameSplitter()
        for texts, point_lists in batches:
            for text_chunk, point_chunk in zip(
                _iter_row_chunks(texts), _iter_row_chunks(point_lists), strict=True
            ):
                parts = [
                    splitter.split(points, **text)
                    for text, points in zip(text_chunk, point_chunk, strict=True)
                ]
                yield pa.array(parts, pa.list_(_PART_TYPE))

    return split_batches(framed, split_points)


def frames_sha256(frames: Column | str) -> Column:
    """Return the hex SHA-256 of the original text, decompressing one frame at a time."""

    @arrow_udf("string")
    def digest_frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress

        def digest(row_frames: list[bytes]) -> str:
            hasher = hashlib.sha256()
            for frame in row_frames:
                hasher.update(decompress(frame))
            return hasher.hexdigest()

        for batch in batches:
            yield from (
                pa.array(map(digest, rows), pa.string())
                for rows in _iter_row_chunks(batch)
            )

    return digest_frames(frames)


def decode_frames(frames: Column | str) -> Column:
    """Decompress the frames and concatenate them into a string."""

    @arrow_udf("binary")
    def decompress_frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for rows in _iter_row_chunks(batch):
                yield pa.array(
                    [b"".join(map(decompress, row)) for row in rows], pa.binary()
                )

    return decompress_frames(frames).cast("string")


def _iter_row_chunks(column: pa.Array) -> Iterator[list]:
    for start in range(0, len(column), _ROWS_PER_STEP):
        yield column[start : start + _ROWS_PER_STEP].to_pylist()


def _find_unit_and_char_starts(
    data: np.ndarray, by_words: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the UTF-8 bytes that start a unit and that start a character."""
    is_char_start = data & 0xC0 != 0x80
    is_unit_start = is_char_start.copy()
    if by_words:
        is_letter = _IS_LETTER[data]
        is_unit_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return is_unit_start, is_char_start


def _frame_batch(
    texts: pa.Array,
    frame_bytes: int,
    by_words: bool,
    compressor: zstandard.ZstdCompressor,
) -> pa.StructArray:
    data, offsets = from_binary_array(texts)
    is_unit_start, is_char_start = _find_unit_and_char_starts(data, by_words)
    n_frames = -(-np.diff(offsets) // frame_bytes)
    frame_offsets = lengths_to_offsets(n_frames)
    text_indices = np.repeat(np.arange(len(texts)), n_frames)
    is_unit_start[offsets[text_indices]] = is_char_start[offsets[text_indices]]

    frame_indices = concat_ranges(np.zeros_like(n_frames), n_frames)
    starts = offsets[text_indices] + frame_indices * frame_bytes
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts -= ~is_char_start[starts] & (frame_indices > 0)
    bounds = np.append(starts, len(data))
    frames = pa.array(
        map(compressor.compress, np.split(data, bounds)[1:-1]), pa.binary()
    )

    def cumulative_counts(mask: np.ndarray) -> np.ndarray:
        totals = lengths_to_offsets(segment_sums(mask, bounds))
        return totals[1:] - totals[frame_offsets[text_indices]]

    fields = [
        to_list_array(values, frame_offsets)
        for values in (
            frames,
            cumulative_counts(is_unit_start),
            cumulative_counts(is_char_start),
        )
    ]
    names = ["frames", "units", "chars", "by_words"]
    return pc.make_struct(*fields, pa.repeat(by_words, len(texts)), field_names=names)


class _FrameSplitter:
    def __init__(self):
        self._compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def split(
        self,
        split_points: Sequence[int],
        frames: list[bytes],
        units: list[int],
        chars: list[int],
        by_words: bool,
    ) -> list[tuple[list[bytes], int]]:
        """Split one framed text and return the frames and character count of each part."""
        end = (len(frames), 0, chars[-1] if frames else 0)
        frame_cache = {}

        def locate(unit: int) -> tuple[int, int, int]:
            """Return a unit's frame index, byte offset in that frame and text character offset."""
            frame_index = bisect_right(units, unit)
            if frame_index == len(frames):
                return end
            if frame_index not in frame_cache:
                data = self._decompress(frames[frame_index])
                frame_cache[frame_index] = data, *_find_unit_and_char_starts(
                    np.frombuffer(data, np.uint8), by_words
                )
            _, is_unit_start, is_char_start = frame_cache[frame_index]
            # Index from the end of the frame, since it may start in the middle of a unit.
            byte_offset = int(np.flatnonzero(is_unit_start)[unit - units[frame_index]])
            return (
                frame_index,
                byte_offset,
                chars[frame_index] - int(np.count_nonzero(is_char_start[byte_offset:])),
            )

        def compress_slice(
            frame_index: int, start: int, stop: int | None
        ) -> list[bytes]:
            return (
                []
                if start == stop
                else [self._compress(frame_cache[frame_index][0][start:stop])]
            )

        parts, (first_frame, start, char_start) = [], (0, 0, 0)
        for last_frame, stop, char_stop in [*map(locate, split_points), end]:
            if first_frame == last_frame:
                part_frames = compress_slice(first_frame, start, stop)
            else:
                head = (
                    compress_slice(first_frame, start, None)
                    if start
                    else [frames[first_frame]]
                )
                part_frames = [
                    *head,
                    *frames[first_frame + 1 : last_frame],
                    *compress_slice(last_frame, 0, stop),
                ]
            parts.append((part_frames, char_stop - char_start))
            first_frame, start, char_start = last_frame, stop, char_stop
        return parts
