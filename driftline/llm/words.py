"""Word splitting and shingling for text batches. Delimiters are space and U+0009 to U+000D."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from driftline.llm.ragged import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words and each text's word offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then apply :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words, offsets = folded_words(texts)
    encoded = words.dictionary_encode()
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short one still fills a complete shingle.
    padded_offsets = lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_strings(
        encoded.dictionary
    )[encoded.indices.to_numpy()]
    rolling_hash = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hash = (
            rolling_hash * GOLDEN_GAMMA
            + word_hashes[shift : shift + padded_offsets[-1]]
        )

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(rolling_hash[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:stop].sort()
    run_offsets = find_run_offsets(hashes, offsets_to_segment_ids(offsets))
    return hashes[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)
