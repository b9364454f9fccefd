"""Bit-sliced index arithmetic and top-k selection, after Rinfret, O'Neil and O'Neil (SIGMOD 2001).

An integer column is stored as one bitmap per bit position, least significant first. A bitmap has
one bit per row, in 64-bit words along the last axis, so every operation processes 64 rows at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")

# Queries are batched until their operands reach this many words, which fit in a CPU cache.
_WORDS_PER_STEP = 1 << 20


class Slices(NamedTuple):
    """An integer matrix stored as column minimums (``floors``) and bit-sliced offsets from them.

    ``bitmaps`` has shape ``(n_bits, n_columns, n_words)``.
    """

    floors: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Slices":
        """Bit-slice a matrix of 64-bit integers, using as many bits as the widest column needs."""
        minimums = matrix.min(axis=0)
        offsets = np.ascontiguousarray((matrix - minimums).T).view(np.uint64)
        n_bits = max(int(offsets.max(initial=0)).bit_length(), 1)
        return cls(
            minimums,
            np.array([pack_bitmap(offsets >> bit & 1) for bit in range(n_bits)]),
        )


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the flags along the last axis into a bitmap."""
    packed = np.packbits(flags.astype(bool), axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [
        (0, -packed.shape[-1] % WORD_DTYPE.itemsize)
    ]
    return np.ascontiguousarray(np.pad(packed, padding)).view(WORD_DTYPE)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers of the same shape. The result is one bit wider."""
    total = np.empty((len(left) + 1, *left.shape[1:]), WORD_DTYPE)
    carry = np.zeros(left.shape[1:], WORD_DTYPE)
    for sum_bits, left_bits, right_bits in zip(total, left, right, strict=False):
        half_sum = left_bits ^ right_bits
        np.bitwise_xor(half_sum, carry, out=sum_bits)
        carry &= half_sum
        carry |= left_bits & right_bits
    total[-1] = carry
    return total


def weighted_sums(slices: Slices, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the inner product of every row with each row of ``weights``, as sums plus offsets.

    The sums are bit-sliced, with shape ``(n_bits, n_queries, n_words)``. The offsets are one
    integer per query, shared by all rows. A column is subtracted by adding its complement, so the
    sums are never negative.
    """
    n_bits, n_columns, n_words = slices.bitmaps.shape
    zero_column = np.zeros((n_bits, 1, n_words), WORD_DTYPE)
    operands = np.concatenate([slices.bitmaps, ~slices.bitmaps, zero_column], axis=1)
    offsets = weights.astype(object) @ slices.floors.astype(object)
    weight_digits = list(_signed_digits(weights))
    width = n_bits + n_columns.bit_length()
    total = np.zeros(
        (len(weight_digits) + width + 1, len(weights), n_words), WORD_DTYPE
    )
    for shift, signs in enumerate(weight_digits):
        operand_indices = np.where(
            signs == 0, 2 * n_columns, np.arange(n_columns) + n_columns * (signs < 0)
        )
        if n_terms := np.count_nonzero(signs, axis=1).max():
            partial_sum = _sum_terms(
                operands[:, np.sort(operand_indices, axis=1)[:, :n_terms].T]
            )
            partial_sum = np.pad(
                partial_sum, [(0, width - len(partial_sum)), (0, 0), (0, 0)]
            )
            total[shift : shift + width + 1] = add(
                total[shift : shift + width], partial_sum
            )
            offsets -= (signs < 0).sum(axis=1).astype(object) * (2**n_bits - 1 << shift)
    return total, offsets


def select_top(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-query bitmaps of the rows certain to be in the top ``k`` and those tied at the cutoff.

    Scans from the most significant bit down. Undecided rows with the bit set are selected if they
    all fit within ``k``; otherwise the undecided rows without it are discarded.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        higher = tied & bitmap
        fits = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(fits, selected | higher, selected)
        tied = np.where(fits, tied & ~bitmap, higher)
    return selected, tied


def iter_top_k_rows(
    slices: Slices, n_rows: int, weights: np.ndarray, excluded_rows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query index, row index and inner product for each query's top ``k`` rows.

    Ties go to the earlier row. ``excluded_rows`` holds one row to skip per query, or -1 for none.
    Rows are ranked by their exact product, which is then clipped to the int64 range.
    """
    limits = np.iinfo(np.int64)
    batch_size = max(_WORDS_PER_STEP // max(slices.bitmaps.size, n_rows), 1)
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        sums, offsets = weighted_sums(slices, weights[batch])
        selected, tied = select_top(
            sums, pack_bitmap(np.arange(n_rows) != excluded_rows[batch, None]), k
        )
        n_remaining = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
        hits = _first_set_bits(selected, k - n_remaining), _first_set_bits(
            tied, n_remaining
        )
        queries, rows = np.concatenate(hits, axis=1)
        products = _read(sums, queries, rows) + offsets[queries]
        yield start + queries, rows, products.clip(limits.min, limits.max).astype(
            np.int64
        )


def _signed_digits(weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the weights' digits (-1, 0, 1) in non-adjacent form, which has the fewest non-zeros."""
    while weights.any():
        signs = (weights & 1) * (2 - (weights & 3))
        yield signs
        weights = (weights >> 1) + (signs < 0)


def _sum_terms(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced numbers along the second axis by pairwise reduction."""
    while (count := terms.shape[1]) > 1:
        half = count // 2
        pair_sums = add(terms[:, :half], terms[:, half : 2 * half])
        if count % 2:
            unpaired = np.pad(terms[:, -1:], [(0, 1), (0, 0), (0, 0), (0, 0)])
            pair_sums = np.concatenate([pair_sums, unpaired], axis=1)
        terms = pair_sums
    return terms[:, 0]


def _first_set_bits(
    bitmaps: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate the first ``counts[i]`` set bits of bitmap ``i``, unpacking only the words needed."""
    popcounts = np.bitwise_count(bitmaps).astype(np.int64)
    n_needed = counts[:, None] - (popcounts.cumsum(axis=1) - popcounts)
    queries, words = np.nonzero((popcounts > 0) & (n_needed > 0))
    bits = np.unpackbits(
        bitmaps[queries, words, None].view(np.uint8), axis=1, bitorder="little"
    )
    hits, bit_positions = np.nonzero(
        bits & (bits.cumsum(axis=1) <= n_needed[queries, words, None])
    )
    return queries[hits], 64 * words[hits] + bit_positions


def _read(sums: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the bit-sliced sums at the given queries and rows as arbitrary-precision integers."""
    bits = sums[:, queries, rows // 64] >> (rows % 64).astype(WORD_DTYPE) & 1
    values = np.zeros(len(rows), object)
    for shift in range(0, len(bits), 64):
        limb = bits[shift : shift + 64]
        values += (2 ** np.arange(len(limb), dtype=WORD_DTYPE) @ limb).astype(
            object
        ) << shift
    return values
