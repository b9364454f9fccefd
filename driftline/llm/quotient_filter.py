"""A counting quotient filter using the rank-and-select layout of Pandey et al. (2017).

A fingerprint's high bits (the quotient) determine its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or immediately
after the previous run. The n-th set bit in ``occupied`` corresponds to the n-th set bit in
``run_ends``. Counts above one use a variable-length encoding with one slot per digit after the
remainder, so even a count of a billion needs only a few slots.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from driftline.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)

FILTER_SCHEMA = (
    "quotient_bits long, remainder_bits long,"
    " occupied binary, run_ends binary, is_digit binary, slots binary"
)

_MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True)
class QuotientFilter:
    """An exact multiset of fingerprints. Its fields match the columns of ``FILTER_SCHEMA``."""

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    is_digit: bytes
    slots: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a minimally sized filter from ascending, distinct fingerprints of ``bits`` bits."""
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)
        n_slots = 1 + -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_starts = lengths_to_offsets(n_slots)[:-1]
        starts = packed_starts + np.maximum.accumulate(quotients - packed_starts)

        used_slots = concat_ranges(starts, n_slots)
        index_in_entry = used_slots - np.repeat(starts, n_slots)
        size = used_slots.max(initial=0) + 1
        slots = np.zeros(size, _slot_dtype(remainder_bits))
        digits = np.repeat(counts - 1, n_slots) >> remainder_bits * np.maximum(
            index_in_entry - 1, 0
        )
        slots[used_slots] = digits % (1 << remainder_bits)
        slots[starts] = remainders
        ends = (starts + n_slots - 1)[find_run_offsets(quotients)[1:] - 1]
        bitmaps = [
            _pack_bitmap(positions, size)
            for positions in (quotients, ends, used_slots[index_in_entry > 0])
        ]
        return cls(quotient_bits, remainder_bits, *bitmaps, slots.tobytes())

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters of any size losslessly by combining sorted entries and summing counts."""
        fingerprints, counts = map(
            np.concatenate, zip(*map(cls.entries, filters), strict=True)
        )
        # The stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        runs = find_run_offsets(fingerprints[order])
        return cls.build(
            fingerprints[order[runs[:-1]]], segment_sums(counts[order], runs), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        quotients = np.flatnonzero(_unpack_bitmap(self.occupied))
        ends = np.flatnonzero(_unpack_bitmap(self.run_ends))
        starts = np.maximum(quotients, np.append(0, ends + 1)[:-1])
        used_slots = concat_ranges(starts, ends + 1 - starts)
        values = np.frombuffer(self.slots, _slot_dtype(self.remainder_bits))[
            used_slots
        ].astype(np.int64)
        offsets = np.flatnonzero(
            np.append(~_unpack_bitmap(self.is_digit)[used_slots], True)
        )
        index_in_entry = np.arange(len(used_slots)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        count_terms = (
            values << self.remainder_bits * np.maximum(index_in_entry - 1, 0)
        ) * (index_in_entry > 0)
        fingerprints = (
            np.repeat(quotients, ends + 1 - starts) << self.remainder_bits | values
        )
        return fingerprints[offsets[:-1]], 1 + segment_sums(count_terms, offsets)


def _slot_dtype(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << remainder_bits) - 1).newbyteorder("<")


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
