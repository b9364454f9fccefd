"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), over the token ids of one shard.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after
the ids have been stably sorted by the previous bit. The planes use no more space than the raw ids,
and support access, count and occurrence queries in one step per plane.
"""

from collections.abc import Sequence

import numpy as np

from driftline.llm.ragged import lengths_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# Process long arrays in chunks that fit in the CPU cache.
_STEP = 1 << 16


def build_bit_planes(ids: np.ndarray) -> list[bytes]:
    """Build one bit plane for each bit of the largest id."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    planes = []
    for bit in reversed(range(max_id.bit_length())):
        packed, zeros, ones = [], [ids[:0]], []
        for start in range(0, len(ids), _STEP):
            chunk = ids[start : start + _STEP]
            is_set = (chunk & (1 << bit)) != 0
            packed.append(np.packbits(is_set, bitorder="little"))
            zeros.append(chunk.compress(~is_set))
            ones.append(chunk.compress(is_set))
        planes.append(b"".join(packed))
        np.concatenate(zeros + ones, out=ids)
    return planes


class BitPlane:
    """A bit vector with a cumulative popcount per 512-bit block, for rank and select queries."""

    def __init__(self, packed: bytes, size: int):
        self.bytes = np.zeros((size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        self.bytes[: len(packed)] = np.frombuffer(packed, np.uint8)
        self._blocks = self.bytes.view("<u8").reshape(-1, _WORDS_PER_BLOCK)
        self._ones = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.n_zeros = size - int(self._ones[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self.bytes[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(offset[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64).astype(
            np.uint64
        )
        masked = self._blocks[block] & ((np.uint64(1) << n_bits) - np.uint64(1))
        return self._ones[block] + np.bitwise_count(masked).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each 0-based n in ``ranks``."""
        counts = (
            self._ones if bit else np.arange(len(self._ones)) * _BLOCK_BITS - self._ones
        )
        block = np.searchsorted(counts, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self._blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        block_offsets = lengths_to_offsets(
            counts[unique_blocks + 1] - counts[unique_blocks]
        )
        bit_indices = np.flatnonzero(bits == bit)[
            block_offsets[inverse] + ranks - counts[block]
        ]
        return block * _BLOCK_BITS + bit_indices % _BLOCK_BITS

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """Query a sequence of ``size`` ids encoded by :func:`build_bit_planes`."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.size = size
        self._planes = [BitPlane(plane, size) for plane in planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token: int) -> int:
        """Return the number of occurrences of ``token``."""
        return len(self._bottom_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        bottom_range = self._bottom_range(token)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting the sorts, last plane first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        merged = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self._planes)):
            ids[plane.n_zeros :] |= 1 << shift
            zeros = ids[: plane.n_zeros]
            ones = ids[plane.n_zeros :]
            for start in range(0, self.size, _STEP):
                chunk = merged[start : start + _STEP]
                packed = plane.bytes[start // 8 :]
                is_set = np.unpackbits(
                    packed, count=len(chunk), bitorder="little"
                ).view(bool)
                zero_indices = np.flatnonzero(~is_set)
                one_indices = np.flatnonzero(is_set)
                chunk[zero_indices], zeros = (
                    zeros[: len(zero_indices)],
                    zeros[len(zero_indices) :],
                )
                chunk[one_indices], ones = (
                    ones[: len(one_indices)],
                    ones[len(one_indices) :],
                )
            ids, merged = merged, ids
        return ids

    def _bottom_range(self, token: int) -> range:
        """Return the contiguous range that ``token`` occupies after the last plane's sort."""
        if not 0 <= token < 1 << len(self._planes):
            return range(0)
        bounds = np.array([0, self.size])
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            bounds = plane.descend(bounds, token >> shift & 1)
        return range(*bounds)
