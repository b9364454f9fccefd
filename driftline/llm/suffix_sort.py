"""Per-batch suffix sorting and minimiser routines for exact substring deduplication.

A *window* is the first ``width`` bytes of a suffix.
"""

import numpy as np

from driftline.llm.ragged import GOLDEN_GAMMA, sliding_uint64, find_run_offsets

DIGIT_BYTES = 8

_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask over ``data`` marking the ``starts`` whose window matches an earlier start's.

    Uses a most-significant-digit (MSD) radix sort of the suffixes, limited to ``width`` bytes. Each
    pass sorts by the next eight bytes, skipping buckets in which those bytes are all equal, and
    drops singleton buckets. The remaining buckets are exactly the repeated windows.
    """
    digits = sliding_uint64(data)
    suffixes = starts.copy()
    is_bucket_start = np.zeros(len(suffixes) + 1, bool)
    is_bucket_start[[0, -1]] = True
    for depth in [*range(0, width - DIGIT_BYTES, DIGIT_BYTES), width - DIGIT_BYTES]:
        digit = digits[depth:].take(suffixes)
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_bucket_start[1:-1])
        if not len(splits):
            continue
        bucket_ids = np.cumsum(is_bucket_start[:-1])
        needs_sort = np.zeros(bucket_ids[-1] + 1, bool)
        needs_sort[bucket_ids[splits]] = True
        indices = np.flatnonzero(needs_sort.take(bucket_ids))
        digit_order = indices[np.argsort(digit[indices])]
        order = digit_order[
            np.sort(bucket_ids[digit_order] << 32 | np.arange(len(indices)))
            & _LOW_32_BITS_MASK
        ]
        suffixes[indices], sorted_digits = suffixes[order], digit[order]
        is_bucket_start[indices[1:]] |= sorted_digits[1:] != sorted_digits[:-1]
        non_singletons = np.flatnonzero(~(is_bucket_start[:-1] & is_bucket_start[1:]))
        suffixes = suffixes[non_singletons]
        is_bucket_start = np.append(is_bucket_start[non_singletons], True)

    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes] = True
    is_repeat[np.minimum.reduceat(suffixes, np.flatnonzero(is_bucket_start[:-1]))] = (
        False
    )
    return is_repeat


def find_anchor_runs(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group the windows at the ascending ``starts`` into consecutive runs with the same anchor.

    A window's anchor is its minimiser (Roberts et al., 2004): the smallest hash among its k-mers,
    where k is about a third of the window length. Equal windows therefore have equal anchors.
    Returns each run's anchor, start position, window count and number of anchor occurrences.
    """
    hashes = sliding_uint64(data) * GOLDEN_GAMMA
    kmer_bytes = DIGIT_BYTES
    while 5 * kmer_bytes <= width:
        hashes = (
            hashes[:-kmer_bytes] ^ (hashes[:-kmer_bytes] >> 29)
        ) * GOLDEN_GAMMA + hashes[kmer_bytes:]
        kmer_bytes *= 2
    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    minima = hashes & ~np.uint64(_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered, n_kmers = 1, width - kmer_bytes + 1
    while step := min(n_covered, n_kmers - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    anchor_positions = minima[starts].astype(np.uint32)

    position_runs = find_run_offsets(anchor_positions)
    anchors = hashes[anchor_positions[position_runs[:-1]]]
    run_starts = starts[position_runs[:-1]]
    runs = find_run_offsets(anchors, run_starts - position_runs[:-1])
    return (
        anchors[runs[:-1]].view(np.int64),
        run_starts[runs[:-1]],
        np.diff(position_runs[runs]),
        np.diff(runs),
    )
