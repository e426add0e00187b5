"""Repeated substring detection in small texts using the Burrows-Wheeler transform (Beller et al. 2013)."""

import numpy as np

from riskframe.llm.arrays import change_mask, sliding_int64_windows, concat_ranges


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first ``depth`` bytes."""
    keys = sliding_int64_windows(data, ">u8").astype(np.uint64)
    prefix_length = 8
    rank_bits = max(len(data).bit_length(), 16)
    while True:
        suffix_array = np.argsort(keys)
        if prefix_length >= depth:
            return suffix_array
        ranks = np.empty(len(data), np.uint64)
        ranks[suffix_array] = np.cumsum(
            change_mask(keys[suffix_array]), dtype=np.uint64
        )
        keys = ranks
        for step in range(1, 64 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        prefix_length *= 64 // rank_bits


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array of the sorted rotations from the BWT alone, capped at ``limit``.

    Rotations that share a prefix form an interval. At each level, every interval is extended backwards by each byte
    that precedes it. An extension that ends where no shorter prefix's interval ended sets the LCP value there, and only
    those extensions continue to the next level. Entries still unset after ``limit`` levels keep the value ``limit``.
    """
    size = len(bwt)
    first_to_last = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.int64)
    last_to_first[first_to_last] = np.arange(size)
    # For each position, find the previous and next occurrence of the same byte.
    is_bucket_start = change_mask(bwt[first_to_last])
    prev_occurrence = np.where(is_bucket_start, -1, np.roll(first_to_last, 1))[
        last_to_first
    ]
    next_occurrence = np.roll(np.where(is_bucket_start, size, first_to_last), -1)[
        last_to_first
    ]

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        # The extended intervals are disjoint, so their starts and ends pair up in sorted order.
        starts = np.sort(
            last_to_first[
                positions[prev_occurrence[positions] < np.repeat(starts, widths)]
            ]
        )
        ends = (
            np.sort(
                last_to_first[
                    positions[next_occurrence[positions] >= np.repeat(ends, widths)]
                ]
            )
            + 1
        )
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]


def group_equal_substrings(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions, ordered so equal ``length``-byte substrings are adjacent, and a mask of group starts."""
    suffix_array = build_suffix_array(data, length)
    return suffix_array, build_lcp_array(data[suffix_array - 1], length) < length
