"""Find all runs in a word sequence using string synchronising sets (Kempa and Kociumaka 2019) at dyadic scales.

At scale t, every window of t words has a hash, except *periodic* windows, whose period is at most t / 3. A position is
selected if the first or last of the t + 1 windows starting there has the minimum hash. Selection depends only on the
position's context of 2t words, and any non-periodic span of 3t - 1 words contains the full context of a selected position.

Scale t finds periods from 3t - 1 up to the minimum period of the next scale. If a run's first period contains a selected
context, that context is selected again one period later, and the pair yields a candidate period. Otherwise the first
period lies in one periodic region and the second in the next, and these adjacent regions yield the candidate. Hashes
only generate candidates: each one is extended by comparing the actual words. Periods too short for any scale are found
by a direct scan.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from riskframe.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    longest_common_extension,
    coverage_mask,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_true_runs,
)

_FIRST_SCALE = 2
_NO_HASH = np.iinfo(np.uint64).max


class Stretches(NamedTuple):
    """Periodic word ranges: within each range, words that are one period apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    @classmethod
    def joined(cls, *parts: "Stretches") -> "Stretches":
        """Concatenate the given stretches."""
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each stretch."""
        return self.ends - self.starts

    def only(self, indexer: np.ndarray | slice) -> "Stretches":
        """Select stretches by index array, slice or boolean mask."""
        return Stretches(*(column[indexer] for column in self))


def _min_period(scale: int) -> int:
    return 3 * scale - 1


def _find_short_period_stretches(words: np.ndarray) -> Stretches:
    stretches = []
    for period in range(1, _min_period(_FIRST_SCALE)):
        starts, ends = find_true_runs(
            words[:-period] == words[period:], np.zeros(1, np.int64)
        )
        stretches.append(Stretches(starts, ends + period, np.full(len(starts), period)))
    return Stretches.joined(*stretches)


def _select_runs(maximal_stretches: Stretches) -> Stretches:
    """Return stretches of at least two periods, deduplicated to their smallest period and sorted by start, then end."""
    runs = maximal_stretches.only(
        maximal_stretches.lengths >= 2 * maximal_stretches.periods
    )
    sorted_runs = runs.only(np.lexsort(runs[::-1]))
    return sorted_runs.only(
        change_mask(sorted_runs.starts) | change_mask(sorted_runs.ends)
    )


def synchronising_set(
    hashes: np.ndarray, periodic_regions: Stretches, scale: int
) -> np.ndarray:
    """Return the selected positions, given the window hash at each position and the regions with periodic windows."""
    masked_hashes = np.where(
        coverage_mask(
            periodic_regions.starts, periodic_regions.ends - scale + 1, len(hashes)
        ),
        _NO_HASH,
        hashes >> 1,
    )
    sliding_min, width = masked_hashes, 1
    while width <= scale:
        step = min(width, scale + 1 - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    return np.flatnonzero(
        (np.minimum(masked_hashes[:-scale], masked_hashes[scale:]) == sliding_min)
        & (sliding_min != _NO_HASH)
    )


def _candidates_from_contexts(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> Stretches:
    """Return a candidate for each pair of positions with equal contexts whose distance is in this scale's period range.

    A selected context is not periodic, so it recurs fewer than twenty times within that distance.
    """
    position_bits = np.uint64(
        (len(context_hashes) + _min_period(2 * scale)).bit_length()
    )
    keys = np.sort(
        context_hashes[positions] << position_bits | positions.view(np.uint64)
    )
    candidates, active = [], np.arange(len(keys))
    for lag in count(1):
        active = active[active + lag < len(keys)]
        active = active[keys[active + lag] - keys[active] < _min_period(2 * scale)]
        starts, ends = (
            (keys[active + step] % (1 << position_bits)).view(np.int64)
            for step in (0, lag)
        )
        candidates.append(
            Stretches(starts, ends, ends - starts).only(
                ends - starts >= _min_period(scale)
            )
        )
        if not len(active):
            return Stretches.joined(*candidates)


def _candidates_from_adjacent_regions(
    words: np.ndarray, hashes: np.ndarray, periodic_regions: Stretches, scale: int
) -> Stretches:
    """Return a candidate for each shift in this scale's period range that aligns a periodic region with the next.

    The two regions must touch or overlap and repeat the same words. A candidate spans everything already known to
    match, which avoids a long comparison for every shift of two long regions.
    """
    long_regions = periodic_regions.only(periodic_regions.lengths >= _min_period(scale))
    adjacent = np.flatnonzero(
        (long_regions.ends[:-1] >= long_regions.starts[1:])
        & (long_regions.periods[:-1] == long_regions.periods[1:])
    )
    phases = concat_ranges(
        long_regions.starts[adjacent], long_regions.periods[adjacent]
    )
    pair_indices = np.repeat(adjacent, long_regions.periods[adjacent])
    left = long_regions.only(pair_indices)
    right = long_regions.only(pair_indices + 1)
    compare_lengths = left.periods * (hashes[phases] == hashes[right.starts])
    in_phase = (
        longest_common_extension(words, phases, right.starts, compare_lengths)
        == left.periods
    )

    min_shifts = (
        _min_period(scale) + (right.starts - phases - _min_period(scale)) % left.periods
    )
    n_shifts = in_phase * -((min_shifts - _min_period(2 * scale)) // left.periods)
    row_indices = offsets_to_row_indices(sizes_to_offsets(n_shifts))
    left = left.only(row_indices)
    right = right.only(row_indices)
    shifts = min_shifts[row_indices] + left.periods * concat_ranges(
        np.zeros_like(n_shifts), n_shifts
    )
    starts = np.maximum(left.starts, right.starts - shifts)
    ends = np.minimum(left.ends + shifts, right.ends)
    return Stretches(starts, ends, shifts).only(ends - starts >= 2 * shifts)


def _extend_candidates(words: np.ndarray, candidates: Stretches) -> Stretches:
    """Extend candidates to maximal stretches. Each is scanned only as far as the next candidate with the same period."""
    starts, ends, periods = candidates.only(
        np.lexsort((candidates.starts, candidates.periods))
    )
    has_next = np.roll(~change_mask(periods), -1)
    next_starts = np.roll(starts, -1)
    gaps = np.where(has_next, next_starts + periods - ends, len(words))
    extensions = longest_common_extension(words, ends - periods, ends, gaps)
    is_last = extensions < gaps
    starts, periods = (column[np.roll(is_last, 1)] for column in (starts, periods))
    starts = starts - longest_common_extension(
        words, starts - 1, starts + periods - 1, starts, step=-1
    )
    return Stretches(starts, (ends + extensions)[is_last], periods)


def find_runs(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Stretches]:
    """Find all runs in texts encoded as non-negative word ids, and return each run's text index along with the runs.

    Positions are relative to the concatenated texts.
    """
    # Insert a unique sentinel before and after each text so that no match crosses a text boundary.
    words = np.insert(word_ids, offsets, -1 - np.arange(len(offsets)))
    runs = _select_runs(_find_short_period_stretches(words))
    max_text_length = np.diff(offsets).max(initial=0)
    scale, hashes = 1, mix64(words)
    while 2 * _min_period(scale) <= max_text_length:
        context_hashes = mix64(hashes[:-scale] * GOLDEN_RATIO_64 + hashes[scale:])
        if scale >= _FIRST_SCALE:
            periodic_regions = runs.only(
                (3 * runs.periods <= scale) & (runs.lengths >= scale)
            )
            candidates = Stretches.joined(
                _candidates_from_contexts(
                    synchronising_set(hashes, periodic_regions, scale),
                    context_hashes,
                    scale,
                ),
                _candidates_from_adjacent_regions(
                    words, hashes, periodic_regions, scale
                ),
            )
            runs = _select_runs(
                Stretches.joined(runs, _extend_candidates(words, candidates))
            )
        scale, hashes = 2 * scale, context_hashes
    text_indices = np.searchsorted(offsets + np.arange(len(offsets)), runs.starts) - 1
    return text_indices, Stretches(
        runs.starts - text_indices - 1, runs.ends - text_indices - 1, runs.periods
    )
