"""A trie over letter-count vectors, used to find candidate word pairs at edit distance one.

Letters are assigned to groups, and a word's vector holds its letter count for each group. The trie has one level per
group and one leaf per vector. A single edit decrements at most one count and increments at most one other, so a
depth-first search may deviate from a word's own path twice: once by -1 and once by +1. For any two neighbouring leaves,
only one reaches the other by taking the -1 step first. The search only follows that direction, so each pair is found
once.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    change_mask,
    flatten_code_points,
    longest_common_extension,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# A vector is packed into one integer with three bits per level, top level first. Counts saturate at seven, which can
# reduce the distance between the vectors of long words but never increases it.
N_LEVELS, _BITS = 20, 3
_MAX_LEVEL_COUNT = (1 << _BITS) - 1
_SHIFTS = _BITS * np.arange(N_LEVELS)[::-1]

# The count deviations that a search may apply, in the order in which it must apply them.
_BUDGET = (-1, +1)
_NO_NODE = -1


def assign_letter_groups(frequencies: Mapping[int, int]) -> np.ndarray:
    """Map each code point to a trie level, greedily assigning the most frequent letters to the least loaded group."""
    levels = np.zeros(max(frequencies, default=0) + 1, np.uint8)
    load_heap = [(0, level) for level in range(N_LEVELS)]
    for letter in sorted(
        frequencies, key=lambda letter: (-frequencies[letter], letter)
    ):
        load, level = load_heap[0]
        heapq.heapreplace(load_heap, (load + frequencies[letter], level))
        levels[letter] = level
    return levels


@dataclass(frozen=True)
class Spellings:
    """A batch of words stored as a flat array of code points with per-word offsets."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        """Build from an Arrow string array."""
        return cls(*flatten_code_points(words))

    def vectors(self, levels: np.ndarray) -> np.ndarray:
        """Return each word's packed count vector, given the ``levels`` from ``assign_letter_groups``."""
        flat_indices = (
            offsets_to_row_indices(self.offsets) * N_LEVELS + levels[self.letters]
        )
        counts = np.bincount(
            flat_indices, minlength=(len(self.offsets) - 1) * N_LEVELS
        ).reshape(-1, N_LEVELS)
        return (np.minimum(counts, _MAX_LEVEL_COUNT) << _SHIFTS).sum(axis=1)

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pairs of distinct words: their common prefix and suffix must cover all but one letter of the longer."""
        starts, ends = (
            (self.offsets[left + side], self.offsets[right + side]) for side in (0, 1)
        )
        sizes = ends[0] - starts[0], ends[1] - starts[1]
        prefix_len = longest_common_extension(self.letters, *starts, np.minimum(*sizes))
        suffix_len = longest_common_extension(
            self.letters,
            ends[0] - 1,
            ends[1] - 1,
            np.minimum(*sizes) - prefix_len,
            step=-1,
        )
        return prefix_len + suffix_len == np.maximum(*sizes) - 1

    def gapped(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Hash each word with a wildcard substituted for each letter, and with a wildcard inserted at each position.

        Two words are one edit apart if a substitution hash of one equals a substitution or insertion hash of the other.
        """
        sizes = np.diff(self.offsets)
        positional_codes = (
            concat_ranges(np.zeros_like(sizes), sizes) << 21 | self.letters
        )
        cumsums, shifted_cumsums = (
            np.insert(mix64(positional_codes + (step << 21)).cumsum(), 0, 0).view(
                np.int64
            )
            for step in (0, 1)
        )

        def compute_hashes(
            n_gaps: np.ndarray, n_replaced: int, suffix_cumsums: np.ndarray
        ) -> pa.ListArray:
            gaps = concat_ranges(self.offsets[:-1], n_gaps)
            word_idx = offsets_to_row_indices(sizes_to_offsets(n_gaps))
            prefix_hash = cumsums[gaps] - cumsums[self.offsets[word_idx]]
            suffix_hash = (
                suffix_cumsums[self.offsets[word_idx + 1]]
                - suffix_cumsums[gaps + n_replaced]
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(n_gaps), prefix_hash + suffix_hash
            )

        return compute_hashes(sizes, 1, cumsums), compute_hashes(
            sizes + 1, 0, shifted_cumsums
        )


class Trie:
    """A trie over sorted, distinct vectors. A search ends at a leaf, whose id is the index of its vector."""

    def __init__(self, vectors: np.ndarray):
        self._children = []
        parents = np.zeros(len(vectors), np.int32)
        for shift in _SHIFTS:
            nodes = np.cumsum(change_mask(vectors >> shift), dtype=np.int32) - 1
            # The extra last column is a sentinel for out-of-range counts (below zero or above the maximum).
            children = np.full(
                (parents.max(initial=0) + 1, _MAX_LEVEL_COUNT + 2), _NO_NODE, np.int32
            )
            children[parents, vectors >> shift & _MAX_LEVEL_COUNT] = nodes
            self._children.append(children)
            parents = nodes

    def child(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each node's child for the given count, or ``_NO_NODE`` if there is none."""
        return self._children[level][nodes, counts]

    def destination(self, level: int, nodes: np.ndarray) -> np.ndarray | None:
        """Return the nodes if they are leaves, or None if all searches must continue."""
        return nodes if level == N_LEVELS else None


class ShardRoutingTrie:
    """The upper levels of a trie that is range-partitioned at ``borders``. A search ends once it is within one shard."""

    def __init__(self, borders: np.ndarray):
        self._borders = borders

    def child(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each node's child for the given count. A node id is the packed path from the root."""
        return np.where(
            (counts >= 0) & (counts <= _MAX_LEVEL_COUNT),
            nodes << _BITS | counts,
            _NO_NODE,
        )

    def destination(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the shard that contains all of each node's leaves, or ``_NO_NODE`` if they span several shards."""
        shift = _BITS * (N_LEVELS - level)
        first, last = (
            self._borders.searchsorted(bounds, "right")
            for bounds in (nodes << shift, (nodes + 1 << shift) - 1)
        )
        return np.where(first == last, first, _NO_NODE)


def search(
    tree: Trie | ShardRoutingTrie, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``vectors`` with the leaves or shards that they reach within the edit budget.

    The traversal is depth-first and vectorized: vectors are processed as one batch for as long as they apply the same
    deviations.
    """
    counts = [
        (vectors >> shift & _MAX_LEVEL_COUNT).astype(np.int8) for shift in _SHIFTS
    ]
    stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), _BUDGET)]
    while stack:
        level, query_idx, nodes, budget = stack.pop()
        if (destinations := tree.destination(level, nodes)) is not None:
            is_pending = destinations == _NO_NODE
            yield query_idx[~is_pending], destinations[~is_pending]
            query_idx = query_idx[is_pending]
            nodes = nodes[is_pending]
        if len(query_idx):
            query_counts = counts[level][query_idx]
            for n_used, delta in enumerate((0, *budget[:1])):
                children = tree.child(level, nodes, query_counts + delta)
                if len(valid_idx := np.flatnonzero(children != _NO_NODE)):
                    stack.append(
                        (
                            level + 1,
                            query_idx[valid_idx],
                            children[valid_idx],
                            budget[n_used:],
                        )
                    )
