"""BPE merging with a priority queue of adjacent symbol pairs that form a piece, ordered by score and then position.

The highest-priority pair is merged, the two new pairs replace the ones it invalidated, and this repeats until no
candidates remain. A long text keeps its queue in a heap. Short texts are batched as rows of one matrix and merged in
vectorized steps.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd


class PieceMerger:
    """Merges symbols into the pieces listed in ``ids``. ``scores`` has an entry for every id in the model."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._none = len(scores)
        self._ranks = np.unique(
            np.append(np.negative(scores), np.inf), return_inverse=True
        )[1].astype(np.int32)
        self._rank_of = dict(zip(ids, self._ranks[list(ids.values())].tolist()))
        merges = {
            ids[text[:split_at]] << 32 | ids[text[split_at:]]: piece_id
            for text, piece_id in ids.items()
            for split_at in range(1, len(text))
            if text[:split_at] in ids and text[split_at:] in ids
        }
        self._pairs, self._merged = pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), self._none], np.int32
        )

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to the characters of a single text of any length, and return the resulting symbols."""
        symbols = list(text)
        size = len(text)
        get_rank = self._rank_of.get
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        # Heap entries are (rank, start, end). An entry is stale if either symbol has been merged since it was pushed.
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(text[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if not symbols[start] or middle >= end or next_pos[middle] != end:
                continue
            symbols[start], symbols[middle] = text[start:end], ""
            next_pos[start], prev_pos[end] = end, start
            if start and (rank := get_rank(text[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(text[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[end]))
        return list(filter(None, symbols))

    def _spelled(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
        ]

    def merge_together(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge many short ranges of ``ids`` in place. Each range ends up with its pieces first, padded with -1.

        Each merge shortens a text by one symbol, so a text is added to the matrix once the longer ones have shrunk to
        its length. The last column is a sentinel that acts as the neighbor of both ends.
        """
        initial_candidates = self._spelled(ids, np.roll(ids, -1))
        max_size = sizes.max(initial=0)
        active_starts, (symbols, candidates) = starts[:0], np.zeros(
            (2, 0, max_size + 1), np.int32
        )
        for width in range(max_size, 0, -1):
            new_starts = starts[sizes == width]
            positions = new_starts[:, None] + np.arange(width)
            new_symbols, new_candidates = np.full(
                (2, len(new_starts), width + 1), self._none, np.int32
            )
            new_symbols[:, :-1], new_candidates[:, :-2], ids[positions] = (
                ids[positions],
                initial_candidates[positions[:, :-1]],
                -1,
            )
            active_starts = np.append(active_starts, new_starts)
            symbols, candidates = np.vstack((symbols, new_symbols)), np.vstack(
                (candidates, new_candidates)
            )

            best_pos = self._ranks.take(candidates).argmin(axis=1)
            merged_ids = candidates[np.arange(len(best_pos)), best_pos]
            is_done = merged_ids == self._none
            ids[active_starts[is_done, None] + np.arange(width)] = symbols[is_done, :-1]

            keep_mask = ~is_done[:, None] & (np.arange(width + 1) != best_pos[:, None])
            symbols, candidates = (
                matrix[keep_mask].reshape(-1, width) for matrix in (symbols, candidates)
            )
            active_starts = active_starts[~is_done]
            best_pos = best_pos[~is_done]
            merged_ids = merged_ids[~is_done]
            rows = np.arange(len(symbols))
            symbols[rows, best_pos] = merged_ids
            candidates[rows, best_pos - 1] = self._spelled(
                symbols[rows, best_pos - 1], merged_ids
            )
            candidates[rows, best_pos] = self._spelled(
                merged_ids, symbols[rows, best_pos + 1]
            )
