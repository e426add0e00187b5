"""MinHash sketches and exact Jaccard similarity for word n-gram sets."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    Words,
    change_mask,
    find,
    ngram_hashes,
    mix64,
    odd_multipliers,
)

_MATMUL_BLOCK_COLUMNS = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` min-hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity must lie in (0, 1], and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(similarity) >= recall:
                min_bands = (
                    1
                    if similarity == 1
                    else math.log1p(-recall) / math.log1p(-(similarity**rows))
                )
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes are too few for a recall of {recall} at a similarity of {similarity}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def minhash_signatures(
    ngrams: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Compute one row of ``count`` min-hashes per set. All sets must be non-empty."""
    hashes32 = ngrams.astype(np.uint32)
    signatures = np.empty((len(offsets) - 1, count), np.uint32)
    permuted = np.empty_like(hashes32)
    for i, multiplier in enumerate(odd_multipliers(count, seed)):
        signatures[:, i] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), offsets[:-1]
        )
    return signatures


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams."""
    words = Words.split(texts)
    ngrams, offsets = ngram_hashes(words.hashes(), words.offsets, n)
    sorted_hashes = map(np.sort, np.split(ngrams, offsets[1:])[:-1])
    return [hashes[change_mask(hashes)] for hashes in sorted_hashes]


def sketch(n: int, banding: Banding, seed: int, texts: pa.Array) -> pa.Array:
    """Compute the ``digest`` of each text's n-gram set and its LSH ``buckets``, one hash per band."""
    sets = ngram_sets(texts, n)
    offsets = np.cumsum([0, *map(len, sets)])
    signatures = minhash_signatures(
        np.concatenate([np.zeros(0, np.uint64), *sets]),
        offsets,
        banding.bands * banding.rows,
        seed,
    )
    buckets = mix64(np.arange(banding.bands))
    for row in np.split(signatures, banding.rows, axis=1):
        buckets = mix64(buckets ^ row)
    sketches = {
        "digest": pa.array(
            [hashlib.sha256(ngram_set).digest()[:16] for ngram_set in sets], pa.binary()
        ),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * banding.bands, buckets.view(np.int64).ravel()
        ),
    }
    return pa.record_batch(sketches).to_struct_array()


def similarity_to_majority(
    sets: list[np.ndarray], reference_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute each set's exact Jaccard similarity to the n-grams found in more than half of ``reference_sets``."""
    ngrams, counts = np.unique(np.concatenate(reference_sets), return_counts=True)
    majority_set = ngrams[2 * counts > len(reference_sets)]
    intersection_sizes = np.array(
        [
            len(np.intersect1d(majority_set, ngram_set, assume_unique=True))
            for ngram_set in sets
        ]
    )
    return intersection_sizes / (
        len(majority_set) + np.array(list(map(len, sets))) - intersection_sizes
    )


def jaccard_matrix(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left/right pair by multiplying incidence matrices."""
    sizes = [np.array(list(map(len, sets))) for sets in (left_sets, right_sets)]
    left = np.concatenate(left_sets)
    right = np.concatenate(right_sets)
    sorted_left = np.sort(left)
    distinct_left = sorted_left[change_mask(sorted_left)]
    shared_ngrams = distinct_left[find(np.sort(right), distinct_left)[0]]

    nonzero_indices = []
    for ngrams, set_sizes in zip((left, right), sizes):
        found, columns = find(shared_ngrams, ngrams)
        nonzero_indices.append(
            (np.repeat(np.arange(len(set_sizes)), set_sizes)[found], columns)
        )

    def build_incidence_block(side: int, block_start: int) -> np.ndarray:
        rows, columns = nonzero_indices[side]
        matrix = np.zeros(
            (
                len(sizes[side]),
                min(_MATMUL_BLOCK_COLUMNS, len(shared_ngrams) - block_start),
            ),
            np.float32,
        )
        in_block = (columns >= block_start) & (
            columns < block_start + _MATMUL_BLOCK_COLUMNS
        )
        matrix[rows[in_block], columns[in_block] - block_start] = 1
        return matrix

    intersection_sizes = np.zeros((len(left_sets), len(right_sets)))
    for block_start in range(0, len(shared_ngrams), _MATMUL_BLOCK_COLUMNS):
        intersection_sizes += (
            build_incidence_block(0, block_start)
            @ build_incidence_block(1, block_start).T
        )
    return intersection_sizes / (sizes[0][:, None] + sizes[1] - intersection_sizes)
