"""NumPy helpers for batches of texts stored in a contiguous byte buffer.

``offsets`` always has one more entry than there are rows: row ``i`` spans the elements ``offsets[i]:offsets[i + 1]``.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def make_byte_class(members: bytes) -> bytes:
    """Build a lookup table of the given bytes for use with ``in_byte_class``."""
    return bytes(byte in members for byte in range(256))


NOT_SPACE = make_byte_class(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
ALPHANUMERIC = make_byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)

# SplitMix64 constants: the golden ratio as a 64-bit fraction, and the two mixing multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROW_OVERHEAD_BYTES = 64
_COMPARISON_BATCH_SIZE = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate seeded odd multipliers, each of which defines a permutation of the unsigned 32-bit integers."""
    return (
        mix64(mix64(np.array([seed])) + np.arange(count, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a class built by ``make_byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_per_row(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce the elements of each row with ``ufunc``. Empty rows yield 0."""
    result = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first entry is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the queries found and the indices of those matches."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most the size of the last row."""
    boundaries = run_offsets(change_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of an Arrow string array without nulls."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, limit: int = 1 << 20
) -> list[pa.Array]:
    """Group whole texts into one or more chunks of about ``limit`` bytes, counting a fixed overhead per row."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    return [texts[row_slice] for row_slice in chunk_slices(sizes, limit)] or [texts]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's elements."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_int64_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window starting at each position as an integer, wrapping around at the end."""
    wrapped = np.concatenate((data, np.resize(data[:8], 8)))
    return np.ndarray(len(data), dtype, wrapped, strides=1)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: each word's start and end in ``data``, and per-text offsets into the words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_class: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes in ``byte_class``. If ``lower`` is set, lowercase ASCII letters."""
        data, offsets = flatten_bytes(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        starts, ends = find_true_runs(in_byte_class(data, byte_class), offsets)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array with one element per word."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        windows = sliding_int64_windows(self.data)
        sizes = self.ends - self.starts

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(8 - remaining, 0)
            return mix64(
                (windows[positions] << excess_bits.view(np.uint64))
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        hashes[long_words] += reduce_per_row(
            np.add,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
            ),
            sizes_to_offsets(n_blocks),
        )
        return hashes


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams of each text. A text with fewer than ``n`` words yields one zero-padded n-gram."""
    counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(counts, n))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    rolling_hashes = padded[:-n].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - n]
    ngram_counts = np.maximum(counts - n + 1, 1)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], ngram_counts)]
    ), sizes_to_offsets(ngram_counts)


def count_hashes_per_row(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct hashes (truncated to 44 bits), counts and offsets, for up to 2**19 rows."""
    keys = np.sort(
        offsets_to_row_indices(offsets) << 44 | (hashes >> 20).view(np.int64)
    )
    key_offsets = run_offsets(change_mask(keys))
    distinct_keys = keys[key_offsets[:-1]]
    return (
        distinct_keys & (1 << 44) - 1,
        np.diff(key_offsets),
        np.searchsorted(key_offsets, offsets),
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    if not len(starts):
        return np.zeros(size, bool)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def longest_common_extension(
    values: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    limits: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """Return the match length from each pair of positions, capped at its limit. Use ``step=-1`` to match backwards.

    Pairs that still match are compared in exponentially growing strides, so long matches take few iterations.
    """
    lengths = np.zeros(len(left_pos), np.int64)
    active = np.flatnonzero(limits > 0)
    stride = 1
    while len(active):
        deltas = step * (lengths[active] + np.arange(stride)[:, None])
        mismatches = values.take(left_pos[active] + deltas, mode="clip") != values.take(
            right_pos[active] + deltas, mode="clip"
        )
        has_mismatch = mismatches.any(axis=0)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=0), stride)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        stride = min(2 * stride, _COMPARISON_BATCH_SIZE // (len(active) + 1) + 1)
    return np.minimum(lengths, np.maximum(limits, 0))
