"""Find the windows in a set of passages that also occur in a document with a smaller id.

A passage table holds each passage's source ``block`` and ``position``, its ``length``, ``doc_id``, ``home`` and
``text``. ``home`` is the partition key, which is the same for identical windows. A row with null text is resolved: it
marks a byte range to remove.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    reduce_per_row,
    chunk_slices,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from riskframe.llm.bwt import group_equal_substrings

PASSAGE_SCHEMA = (
    "block long, position long, length long, doc_id long, home long, text binary"
)

# Multiple ``home`` groups are indexed together, up to a size that fits in the CPU cache.
_INDEX_BYTES = 1 << 16
_SLICE_BYTES = 1 << 20


def _resolve_with_index(
    passages: pa.Table, window: int, keep_open: bool
) -> Iterator[pa.Table]:
    """Resolve windows that also occur in an earlier document here. With ``keep_open``, yield the rest as passages."""
    data, offsets = flatten_bytes(passages["text"])
    # A window that crosses a passage boundary belongs to no document.
    is_valid_window = np.ones(len(data), bool)
    is_valid_window[
        concat_ranges(offsets[1:] - (window - 1), np.full(len(passages), window - 1))
    ] = False
    doc_ids = np.where(
        is_valid_window,
        np.repeat(passages["doc_id"].to_numpy(), np.diff(offsets)),
        np.iinfo(np.int64).max,
    )

    order, is_group_start = group_equal_substrings(data, window)
    group_offsets = run_offsets(is_group_start)
    doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    def merge_windows(mask: np.ndarray, is_resolved: bool) -> pa.Table:
        starts, ends = find_true_runs(mask, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        lengths = ends - starts + window - 1
        columns = {
            name: passages[name].to_numpy()[rows] for name in passages.column_names[:-1]
        }
        columns |= {
            "position": columns["position"] + starts - offsets[rows],
            "length": lengths,
        }
        if is_resolved:
            # Resolved rows need no further comparison, so they can go to any partition.
            partition_keys = mix64(columns["block"] << 32 | columns["position"]).view(
                np.int64
            )
            return pa.table(
                columns
                | {"home": partition_keys, "text": pa.nulls(len(rows), pa.binary())}
            )
        return pa.table(
            columns
            | {
                "text": to_binary_array(
                    data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
                )
            }
        )

    yield merge_windows(is_valid_window & is_duplicate, is_resolved=True)
    if keep_open:
        yield merge_windows(is_valid_window & ~is_duplicate, is_resolved=False)


def _resolve_in_slices(
    passages: pa.Table, window: int, keep_open: bool
) -> Iterator[pa.Table]:
    """Like ``_resolve_with_index``, but first deduplicate a large ``home`` group slice by slice."""
    slices = list(chunk_slices(passages["length"].to_numpy(), _SLICE_BYTES))
    if len(slices) > 1:
        resolved, unresolved = zip(
            *(
                _resolve_with_index(passages[rows], window, keep_open=True)
                for rows in slices
            )
        )
        yield from resolved
        passages = pa.concat_tables(unresolved)
    yield from _resolve_with_index(passages, window, keep_open)


def resolve_repeats(table: pa.Table, window: int, keep_open: bool) -> pa.Table:
    """Resolve duplicate windows among these passages, passing already resolved rows through unchanged.

    With ``keep_open``, windows that occur in no earlier document here are kept as passages for later comparison.
    """
    table = pa.table(
        {
            name: table[name]
            for name in ("block", "position", "length", "doc_id", "home", "text")
        }
    )
    results = [table.filter(pc.is_null(table["text"]))]
    passages = table.filter(pc.is_valid(table["text"])).sort_by("home")

    group_offsets = run_offsets(change_mask(passages["home"].to_numpy()))
    doc_ids = passages["doc_id"].to_numpy()
    has_multiple_docs = reduce_per_row(
        np.minimum, doc_ids, group_offsets
    ) < reduce_per_row(np.maximum, doc_ids, group_offsets)
    if keep_open:
        results.append(
            passages.filter(np.repeat(~has_multiple_docs, np.diff(group_offsets)))
        )
    passages = passages.filter(np.repeat(has_multiple_docs, np.diff(group_offsets)))
    group_offsets = sizes_to_offsets(np.diff(group_offsets)[has_multiple_docs])
    for chunk in chunk_slices(
        reduce_per_row(np.add, passages["length"].to_numpy(), group_offsets),
        _INDEX_BYTES,
    ):
        results.extend(
            _resolve_in_slices(
                passages[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                window,
                keep_open,
            )
        )
    return pa.concat_tables(results).combine_chunks()
