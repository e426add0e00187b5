"""Exact byte-level substring deduplication: remove every passage that also occurs in a document with a smaller id.

A corpus-wide suffix array would not fit in one task, so sliding windows are partitioned to co-locate equal ones:

1. Documents are hash-partitioned into small blocks. Each window gets an *anchor* (a minimizer): the minimum hash of
   its substrings of about half its length. Equal windows have equal anchors, and adjacent windows usually do.
2. Each block's distinct anchors are shuffled. An anchor unique to one document rules out its windows. Every other
   anchor gets a partition key (the ``home`` column), derived from a pseudo-random priority of one of its documents, so
   the windows of a copied passage share a key. A common phrase that occurs in many different contexts gets a dedicated
   key. Only if that key would still be skewed is each window keyed by its own hash, because every byte is then
   shuffled once per window that contains it.
3. Passages are grouped by partition key, and a Burrows-Wheeler index separates equal windows from merely similar ones.
   They are first deduplicated within their block. Passages whose anchor occurs in more than ``fan_in`` blocks then go
   through a tree reduction that forwards only the earliest copy of each window; all others are shuffled once. Even a
   passage shared by a third of the corpus therefore sends at most ``fan_in`` full copies to any task.
4. The duplicate spans are shuffled back to their blocks and removed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    change_mask,
    sliding_int64_windows,
    find,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    reduce_per_row,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from riskframe.llm.frames import select_docs_with_id
from riskframe.llm.passages import PASSAGE_SCHEMA, resolve_repeats
from riskframe.llm.routing import BUNDLE_SCHEMA, ShuffleRoute
from riskframe.session import get_parallelism
from riskframe.sources.local import collect_single_row

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"

# An anchor is sent with its bucket id as a 32-bit hash plus a ``note`` bit field. From high to low, the field holds the
# priority within the block (12 bits), the nearest bin below for the count of extra contexts (3), and a shared flag (1).
_ANCHOR_REQUEST_DTYPE = np.dtype([("hash", "<u4"), ("note", "<u2")])
_VARIETY_BINS = np.array([0, 1, 2, 4, 10, 30, 90, 255])
# The two low bits of a partition key flag that the anchor is in several documents, and that it needs tree reduction.
_ANCHOR_RESPONSE_DTYPE = np.dtype([("hash", "<u4"), ("home", "<u4")])
_SHARED, _WIDESPREAD = 1, 2
# An anchor gets a dedicated key if its context count exceeds both this minimum and one per this many block bytes.
_LEAST_CROWD = 32
_BLOCK_BYTES_PER_SURROUNDING = 2048
# Above this multiple of that threshold, the anchor is skewed and its key contains only the two flag bits.
_SKEW_FACTOR = 8
_LEAST_BLOCKS_PER_BUCKET = 4
_MOST_BLOCKS_PER_BUCKET = 16
_BLOCKS_PER_TASK = 16
_MIN_BLOCK_BYTES, _ROW_BYTES = 1 << 16, 16
_WINDOWS_PER_STEP = 1 << 15
# A document gets a new priority every 64 KiB, so that a long duplicate is spread over many partition keys.
_BUCKET_BITS = 16


@dataclass(frozen=True)
class _Block:
    """A block's concatenated texts, sorted so that the layout does not depend on input row order."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].to_numpy(),
            *flatten_bytes(rows["text"]),
        )


def _split_into_windows(passages: pa.Table, window: int) -> pa.Table:
    """Split passages with skewed anchors into single windows, each keyed by its content hash to spread the load."""
    is_skewed = (passages["home"].to_numpy() >> 2 == 0) & passages[
        "text"
    ].is_valid().to_numpy()
    if not is_skewed.any():
        return passages
    skewed = passages.filter(is_skewed)
    data, offsets = flatten_bytes(skewed["text"])
    n_windows = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    rows = offsets_to_row_indices(sizes_to_offsets(n_windows))
    words64 = sliding_int64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in (*range(0, window - 8, 8), window - 8):
        hashes = mix64(hashes + words64[starts + byte_offset])
    windows = {
        "block": skewed["block"].take(rows),
        "position": skewed["position"].to_numpy()[rows] + starts - offsets[rows],
        "length": np.full(len(rows), window),
        "doc_id": skewed["doc_id"].take(rows),
        "home": hashes.view(np.int64) << 2 | skewed["home"].to_numpy()[rows],
        "text": to_binary_array(
            sliding_window_view(data, window)[starts].ravel(),
            np.arange(len(rows) + 1) * window,
        ),
    }
    return pa.concat_tables([passages.filter(~is_skewed), pa.table(windows)])


def _window_minimizers(words64: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's anchor from the 64-bit words starting at each byte position."""
    n_limbs = max(window // 16, 1)
    limbs = words64 * GOLDEN_RATIO_64
    limbs ^= limbs >> 32
    hashes = np.zeros(len(limbs) - 8 * (n_limbs - 1), np.uint64)
    for limb in range(n_limbs):
        hashes += limbs[8 * limb :][: len(hashes)]
        hashes *= GOLDEN_RATIO_64
    width, target_width = 1, window - 8 * n_limbs + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


@dataclass(frozen=True)
class _RepeatSearch:
    """Stages that reduce the corpus to candidate passages. Each processes one block or one bucket of anchors."""

    window: int
    n_buckets: int
    most_surroundings: int
    fan_in: int

    def _runs(
        self, block: _Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start, end and anchor of each run of consecutive windows that share an anchor."""
        n_windows = max(len(block.data) - self.window + 1, 0)
        words64 = sliding_int64_windows(block.data)
        window_limits = np.maximum(
            block.offsets[1:] - self.window + 1, block.offsets[:-1]
        )
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.offsets] = is_boundary[window_limits] = True

        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
            chunk_end = min(chunk_start + _WINDOWS_PER_STEP, n_windows)
            minimizers = _window_minimizers(
                words64[chunk_start : chunk_end + self.window - 8], self.window
            )
            run_starts = np.flatnonzero(
                change_mask(minimizers) | is_boundary[chunk_start:chunk_end]
            )
            starts.append(run_starts + chunk_start)
            hashes.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        hashes = mix64(np.concatenate(hashes))
        ends = np.append(starts, n_windows)[1:]
        rows = np.searchsorted(block.offsets, starts, "right") - 1
        anchors = ((hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        is_within_doc = starts < window_limits[rows]
        return (
            rows[is_within_doc],
            starts[is_within_doc],
            ends[is_within_doc],
            anchors[is_within_doc],
        )

    def announce(self, texts: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, packed into one message per bucket."""
        block = _Block.of(texts)
        rows, starts, ends, anchors = self._runs(block)
        words64 = sliding_int64_windows(block.data)
        context_hashes = (
            words64[starts] * GOLDEN_RATIO_64 + words64[ends + self.window - 9]
        )
        segment_ids = (starts - block.offsets[rows] >> _BUCKET_BITS).view(np.uint64)
        priorities = (
            mix64(mix64(block.doc_ids)[rows] + segment_ids).astype(np.uint16) << 4
        )

        order = np.argsort(anchors)
        anchors, rows = anchors[order], rows[order]
        group_starts = np.flatnonzero(change_mask(anchors))
        is_shared = np.minimum.reduceat(rows, group_starts) < np.maximum.reduceat(
            rows, group_starts
        )
        is_new_context = change_mask(context_hashes[order]) & ~change_mask(anchors)
        context_bins = np.digitize(
            np.add.reduceat(is_new_context, group_starts),
            (_VARIETY_BINS[:-1] + _VARIETY_BINS[1:]) / 2,
        )
        packed = np.empty(len(group_starts), _ANCHOR_REQUEST_DTYPE)
        packed["hash"] = anchors[group_starts]
        packed["note"] = (
            np.minimum.reduceat(priorities[order], group_starts)
            | context_bins << 1
            | is_shared
        )

        buckets = anchors[group_starts] >> 32
        bucket_offsets = run_offsets(change_mask(buckets))
        id_columns = {
            "block": np.full(len(bucket_offsets) - 1, block.number),
            "bucket": buckets[bucket_offsets[:-1]],
        }
        return pa.table(
            {**id_columns, "anchors": to_binary_array(packed, bucket_offsets)}
        )

    def match(self, requests: pa.Table) -> pa.Table:
        """Keep a bucket's anchors that occur in several documents, and key each by its minimum priority."""
        data, offsets = flatten_bytes(requests["anchors"])
        packed = data.view(_ANCHOR_REQUEST_DTYPE)
        offsets = offsets // _ANCHOR_REQUEST_DTYPE.itemsize
        order = np.argsort(packed["hash"])
        group_offsets = run_offsets(change_mask(packed["hash"][order]))
        metadata = packed["note"][order]
        senders = np.repeat(requests["block"].to_numpy(), np.diff(offsets))[order]
        priorities = (
            mix64(senders << 12 | metadata >> 4).astype(np.uint32) << 2
            | metadata & _SHARED
        )
        sizes = np.diff(group_offsets)
        group_keys = reduce_per_row(np.minimum, priorities, group_offsets)
        group_keys[sizes > 1] |= _SHARED
        group_keys[sizes > self.fan_in] |= _WIDESPREAD
        n_contexts = reduce_per_row(
            np.add, _VARIETY_BINS[metadata >> 1 & 7], group_offsets
        )
        hot_groups = np.flatnonzero(n_contexts > self.most_surroundings)
        dedicated_keys = packed["hash"][order[group_offsets[hot_groups]]] << 2
        dedicated_keys[
            n_contexts[hot_groups] > _SKEW_FACTOR * self.most_surroundings
        ] = 0
        # A dedicated key receives only a short fragment of each copy, so its tree reduction threshold is much higher.
        group_keys[hot_groups] = (
            dedicated_keys
            | _SHARED
            | (sizes[hot_groups] > self.fan_in**2) * _WIDESPREAD
        )
        partition_keys = np.empty(len(packed), np.uint32)
        partition_keys[order] = np.repeat(group_keys, sizes)

        shared_indices = np.flatnonzero(partition_keys & _SHARED)
        records = np.empty(len(shared_indices), _ANCHOR_RESPONSE_DTYPE)
        records["hash"], records["home"] = (
            packed["hash"][shared_indices],
            partition_keys[shared_indices],
        )
        block_offsets = np.searchsorted(shared_indices, offsets)
        responses = requests.select(["block", "bucket"]).append_column(
            "anchors", to_binary_array(records, block_offsets)
        )
        return responses.filter(np.diff(block_offsets) > 0)

    def extract(self, texts: pa.Table, responses: pa.Table) -> pa.Table:
        """Extract a block's passages (maximal runs of windows with one partition key) and resolve local duplicates."""
        block = _Block.of(texts)
        responses = responses.sort_by("bucket")
        data, offsets = flatten_bytes(responses["anchors"])
        records = data.view(_ANCHOR_RESPONSE_DTYPE)
        sizes = np.diff(offsets) // _ANCHOR_RESPONSE_DTYPE.itemsize
        shared_anchors = (
            np.repeat(responses["bucket"].to_numpy(), sizes) << 32 | records["hash"]
        )

        rows, starts, ends, anchors = self._runs(block)
        found, record_indices = find(shared_anchors, anchors)
        rows = rows[found]
        starts = starts[found]
        ends = ends[found]
        partition_keys = records["home"][record_indices].astype(np.int64)
        passage_offsets = run_offsets(
            change_mask(partition_keys) | (starts != np.roll(ends, 1))
        )
        first_runs = passage_offsets[:-1]
        last_runs = passage_offsets[1:] - 1
        lengths = ends[last_runs] - starts[first_runs] + self.window - 1
        passages = {
            "block": np.full(len(first_runs), block.number),
            "position": starts[first_runs],
            "length": lengths,
            "doc_id": block.doc_ids[rows[first_runs]],
            "home": partition_keys[first_runs],
            "text": to_binary_array(
                block.data[concat_ranges(starts[first_runs], lengths)],
                sizes_to_offsets(lengths),
            ),
        }
        return _split_into_windows(
            resolve_repeats(pa.table(passages), self.window, keep_open=True),
            self.window,
        )


def _resolve_tree_level(passages: pa.Table, window: int) -> pa.Table:
    """Run one tree reduction level. Only widespread passages stay unresolved; the rest have all their copies here."""
    is_widespread = passages["home"].to_numpy() & _WIDESPREAD > 0
    return pa.concat_tables(
        resolve_repeats(passages.filter(is_widespread == keep_open), window, keep_open)
        for keep_open in (False, True)
    )


def _choose_bucket_count(n_blocks: int, fan_in: int) -> int:
    """Choose a bucket count that avoids a relay hop if task memory allows; each hop rewrites every anchor to disk."""
    default_count = math.ceil(n_blocks / _LEAST_BLOCKS_PER_BUCKET)
    return (
        min(default_count, fan_in)
        if n_blocks <= fan_in * _MOST_BLOCKS_PER_BUCKET
        else default_count
    )


def _remove_spans(texts: pa.Table, settled: pa.Table) -> pa.Table:
    block = _Block.of(texts)
    is_removed = np.zeros(len(block.data), bool)
    is_removed[
        concat_ranges(settled["position"].to_numpy(), settled["length"].to_numpy())
    ] = True
    starts, ends = find_true_runs(is_removed, block.offsets)
    span_offsets = np.searchsorted(starts, block.offsets)
    spans = {
        "start": starts - np.repeat(block.offsets[:-1], np.diff(span_offsets)),
        "length": ends - starts,
    }
    result = {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.offsets),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.record_batch(spans).to_struct_array()
        ),
        "kept": to_binary_array(
            block.data[~is_removed],
            block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        ),
    }
    return pa.table(result)


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 4 << 20, fan_in: int = 512
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may start
    or end mid-character. Substrings are matched on the original input and never cross document boundaries. Repeats
    within one document are preserved, and null or too-short texts are kept in full. Rows that share an id are all
    returned and are not deduplicated against each other. Rows with a null id are dropped, other columns are ignored,
    texts are never truncated, and empty input gives empty output. ``block_bytes`` and ``fan_in`` do not affect the
    result.
    """
    if min_length < 8 or fan_in < 2:
        raise ValueError(
            "Repeats must have at least 8 bytes, and at least two blocks must meet at a time."
        )
    texts = select_docs_with_id(docs).withColumn("text", F.col("text").cast("binary"))
    total_bytes = (
        collect_single_row(texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)))[0]
        or 1
    )
    # Anchors are sent as one message per (block, bucket) pair, so neither is made smaller than needed to use all cores.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(4 * n_cores, math.ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )
    max_contexts = max(
        total_bytes // n_blocks // _BLOCK_BYTES_PER_SURROUNDING, _LEAST_CROWD
    )
    search = _RepeatSearch(
        min_length, _choose_bucket_count(n_blocks, fan_in), max_contexts, fan_in
    )
    # Each task sorts its blocks, so limit the blocks per task to avoid spilling to disk.
    n_tasks = max(
        get_parallelism(docs.sparkSession), math.ceil(n_blocks / _BLOCKS_PER_TASK)
    )

    def hash_partition(*keys: str) -> Column:
        return F.expr(f"pmod(xxhash64({', '.join(keys)}), {n_blocks})")

    def group_by_block() -> GroupedData:
        """Group the texts by block. All three calls produce the same plan, so the texts are shuffled only once."""
        return (
            texts.withColumn("block", hash_partition("doc_id"))
            .repartition(n_tasks, "block")
            .groupBy("block")
        )

    request_route = ShuffleRoute("block", "bucket", "anchors", search.n_buckets, fan_in)
    response_route = ShuffleRoute("bucket", "block", "anchors", n_blocks, fan_in)
    requests = request_route.deliver(
        group_by_block().applyInArrow(
            lambda block: request_route.send(search.announce(block)), BUNDLE_SCHEMA
        )
    )
    responses = response_route.deliver(
        requests.applyInArrow(
            lambda bucket: response_route.send(
                search.match(request_route.unpack(bucket))
            ),
            BUNDLE_SCHEMA,
        )
    )
    cogrouped = group_by_block().cogroup(responses)
    passages = cogrouped.applyInArrow(
        lambda block, anchors: search.extract(block, response_route.unpack(anchors)),
        PASSAGE_SCHEMA,
    )
    blocks_per_branch = fan_in
    while blocks_per_branch < n_blocks:
        branch_expr = (
            f"IF((home & {_WIDESPREAD}) = 0, 0, block DIV {blocks_per_branch})"
        )
        branch_shards = passages.withColumn(
            "shard", hash_partition("home", branch_expr)
        ).groupBy("shard")
        passages = branch_shards.applyInArrow(
            lambda shard: _resolve_tree_level(shard, min_length), PASSAGE_SCHEMA
        )
        blocks_per_branch *= fan_in
    final_shards = passages.withColumn("shard", hash_partition("home")).groupBy("shard")
    duplicate_spans = final_shards.applyInArrow(
        lambda shard: resolve_repeats(shard, min_length, keep_open=False),
        PASSAGE_SCHEMA,
    )
    removals = duplicate_spans.select("block", "position", "length").groupBy("block")
    return (
        group_by_block().cogroup(removals).applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )
