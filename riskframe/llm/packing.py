"""Pack tokenized documents into fixed-capacity sequences using harmonic bin packing.

A piece longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a sequence of that class holds
exactly k pieces. Pieces are never compared with each other, so each task packs its own documents without a shuffle.

Plain harmonic packing can leave a sequence almost half empty. Documents are therefore split so that every piece is
within ``slack`` tokens of the upper bound of its class, and the pieces left in a task's open sequences are concatenated
at the end.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import text_or_empty
from riskframe.llm.tokenizing import Encoder

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


class HarmonicBins:
    """A harmonic bin packer that keeps one open sequence per size class."""

    def __init__(self, capacity: int, slack: int):
        self._capacity, self._slack = capacity, slack
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, remainder: Piece) -> Iterator[list[Piece]]:
        """Split a document into pieces, and yield any sequences they complete."""
        while length := min(len(remainder.ids), self._capacity):
            if self._capacity // (self._capacity // length) - length > self._slack:
                length = self._capacity // (self._capacity // length + 1)
            piece, remainder = remainder.split(length)
            size_class = self._capacity // length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def finish(self) -> Iterator[list[Piece]]:
        """Flush the open sequences, concatenating them so that at most one is partially filled."""
        sequence, free_space = [], self._capacity
        for remainder in (
            piece for _, pieces in sorted(self._open.items()) for piece in pieces
        ):
            while len(remainder.ids):
                piece, remainder = remainder.split(free_space)
                sequence.append(piece)
                if not (free_space := free_space - len(piece.ids)):
                    yield sequence
                    sequence, free_space = [], self._capacity
        if sequence:
            yield sequence


def _to_record_batch(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    schema = pa.schema(
        {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
    )
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _pack_partition(
    definition: Broadcast,
    capacity: int,
    slack: int,
    separator: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark runs one task per core, so the tokenizer must not start its own threads.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    bins = HarmonicBins(capacity, slack)
    separator_ids = np.array([separator], np.uint32)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        # Workers are reused, and the tokenizer cannot use memory that Arrow's pool retains from earlier work.
        pa.default_memory_pool().release_unused()
        encoder = encoder or Encoder(definition.value)
        for rows, ids, offsets in encoder.encode(batch["text"]):
            full_sequences = []
            for doc_id, token_ids in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                full_sequences.extend(
                    bins.add(
                        Piece(
                            doc_id,
                            0,
                            len(token_ids) + 1,
                            np.concatenate((token_ids, separator_ids), dtype="<u4"),
                        )
                    )
                )
            yield _to_record_batch(full_sequences, sequence_ids)
    yield _to_record_batch(bins.finish(), sequence_ids)
    del encoder
    pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    separator: int = 0,
    slack: int = 8,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    Each document is encoded as its token ids followed by ``separator``, so a null or empty text yields only the
    separator. ``ids`` holds a piece's token ids as little-endian 32-bit integers. A sequence's pieces are adjacent
    rows, and sequence ids are unique but not consecutive. Every row is packed, including duplicates and rows with a
    null id. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored, texts are never truncated, and empty
    input returns no rows.

    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if capacity < 1 or slack < 0:
        raise ValueError(
            "The capacity must be positive, and the slack must not be negative."
        )
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = f"{', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, ids binary"
    return texts.mapInArrow(
        partial(_pack_partition, definition, capacity, slack, separator), schema
    )


def padded_sequences(
    pieces: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Return ``n_tokens`` and ``ids`` per ``sequence_id``, padded to capacity unless ``n_tokens`` is a power of two."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length_expr = f"IF(bit_count(n_tokens) = 1, 0, INT({capacity} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{padding.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    return sequences.withColumn("ids", F.expr(f"concat(ids, {padding_expr})"))
