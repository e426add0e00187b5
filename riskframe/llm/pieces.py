"""SentencePiece encoding and decoding for BPE vocabularies (Sennrich et al. 2016; Kudo and Richardson 2018).

A text starts as one symbol per character, and ``riskframe.llm.piece_agenda`` merges adjacent symbols in score order.
No merge can span two bytes that are never adjacent in any piece, so texts are split into segments at those boundaries.
Segments are deduplicated within a batch, and each distinct segment is encoded once.

Token ids are stored as one binary of little-endian uint32 values per text, as in ``riskframe.llm.packing``.
"""

import re
import struct
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_code_points,
    flatten_bytes,
    offsets_to_row_indices,
    reduce_per_row,
    concat_ranges,
    chunk_texts,
)
from riskframe.llm.frames import inlining_barrier, text_or_empty
from riskframe.llm.piece_agenda import PieceMerger
from riskframe.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)

# Up to this many characters, a linear scan of a segment's merge candidates is cheaper than maintaining a heap.
_SHORT_SEGMENT = 48

# This byte never occurs in valid UTF-8, so it serves as a placeholder for control pieces until the text is assembled.
_CONTROL_BYTE = b"\xff"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class TokenizerMismatch(Exception):
    """Raised when the result for a text differs from that of the sentencepiece library."""


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_id_lists(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    if (offsets % 4).any():
        raise ValueError("Ids must take four bytes each.")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4"))


class PieceEncoder:
    """Batch text encoder. Works on literal spaces throughout, substituting them for ``SPACE_MARK`` in the pieces."""

    def __init__(self, model: PieceModel, add_bos_eos: bool):
        self._model = model
        self._frame = [
            _pack_ids([piece_id] * add_bos_eos)
            for piece_id in (model.begin_id, model.end_id)
        ]
        vocab = {
            piece.text.replace(SPACE_MARK, " "): (piece_id, piece)
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind in (NORMAL, USER_DEFINED) and " " not in piece.text
        }
        self._ids = {text: piece_id for text, (piece_id, _) in vocab.items()}
        self._agenda = PieceMerger(self._ids, [piece.score for piece in model.pieces])
        self._byte_ids = {
            int(text[1:-1], 16): n
            for n, (text, _, kind) in enumerate(model.pieces)
            if kind == BYTE
        }
        self._unknown_id = next(
            n for n, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
        )

        user_symbols = sorted(
            (text for text, (_, piece) in vocab.items() if piece.kind == USER_DEFINED),
            key=len,
        )
        self._never_merged = (
            re.compile(f"({'|'.join(map(re.escape, reversed(user_symbols)))})")
            if user_symbols
            else None
        )
        self._is_border = np.ones((256, 256), bool)
        self._is_border[:, 0x80:0xC0] = False
        self._is_border[
            tuple(zip(*{pair for text in vocab for pair in pairwise(text.encode())}))
        ] = False

        plain_chars = {text for text in vocab if len(text) == 1} - {
            text[0] for text in user_symbols
        }
        self._plain_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        self._plain_ids[list(map(ord, plain_chars))] = [
            self._ids[char] for char in plain_chars
        ]

    def _symbol_ids(self, symbol: str) -> list[int]:
        if symbol in self._ids or not self._byte_ids:
            return [self._ids.get(symbol, self._unknown_id)]
        return [
            self._byte_ids[byte] for byte in symbol.replace(" ", SPACE_MARK).encode()
        ]

    def _encode_alone(self, segment: str) -> bytes:
        symbols = []
        for i, part in enumerate(
            self._never_merged.split(segment) if self._never_merged else (segment,)
        ):
            symbols += [part] if i % 2 else self._agenda.merge(part)
        return _pack_ids(
            [piece_id for symbol in symbols for piece_id in self._symbol_ids(symbol)]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode short segments of normal-piece characters in one vectorised batch, and the rest individually."""
        code_points, offsets = flatten_code_points(segments)
        ids = self._plain_ids[code_points]
        sizes = np.diff(offsets)
        needs_fallback = (sizes > _SHORT_SEGMENT) | (
            reduce_per_row(np.minimum, ids, offsets) < 0
        )
        self._agenda.merge_together(
            ids, offsets[:-1][~needs_fallback], sizes[~needs_fallback]
        )
        valid_indices = np.flatnonzero(ids >= 0)
        fallback_ids = pa.array(
            map(self._encode_alone, segments.filter(needs_fallback).to_pylist()),
            pa.binary(),
        )
        return pc.replace_with_mask(
            to_binary_array(
                ids[valid_indices], np.searchsorted(valid_indices, offsets)
            ),
            needs_fallback,
            fallback_ids,
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(texts, " +", " ")
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}")
        if self._model.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(self._normalised(texts))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_border.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        segments = to_binary_array(data, starts).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary.cast(pa.string()))
        packed, segment_offsets = flatten_bytes(
            encoded.cast(pa.large_binary()).take(segments.indices)
        )
        ids = packed.view("<u4")
        offsets = segment_offsets[np.searchsorted(starts, offsets)] // 4
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_indices = np.flatnonzero(
                (ids != self._unknown_id)
                | change_mask(ids)
                | change_mask(offsets_to_row_indices(offsets))
            )
            ids = ids[keep_indices]
            offsets = np.searchsorted(keep_indices, offsets)
        return pc.binary_join_element_wise(
            self._frame[0], to_binary_array(ids, offsets), self._frame[1], b""
        )


class PieceDecoder:
    """Batch decoder for arbitrary token id sequences. Strips the leading space from pieces at the start of a text."""

    def __init__(self, model: PieceModel):
        self._model = model
        inner_surfaces = [self._surface(piece, opens=False) for piece in model.pieces]
        leading_surfaces = [
            self._surface(piece, model.adds_leading_space or model.squeezes_spaces)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.large_binary())
        skipped_text = SPACE_MARK if model.squeezes_spaces else None
        self._can_open = np.array(
            [
                piece.kind != CONTROL and piece.text != skipped_text
                for piece in model.pieces
            ]
        )

    def _surface(self, piece: Piece, opens: bool) -> bytes:
        if piece.kind == CONTROL:
            return _CONTROL_BYTE
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text[3:-1]).replace(
                _CONTROL_BYTE, "\ufffd".encode()
            )
        if piece.kind == UNKNOWN:
            return self._model.unknown_surface.encode()
        return (
            (piece.text.removeprefix(SPACE_MARK) if opens else piece.text)
            .replace(SPACE_MARK, " ")
            .encode()
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row's token ids to a string, replacing each invalid UTF-8 byte with U+FFFD."""
        id_lists = _unpack_id_lists(packed)
        vocab_size = len(self._model.pieces)
        ids = id_lists.values.to_numpy().copy()
        offsets = id_lists.offsets.to_numpy()
        if ids.max(initial=0) >= vocab_size:
            raise ValueError(
                f"There is no piece {ids.max()} in a vocabulary of {vocab_size}."
            )
        start_candidates = np.append(np.flatnonzero(self._can_open[ids]), len(ids))
        text_starts = start_candidates[np.searchsorted(start_candidates, offsets[:-1])]
        ids[
            concat_ranges(
                offsets[:-1], np.minimum(text_starts + 1, offsets[1:]) - offsets[:-1]
            )
        ] += vocab_size
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        parts_per_row = (
            data[start:end].tobytes().split(_CONTROL_BYTE)
            for start, end in pairwise(piece_offsets[offsets].tolist())
        )
        return pa.array(
            ["".join(map(_decode_utf8, parts)) for parts in parts_per_row], pa.string()
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


def _require_equal(actual: pa.Array, expected: list, texts: pa.Array) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        text = next(
            text
            for text, left, right in zip(
                texts.to_pylist(), actual.to_pylist(), expected
            )
            if left != right
        )
        raise TokenizerMismatch(
            f"The sentencepiece library disagrees on the text that starts with {text[:100]!r}."
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_bos_eos: bool = True, verify: bool = True
) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``, wrapped in BOS and EOS ids by default.

    With ``verify``, each batch is also encoded by the sentencepiece library, and any mismatch fails the job. Null or
    empty text yields no pieces, and invalid UTF-8 is read as U+FFFD. Ties between merges go to the leftmost. There is
    no shuffle or deduplication, so duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    if add_bos_eos and None in (model.begin_id, model.end_id):
        raise ValueError("The SentencePiece model has no begin or no end piece.")

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model, add_bos_eos)
        reference = SentencePieceProcessor(model_proto=model.serialized)
        for batch in batches:
            for texts in chunk_texts(batch.cast(pa.string())):
                ids = encoder.encode(texts)
                if verify:
                    options = {"add_bos": add_bos_eos, "add_eos": add_bos_eos}
                    _require_equal(
                        _unpack_id_lists(ids),
                        reference.encode(texts.to_pylist(), num_threads=1, **options),
                        texts,
                    )
                yield ids

    return docs.withColumn(
        "ids", inlining_barrier(encode_udf(F.make_valid_utf8(text_or_empty())))
    )


def decode_pieces(df: DataFrame, model: PieceModel, verify: bool = True) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, with no length limit.

    With ``verify``, each batch is also decoded by the sentencepiece library, and any mismatch fails the job. Null or
    empty ``ids`` decode to an empty string, and an out-of-vocabulary id is an error. All rows are preserved, and empty
    input gives empty output.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        reference = SentencePieceProcessor(model_proto=model.serialized)
        for batch in batches:
            for ids in chunk_texts(batch):
                texts = decoder.decode(ids)
                if verify:
                    id_lists = _unpack_id_lists(ids)
                    ids_per_row = np.split(
                        id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
                    )[:-1]
                    _require_equal(
                        texts,
                        [reference.decode(row_ids.tolist()) for row_ids in ids_per_row],
                        texts,
                    )
                yield texts

    return df.withColumn("decoded", decode_udf(F.coalesce("ids", F.lit(b""))))
