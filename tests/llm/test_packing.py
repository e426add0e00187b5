"""Test token ids against the reference tokenizer, and verify packing by reassembling the pieces."""

import json
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.packing import HarmonicBins, Piece, pack_documents, padded_sequences
from riskframe.llm.queries import packed_pieces
from riskframe.llm.tokenizing import Encoder
from riskframe.sources.local import create_local_dataframe
from tests.helpers import collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", " ", " ", "　"]
FRAGMENTS += [
    "the",
    "Th",
    "é",
    "à",
    "中",
    "😀",
    "'s",
    "'",
    "12",
    ".",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_word_deduplication_preserves_token_ids(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("known_bytes", [0, 2000, 1 << 20])
def test_token_ids_are_independent_of_batching_and_cache_size(
    tokenizer, monkeypatch, known_bytes
):
    monkeypatch.setattr("riskframe.llm.tokenizing._PORTION_BYTES", 500)
    texts = ["", *(generate_text(20 * (n % 7), n % 9) for n in range(70)), " \n", ""]
    assert encode_texts(Encoder(tokenizer.to_str(), known_bytes), texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_tokenizer_with_normalizer_encodes_unsplit_texts(tokenizer):
    tokenizer_json = json.dumps(
        json.loads(tokenizer.to_str()) | {"normalizer": {"type": "NFKD"}}
    )
    texts = ["", "ﬁne  é one", generate_text(50, 1)]
    assert encode_texts(Encoder(tokenizer_json), texts) == [
        reference_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]


@given(
    st.lists(st.integers(1, 300), max_size=60), st.integers(1, 128), st.integers(0, 8)
)
def test_sequence_piece_count_matches_size_class(lengths, capacity, slack):
    bins = HarmonicBins(capacity, slack)
    full_bins = [
        pieces
        for n, length in enumerate(lengths)
        for pieces in bins.add(Piece(n, 0, length, np.arange(length)))
    ]
    for pieces in full_bins:
        assert {capacity // len(piece.ids) for piece in pieces} == {len(pieces)}
        assert all(
            capacity // len(pieces) - len(piece.ids) <= slack for piece in pieces
        )
    flushed_bins = list(bins.finish())
    assert all(
        sum(len(piece.ids) for piece in pieces) == capacity
        for pieces in flushed_bins[:-1]
    )
    packed_tokens = sorted(
        (piece.doc_id, pos)
        for pieces in full_bins + flushed_bins
        for piece in pieces
        for pos in piece.ids.tolist()
    )
    assert packed_tokens == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]


def test_packs_every_token_exactly_once(spark, tokenizer, tokenizer_file):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n * 9, n) for n in range(20))]),
        (3, "x"),
        (None, "no id"),
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file, capacity=100, separator=7
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert packed_tokens == Counter(
        (n, *indexed_token)
        for n, text in rows
        for indexed_token in enumerate([*reference_token_ids(tokenizer, text), 7])
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def serialize_ids(*values):
        return np.array(values, "<u4").tobytes()

    rows = [
        (1, 2, 1, serialize_ids(7)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    assert collect_sorted_rows(padded_sequences(pieces_df, 6, 300)) == [
        (1, 3, serialize_ids(5, 6, 7, 300, 300, 300)),
        (2, 4, serialize_ids(1, 2, 3, 4)),
    ]


def test_packed_pieces_query_leaves_little_padding(spark, tiny_tables, tokenizer):
    expected_ids = {
        row["doc_id"]: [*reference_token_ids(tokenizer, row["text"]), 0]
        for row in read_parquet_rows(tiny_tables, "documents")
    }
    pieces = packed_pieces(spark, tiny_tables).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(expected_ids[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.98 * 1024
    )
