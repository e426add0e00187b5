"""Test SentencePiece encoding and decoding against the reference library."""

import hashlib
import os
import struct
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskframe.llm import queries
from riskframe.llm.piece_agenda import PieceMerger
from riskframe.llm.piece_model import BYTE, USER_DEFINED, load_model, parse_model
from riskframe.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from riskframe.sources.local import create_local_dataframe
from tests.helpers import assert_rows_equal, collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = (
    " ",
    "  ",
    "▁",
    "the",
    "ing",
    "a",
    "é",
    "😀",
    "中",
    "\n",
    "\x00",
    "<s>",
    "<0x41>",
    "<tag>",
    "<t",
    "=",
    "7",
)
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def field(field_number, payload):
    return bytes([8 * field_number + 2, len(payload)]) + payload


def serialize_piece(text, score, kind):
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def model():
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(
        model_proto=model.serialized, add_bos=True, add_eos=True
    )


@pytest.fixture(
    scope="module",
    params=["as published", "squeezing", "no leading space", "own symbols", "no bytes"],
)
def variant(request, model):
    """Build codecs for a variant of the published model. Appended protobuf fields override or extend the model."""
    non_byte_pieces = b"".join(
        serialize_piece(*piece) for piece in model.pieces if piece.kind != BYTE
    )
    serialized = {
        "as published": model.serialized,
        "squeezing": model.serialized + field(3, b"\x20\x01"),
        "no leading space": model.serialized + field(3, b"\x18\x00"),
        "own symbols": model.serialized
        + serialize_piece("<tag>", 0, USER_DEFINED)
        + serialize_piece("<t", 0, USER_DEFINED),
        "no bytes": non_byte_pieces + field(2, b"\x18\x02") + field(3, b"\x20\x00"),
    }[request.param]
    variant_model = parse_model(serialized)
    return (
        PieceEncoder(variant_model, False),
        PieceDecoder(variant_model),
        SentencePieceProcessor(model_proto=serialized),
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4))
def test_encoder_matches_sentencepiece(variant, batch):
    encoder, _, library = variant
    assert encoder.encode(pa.array(batch)).to_pylist() == [
        packed(library.encode(text)) for text in batch
    ]


@settings(max_examples=150, deadline=None)
@given(st.data())
def test_decoder_matches_sentencepiece(variant, data):
    _, decoder, library = variant
    space_ids = [library.piece_to_id(piece) for piece in ("▁", "▁▁", "▁the")]
    ids = (
        st.sampled_from([0, 1, 2, 35, 198, 172, 258, *space_ids])
        | st.integers(0, 258)
        | st.integers(0, 31_000)
    )
    batch = data.draw(st.lists(st.lists(ids, max_size=10), min_size=1, max_size=4))
    assert decoder.decode(pa.array(map(packed, batch))).to_pylist() == [
        library.decode(token_ids) for token_ids in batch
    ]


def test_merges_highest_scoring_pair_first_and_leftmost_on_ties():
    def apply_merges(text, **merges):
        scores = dict.fromkeys(text, -99) | merges
        ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        merger = PieceMerger(ids, list(scores.values()))
        symbol_ids = np.array([ids[char] for char in text], np.int32)
        merger.merge_together(symbol_ids, np.array([0]), np.array([len(text)]))
        assert symbol_ids[symbol_ids >= 0].tolist() == [
            ids[piece] for piece in merger.merge(text)
        ]
        return merger.merge(text)

    assert apply_merges("abc", ab=-2, bc=-1) == ["a", "bc"]
    assert apply_merges("abc", ab=-1, bc=-1) == ["ab", "c"]
    assert apply_merges("aaaaa", aa=-1, aaa=-2) == ["aa", "aaa"]
    assert apply_merges("abcd", ab=-1, cd=-3, abc=-2, abcd=-9) == ["abcd"]


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " " * 5000, generate_text(400_000, 1)]),
        (None, "no id"),
        (3, "x"),
        (3, "x"),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS ids", "2 AS decoded")
    result = decode_pieces(encode_pieces(docs, model), model)
    assert result.columns == [
        "doc_id",
        "text",
        "source",
        *CLASHING_COLUMNS,
        "ids",
        "decoded",
    ]
    assert_rows_equal(
        result.select("doc_id", "ids", "decoded"),
        [
            (doc_id, packed(library.encode(text or "")), text or "")
            for doc_id, text in rows
        ],
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_handles_invalid_utf8_and_missing_or_out_of_range_ids(spark, model, library):
    invalid_utf8_df = spark.sql("SELECT STRING(X'61FF62') AS text")
    assert collect_sorted_rows(encode_pieces(invalid_utf8_df, model), "ids") == [
        (packed(library.encode("a\ufffdb")),)
    ]
    assert (
        collect_sorted_rows(
            decode_pieces(
                create_local_dataframe(spark, [(None,), (b"",)], "ids BINARY"), model
            ),
            "decoded",
        )
        == [("",)] * 2
    )
    with pytest.raises(ValueError, match="no piece 32000"):
        PieceDecoder(model).decode(pa.array([packed([32_000])]))


def test_sentencepiece_mismatch_fails_job(spark, model):
    negated_score_model = replace(
        model,
        pieces=tuple(piece._replace(score=-piece.score) for piece in model.pieces),
    )
    docs = documents(spark, [(1, generate_text(200, 2))], 1)
    assert encode_pieces(docs, negated_score_model, verify=False).first().ids
    with pytest.raises(Exception, match="library disagrees"):
        encode_pieces(docs, negated_score_model).collect()


def test_rejects_non_bpe_model(model):
    with pytest.raises(ValueError, match="not of the merge type"):
        parse_model(model.serialized + field(2, b"\x18\x01"))


def test_round_trip_query_encodes_once_and_matches_sentencepiece(
    spark, tables, library
):
    expected = []
    for row in read_parquet_rows(tables, "documents"):
        ids = library.encode(row["text"] or "")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), library.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.piece_round_trip(spark, tables)
    assert result._jdf.queryExecution().sparkPlan().toString().count("piece_ids(") == 1
    assert_rows_equal(result, expected)
