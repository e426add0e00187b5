"""Test lossless WARC round trips and the handling of synthetic, deliberately corrupted archives."""

import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.queries import archive_round_trip
from riskframe.llm.warc import (
    ArchiveSettings,
    index_records,
    read_records,
    reassemble_records,
    write_archives,
)
from riskframe.llm.warc_format import (
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from riskframe.sources.local import create_local_dataframe
from tests.helpers import assert_rows_equal, collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_response_record(name, block, **fields):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return format_record(
        headers
        | {f"WARC-{key.replace('_', '-')}": value for key, value in fields.items()},
        block,
    )


def make_continuation_record(name, segment_number, block, **fields):
    return make_response_record(
        f"{name}/{segment_number}",
        block,
        Type="continuation",
        Segment_Origin_ID=name,
        Segment_Number=segment_number,
        **fields,
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(
            CHUNKED_HTTP_HEADER
            + encode_chunked(payload + b"\r\n0\r\n\r\n", chunk_bytes)
        )
        == payload + b"\r\n0\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"A;note=1\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n", b"0123456789"),
        (b"5\r\nab", None),
        (b"1\r\nab\r\n0\r\n", None),
    ],
)
def test_ignores_chunk_extensions_and_rejects_invalid_chunk_sizes(body, payload):
    assert extract_http_payload(CHUNKED_HTTP_HEADER + body) == payload


def test_parser_recovers_after_corrupt_records():
    valid = make_response_record("good", b"1")
    truncated = make_response_record("cut", b"12345")[:-7]
    records = parse_records(
        b"noise\r\nmore\r\n"
        + valid
        + valid.replace(b"Length: 1", b"Length: x")
        + valid
        + truncated
    )
    assert [block for _, block in records] == [None, b"1", None, b"1", None]
    assert [
        block
        for _, block in parse_records(gzip.compress(valid) + gzip.compress(valid)[:20])
    ][-1] is None


def test_pages_round_trip_when_segments_span_files(spark, output):
    warc_like_html = make_response_record("inner", b"x").decode() * 9
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "a" * 999,
        "a" * 999,
        warc_like_html,
        generate_text(900, 1) + "\x00",
    ]
    rows = [
        (n, ["http://example.org/a b\r\nWARC-Type: x", None][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    pages_df = create_local_dataframe(
        spark, [*rows, rows[2], rows[8], (None, None, "no id")], PAGE_SCHEMA
    ).coalesce(2)
    settings = ArchiveSettings(segment_bytes=400, chunk_bytes=77, records_per_file=7)
    write_archives(
        pages_df.selectExpr("*", "1 AS payload", "2 AS response_id"), output, settings
    )

    files = list(Path(output).glob("*.warc.gz"))
    assert len(files) > 5 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records_df = reassemble_records(read_records(spark, output))
    payloads = [(html or "").encode() for html in htmls]
    responses_df = records_df.filter("record_type = 'response'")
    assert collect_sorted_rows(responses_df, "page_id", "payload") == [
        row for row in enumerate(payloads) if row[0] not in (2, 3)
    ]
    dedup_fields = dict.fromkeys(range(len(htmls)), ("response", None)) | dict.fromkeys(
        (2, 3), ("revisit", 4)
    )
    expected = [
        (n, len(data), hashlib.sha1(data).hexdigest(), *dedup_fields[n], None)
        for n, data in enumerate(payloads)
    ]
    assert_rows_equal(index_records(records_df).drop("url"), expected)


def test_round_trip_query_handles_stored_pages_and_multi_megabyte_duplicates(
    spark, tiny_tables, output
):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_parquet_rows(tiny_tables, "pages")
    ]
    rows += [(-n, None, generate_text(1000, "long") * 500) for n in (1, 2, 3)]
    create_local_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        f"{output}/pages.parquet"
    )
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in rows)
    canonical_ids = {data: page_id for page_id, data in payloads if len(data) >= 1000}
    expected = []
    for page_id, data in payloads:
        dedup_fields = (
            ("response", None)
            if canonical_ids.get(data, page_id) == page_id
            else ("revisit", canonical_ids[data])
        )
        expected.append(
            (page_id, len(data), hashlib.sha1(data).hexdigest(), *dedup_fields, None)
        )
    assert expected[0][1] > 3_000_000
    assert_rows_equal(archive_round_trip(spark, output).drop("url"), expected)


def test_reports_incomplete_and_malformed_records(spark, tmp_path):
    message = CHUNKED_HTTP_HEADER + encode_chunked(b"payload", 3)
    first = message[:20]
    second = message[20:55]
    third = message[55:]
    length_header = {"Segment_Total_Length": len(message)}
    first_segments = [
        make_response_record(name, first, Segment_Number=1)
        for name in ("whole", "gap", "open", "long", "twofold")
    ]
    continuations = [
        make_continuation_record(name, 3, third, **length_header)
        for name in ("whole", "gap", "long", "twofold", "headless")
    ]
    continuations += [
        make_continuation_record(name, 2, second)
        for name in ("whole", "whole", "open", "twofold", "headless")
    ]
    continuations += [
        make_continuation_record("long", 2, second + b"!"),
        make_continuation_record("twofold", 2, second[::-1]),
    ]
    unsegmented_records = [
        make_response_record("unframed", CHUNKED_HTTP_HEADER + b"zz"),
        make_response_record(
            "orphan", CHUNKED_HTTP_HEADER, Type="revisit", Refers_To="gap"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(continuations + unsegmented_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(first_segments)))

    records_df = reassemble_records(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "record_id", "payload", "problem") == [
        ("gap", None, "missing_segment"),
        ("headless", None, "missing_segment"),
        ("long", None, "wrong_total_length"),
        ("open", None, "missing_segment"),
        ("orphan", b"", None),
        ("twofold", None, "conflicting_segments"),
        ("unframed", None, "broken_framing"),
        ("whole", b"payload", None),
    ]
    assert collect_sorted_rows(
        index_records(records_df).filter("record_type = 'revisit'"), "problem"
    ) == [("unresolved_revisit",)]


def test_empty_input_produces_no_records(spark, output):
    write_archives(create_local_dataframe(spark, [], PAGE_SCHEMA), output)
    assert index_records(reassemble_records(read_records(spark, output))).isEmpty()
