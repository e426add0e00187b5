"""Tests for ingesting CSV files and request bodies. All data is synthetic, much of it deliberately malformed."""

import os
from pathlib import Path

import pytest
from riskframe.plans.ingestion import validate_requests, ingest_files
from riskframe.queries.intake import read_newest_files
from tests.helpers import at, collect_sorted_rows

UPLOAD_SCHEMA = "file_id BIGINT, folder STRING, file_name STRING, csv_text STRING"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Each line of the edge-case file maps to its expected (amount, v1, label, problem).
EDGE_CASE_HEADER = ' "Class" ,note,Amount,V1,Amount,v2'
EDGE_CASE_LINES = {
    '1.0,"free text", "12.5"\t,-.5,ignored,x': (12.5, -0.5, 1, None),
    ",,NaN,2E-3,,": (None, 0.002, None, None),
    '-0,é,"",+5.,,': (None, 5.0, 0, None),
    "0,short": (None, None, None, "field_count"),
    '0,"a,b",1,1,1,1': (None, None, None, "field_count"),
    "0,,1d,1,,": (None, None, None, "not_numeric"),
    "0,,nan,1,,": (None, None, None, "not_numeric"),
    "0,,1e999,1,,": (None, None, None, "not_numeric"),
    '0,," 1",1,,': (None, None, None, "not_numeric"),
    "2,,0x1F,1,,": (None, None, None, "not_numeric"),
    "0.5,,1,1,,": (None, None, None, "bad_label"),
}
EDGE_CASE_CSV = f"{BYTE_ORDER_MARK} \t\r\n{EDGE_CASE_HEADER}\r\n" + "\n\n".join(
    EDGE_CASE_LINES
)


def test_numbers_lines_across_input_splits_and_ingests_each_file_once(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "large.csv").write_text(
        "\n" * 1500 + "Class,Amount\n" + "".join(f"0,{n}\n\n" for n in range(1, 601))
    )
    initial_rows = collect_sorted_rows(
        ingest_files(spark, str(input_dir), output), "line_no", "features[28]"
    )
    assert initial_rows == [(n, n) for n in range(1, 601)]

    (input_dir / "later.csv").write_text("Amount\n-1")
    assert collect_sorted_rows(
        ingest_files(spark, str(input_dir), output), "line_no", "features[28]"
    ) == [(1, -1), *initial_rows]


def test_carriage_return_ends_line_only_before_line_feed(spark, tmp_path, output):
    problems_by_ending = {
        "\r\n": [None],
        "": [None],
        "\r": ["not_numeric"],
        "\r\r\n": ["not_numeric"],
        "\n\r": [None, "not_numeric"],
    }
    prefixes = ("", BYTE_ORDER_MARK)
    cases = [
        (f"{prefix}Amount\r\n1{ending}", problems)
        for prefix in prefixes
        for ending, problems in problems_by_ending.items()
    ]
    for file_no, (content, _) in enumerate([*cases, ("Amount\r", [])]):
        (tmp_path / f"{file_no:02}.csv").write_bytes(content.encode())
    ingested_rows = collect_sorted_rows(
        ingest_files(spark, str(tmp_path), output), "source_file", "line_no", "problem"
    )
    assert [line[1:] for line in ingested_rows] == [
        line for _, problems in cases for line in enumerate(problems, start=1)
    ]
