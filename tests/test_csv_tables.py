"""Tests for loading CSV files with arbitrary headers as typed tables. Data is synthetic, some deliberately malformed."""

import datetime

import pytest
from riskframe.plans.csv_tables import load_csv_tables, read_csv_table
from tests.helpers import assert_rows_equal, at, collect_sorted_rows

FILES = {
    "shop eu+/a.csv": "id,seen,speed,note,id\n9007199254740993,2025-03-01T00:00:07Z,1,é,x\n-2,NaN,2.5,,y\n3,short\n",
    "shop eu+/b.CSV": '﻿note, "speed" ,,ID,id\r\n\r\nZ,n/a,7,1e3,+4\r\nZ,n/a,7,1e3,+4',
    "shop eu+/only header.csv": "later\n",
    "shop eu+/deeper/c.csv": "id\n",
    "empty/d.csv": "",
    "e.csv.tmp": "id\n1\n",
}


@pytest.fixture
def inbox(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    for name, content in FILES.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content.encode())
    return str(tmp_path / "in box")


def test_infers_column_types_across_files_with_different_headers(spark, inbox, output):
    column_stats_df = load_csv_tables(spark, inbox, output).drop("position")
    assert_rows_equal(
        column_stats_df,
        [
            ("shop eu+", "id", "bigint", 4, 0, 0, -2.0, 9007199254740992.0, None, None),
            ("shop eu+", "ID", "double", 4, 2, 0, 1000.0, 1000.0, None, None),
            ("shop eu+", "", "bigint", 4, 2, 0, 7.0, 7.0, None, None),
            (
                "shop eu+",
                "seen",
                "timestamp",
                4,
                3,
                1,
                None,
                None,
                *["2025-03-01T00:00:07Z"] * 2,
            ),
            ("shop eu+", "speed", "string", 4, 0, 2, None, None, "1", "n/a"),
            ("shop eu+", "note", "string", 4, 1, 3, None, None, "Z", "é"),
            ("shop eu+", "later", "double", 4, 4, 0, None, None, None, None),
            ("shop eu+/deeper", "id", "double", 0, 0, 0, None, None, None, None),
        ],
    )
    table_df = read_csv_table(spark, output, "shop eu+")
    assert table_df.columns == ["id", "later", "note", "seen", "speed", "", "ID"]
    first_file_rows = [
        (9007199254740993, None, "é", at(7), "1", None, None),
        (-2, None, None, None, "2.5", None, None),
    ]
    assert_rows_equal(
        table_df, first_file_rows + [(4, None, "Z", None, "n/a", 7, 1000.0)] * 2
    )
    quarantined_df, mixed_types_df = (
        spark.read.parquet(f"{output}/{name}")
        for name in ("quarantined_lines", "mixed_columns")
    )
    assert collect_sorted_rows(
        quarantined_df, "file_name", "line_no", "line", "problem"
    ) == [("a.csv", 3, "3,short", "field_count")]
    assert collect_sorted_rows(
        mixed_types_df, "column_name", "right(source_file, 5)", "line_no", "value"
    ) == [("speed", "b.CSV", 1, "n/a")]
    with pytest.raises(LookupError):
        read_csv_table(spark, output, "empty")


def test_compacts_small_files_per_folder(spark, tmp_path, output):
    for file_no in range(24):
        (folder := tmp_path / "in" / f"shop{file_no % 2}").mkdir(
            parents=True, exist_ok=True
        )
        (folder / f"{file_no}.csv").write_text(f"id\n{file_no}\n")
    load_csv_tables(spark, str(tmp_path / "in"), output)
    assert collect_sorted_rows(read_csv_table(spark, output, "shop1")) == [
        (file_no,) for file_no in range(1, 24, 2)
    ]
    assert len(spark.read.parquet(f"{output}/lines").inputFiles()) == 2
