"""Tests for output tables: idempotent writes and recovery from mid-write failures."""

from pathlib import Path

import pytest

from riskframe.functions.literals import text
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.outputs import JsonTable, Table
from riskframe.sources.storage import (
    RollingCache,
    exists,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from tests.helpers import assert_rows_equal, at

SCHEMA = "id INT, note STRING, day INT"


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = Table(spark, output, "notes", SCHEMA, ["day"])
    table.upsert(
        create_local_dataframe(
            spark, [(1, "old", 1), (2, "old", 1), (3, "old", 2)], SCHEMA
        ),
        ["id"],
    )
    unaffected_files = sorted(Path(table.path, "day=2").iterdir())

    table.upsert(
        create_local_dataframe(spark, [(2, "new", 1), (4, "new", 3)], SCHEMA), ["id"]
    )

    assert_rows_equal(
        table.read(), [(1, "old", 1), (2, "new", 1), (3, "old", 2), (4, "new", 3)]
    )
    assert sorted(Path(table.path, "day=2").iterdir()) == unaffected_files
    assert list(Path(output, "staging", "notes").iterdir()) == []


def test_upsert_recovers_from_failed_overwrite_without_data_loss(
    spark, output, monkeypatch
):
    table = Table(spark, output, "notes", SCHEMA)
    table.upsert(create_local_dataframe(spark, [(1, "first", 1)], SCHEMA), ["id"])

    def fail_after_truncating(self, df):
        self.overwrite(df.limit(0))
        raise OSError("storage went away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "overwrite_partitions", fail_after_truncating)
        table.upsert(create_local_dataframe(spark, [(2, "second", 1)], SCHEMA), ["id"])

    for row in ((3, "third", 1), (4, "fourth", 1)):
        table.upsert(create_local_dataframe(spark, [row], SCHEMA), ["id"])
    assert_rows_equal(
        table.read(),
        [(1, "first", 1), (2, "second", 1), (3, "third", 1), (4, "fourth", 1)],
    )


def test_json_append_deduplicates_and_preserves_microseconds_nulls_and_special_characters(
    spark, output
):
    schema = "id INT, at TIMESTAMP, note STRING, value DOUBLE"
    rows = [
        (1, at(0.000123), 'two\nlines, "quoted" 確認', 0.1 + 0.2),
        (2, at(1), None, None),
        (3, None, "", 1e-300),
    ]
    table = JsonTable(spark, output, "log", schema)
    table.append(create_local_dataframe(spark, rows[:2], schema), unique_by=["id"])
    table.append(
        create_local_dataframe(spark, [(2, at(5), "changed", 1.0), rows[2]], schema),
        unique_by=["id"],
    )
    assert_rows_equal(table.read(), rows)


def test_table_overwrite_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    for note in ("first", "second"):
        stored_df = Table.write(
            create_local_dataframe(spark, [(1, note, 1)], SCHEMA),
            str(tmp_path),
            "notes",
        )
    assert_rows_equal(stored_df, [(1, "second", 1)])
    assert (tmp_path / "keep.txt").exists()


def test_materialize_writes_under_checkpoint_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in file for file in files
    )


def test_rolling_cache_recovers_from_checkpoint_and_cleans_up(spark):
    rdd, checkpoint_dirs = spark.sparkContext.parallelize([0, 10], 2), []
    with RollingCache(spark, versions_per_checkpoint=2) as cache:
        for step in range(1, 6):
            rdd = cache.hold(rdd.map(lambda x: x + 1))
            assert rdd.collect() == [step, 10 + step]
            rdd.unpersist(blocking=True)
            checkpoint_dirs += [
                Path(file.removeprefix("file:"))
                for file in [rdd.getCheckpointFile()]
                if file
            ]
        assert [path.exists() for path in checkpoint_dirs] == [False, True, True]
    assert not any(path.exists() for path in checkpoint_dirs)


def test_text_literal_preserves_special_characters(spark):
    value = "it's a \\ back\nslash -- ${spark.master} 100% `x`"
    assert spark.range(1).selectExpr(text(value)).first()[0] == value


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    (existing_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert exists(spark, scoped_file)
    assert exists(spark, existing_file) and not exists(spark, scoped_file)


def test_overwrite_partitions_adds_new_and_replaces_existing_partitions(spark, output):
    table = Table(spark, output, "notes", SCHEMA, ["day", "id"], expects_new=True)
    table.overwrite_partitions(create_local_dataframe(spark, [], SCHEMA))
    table.overwrite_partitions(
        create_local_dataframe(spark, [(1, "first", 1), (2, "first", 2)], SCHEMA)
    )
    table.overwrite_partitions(
        create_local_dataframe(spark, [(3, "beside", 1), (4, "apart", None)], SCHEMA)
    )
    table.overwrite_partitions(
        create_local_dataframe(spark, [(1, "again", 1), (5, "late", 3)], SCHEMA)
    )
    stored_df = table.read().select(*table.columns)
    assert_rows_equal(
        stored_df,
        [
            (1, "again", 1),
            (2, "first", 2),
            (3, "beside", 1),
            (4, "apart", None),
            (5, "late", 3),
        ],
    )
    assert not [entry for entry in Path(table.path).glob("_*") if entry.is_dir()]
