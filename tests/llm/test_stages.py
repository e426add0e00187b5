"""Test resuming a multi-stage pipeline after a failure."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from riskframe.llm.stages import run_stages
from riskframe.sources.storage import exists, materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents


def keep_even(spark, docs, tables):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, tables):
    return docs.filter("doc_id < 5")


def fail_while_writing(spark, docs, tables):
    return docs.filter(
        "assert_true(doc_id < 0, 'a failure made up for the test') IS NULL"
    )


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, [(doc_id, "text") for doc_id in range(10)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_rerun_reuses_completed_stages_and_ignores_failed_attempt(
    spark, corpus, output
):
    with pytest.raises(PySparkException):
        run_stages(
            spark, [("even", keep_even), ("small", fail_while_writing)], corpus, output
        )
    (even_dir,), (small_dir,) = (
        Path(output, stage).iterdir() for stage in ("1_even", "2_small")
    )
    documents(spark, [(99, "half written")]).write.mode("append").parquet(
        f"{small_dir}/attempt_1"
    )

    report = run_stages(
        spark, [("even", fail_while_writing), ("small", keep_small)], corpus, output
    )
    assert collect_sorted_rows(report, *report.columns) == [
        (1, "even", 10, 5, True, f"{even_dir}/attempt_1"),
        (2, "small", 5, 3, False, f"{small_dir}/attempt_2"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{small_dir}/attempt_2"), "doc_id"
    ) == [(0,), (2,), (4,)]
    assert Path(small_dir, "attempt_1").exists()


def test_recomputes_when_input_or_parameters_or_upstream_stages_change(
    spark, corpus, output
):
    def run_and_report_last_stage(first_stage="even", parameters=None):
        report = run_stages(
            spark,
            [(first_stage, keep_even), ("small", keep_small)],
            corpus,
            output,
            parameters,
        )
        return collect_sorted_rows(report.filter("stage_no = 2"), "rows_out", "reused")[
            0
        ]

    assert [run_and_report_last_stage(), run_and_report_last_stage()] == [
        (3, False),
        (3, True),
    ]
    assert (
        run_and_report_last_stage(first_stage="renamed")
        == run_and_report_last_stage(parameters={"limit": 1})
        == (3, False)
    )
    documents(spark, [(-2, "added later")]).write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    assert run_and_report_last_stage() == (4, False)


def test_temp_tables_are_deleted_before_next_stage(spark, corpus, output):
    temp_files = []

    def materialize_docs(spark, docs, tables):
        assert not any(exists(spark, file) for file in temp_files)
        materialized_df = materialize(docs)
        temp_files.extend(materialized_df.inputFiles())
        return materialized_df

    report = run_stages(
        spark, [("one", materialize_docs), ("two", materialize_docs)], corpus, output
    )
    assert temp_files and collect_sorted_rows(report, "rows_out") == [(10,), (10,)]


def test_cli_prints_stage_output_paths(spark, corpus, output, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even), ("small", keep_small)]
    )
    corpus_pipeline.main(["--tables", corpus, "--output", output])
    (result_path,) = Path(output).glob("2_small/*/attempt_1")
    assert str(result_path) in capsys.readouterr().out
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]
