"""Tests for excluding documents by id: which rows are kept, and when texts are shuffled."""

import pytest

from riskframe.llm.frames import repartition_by_id, deduplicate_by_id, exclude_ids
from riskframe.sources.storage import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents


def first_text(rows):
    return deduplicate_by_id(rows, "text")


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_removes_excluded_ids_and_deduplicates_remaining_ids(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (None, "n"),
        (None, "n"),
        (1, None),
        (2, "b"),
        (2, "a"),
        (3, "c"),
        (3, "c"),
        (4, "d"),
    ]
    docs = documents(spark, rows).selectExpr("'own' AS is_dropped", "*")
    filtered_df = exclude_ids(docs, spark.range(3, 6).toDF("doc_id"), first_text)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "n"),
        (None, "n"),
        (1, None),
        (2, "a"),
    ]


def test_avoids_shuffle_when_ids_are_unique(spark):
    docs = materialize(documents(spark, [(doc_id, "text") for doc_id in range(20)]))
    filtered_df = exclude_ids(docs, spark.range(5).toDF("doc_id"), first_text)
    assert len(filtered_df.collect()) == 15
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_partition_count_scales_with_text_bytes(spark, monkeypatch):
    monkeypatch.setattr("riskframe.llm.frames._TEXT_BYTES_PER_TASK", 100)
    assert (
        repartition_by_id(
            documents(spark, [(doc_id, "é" * 500) for doc_id in range(30)])
        ).rdd.getNumPartitions()
        == 300
    )
