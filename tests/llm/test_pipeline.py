"""Test the pipeline from raw documents to packed sequences, and the built-in queries against their reference SQL."""

from itertools import combinations

import duckdb
import pytest

import corpus_pipeline
from riskframe.llm import queries, queries_sql
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    extract_ngrams,
    jaccard,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

SQL_BY_QUERY = {
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.license_scan: queries_sql.LICENSE_MENTIONS,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'"
            )
        expected = connection.execute(SQL_BY_QUERY[query]).fetchall()
        expected_columns = [column[0] for column in connection.description]
    result = query(spark, tables)
    assert result.columns[: len(expected_columns)] == expected_columns
    assert_rows_equal(result.select(*expected_columns), expected)


def test_each_stage_processes_previous_stage_output(spark, output):
    clean_rows = [
        (n, generate_text(100 + 5 * n, n), ["a", "b", None][n % 3]) for n in range(30)
    ]
    spam_rows = [(100 + n, f"WIN{n}!!! $$$ " * (40 + n), "a") for n in range(8)]
    duplicate_rows = [
        (200, clean_rows[0][1] + "\n", "b"),
        (201, apply_random_edits(clean_rows[29][1], 1, 1), "a"),
        clean_rows[5],
    ]
    labels = [*((n, 1, 0) for n in range(20)), *((100 + n, 0, 0) for n in range(5))]
    create_local_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{output}/labels.parquet"
    )

    results = [documents(spark, clean_rows + spam_rows + duplicate_rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], output)))
    assert all(result.columns == results[0].columns for result in results[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(result, "doc_id", "text", "source")
        for result in results[1:-1]
    )

    assert [row[0] for row in filtered] == sorted([*range(30), 5, 200, 201])
    assert [row[0] for row in exact_deduped] == [*range(1, 30), 200, 201]
    assert [row[0] for row in near_deduped] == [*range(1, 30), 200]
    assert all(
        jaccard(extract_ngrams(left[1]), extract_ngrams(right[1])) < 0.8
        for left, right in combinations(near_deduped, 2)
    )
    n_words = sum(len(split_words(text)) for _, text, _ in near_deduped)
    for weight, source in enumerate(["a", "b", None], start=1):
        n_sampled = sum(
            len(split_words(text))
            for _, text, doc_source in mixed
            if doc_source == source
        )
        assert n_sampled == pytest.approx(n_words * weight / 6, abs=0.5)
    assert collect_sorted_rows(results[-1].filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.source_mix,
    ],
)
def test_empty_tables_give_empty_results(spark, output, job):
    documents(spark, []).write.parquet(f"{output}/documents.parquet")
    create_local_dataframe(spark, [], LABEL_SCHEMA).write.parquet(
        f"{output}/labels.parquet"
    )
    assert job(spark, output).collect() == []


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Return a corpus directory with null and empty texts, plus a multi-MB text and its exact and near duplicates."""
    corpus_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    long_text = generate_text(300_000, "long")
    texts = [
        long_text,
        long_text,
        apply_random_edits(long_text, 3, 1),
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(
        spark, [(n, 1, 0) for n in range(len(texts))], LABEL_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_scores_edge_case_and_long_texts(spark, odd_corpus, job):
    actual = collect_sorted_rows(
        job(spark, odd_corpus), "doc_id", "score BETWEEN 0 AND 1"
    )
    assert actual == [(doc_id, True) for doc_id in range(3 + len(EDGE_CASE_TEXTS))]


def test_pipeline_builds_padded_sequences_from_edge_case_and_long_texts(
    spark, odd_corpus, output
):
    corpus_pipeline.main(["--tables", odd_corpus, "--output", output, "--padded"])
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, pieces_df, padded_df = (
        spark.read.parquet(f"{output}/{n}_*/*/*") for n in range(1, 7)
    )
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in (filtered_df, exact_deduped_df, near_deduped_df, mixed_df)
    ]
    assert doc_ids_by_stage == [
        list(range(10)),
        [0, 2, 5, 6, 7, 8, 9],
        [0, 5, 6, 7, 8, 9],
        [0, 6, 7, 8, 9],
    ]
    n_tokens = dict(collect_sorted_rows(pieces_df, "doc_id", "doc_tokens"))
    assert n_tokens[0] > 300_000 and collect_sorted_rows(
        padded_df, "sum(n_tokens)"
    ) == [(sum(n_tokens.values()),)]
    assert collect_sorted_rows(padded_df, "max(octet_length(ids))") == [(4 * 1024,)]
