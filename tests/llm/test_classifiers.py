"""Tests for the quality and toxicity classifiers: held-out accuracy, formulas and edge cases. The insults are made up."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from riskframe.llm import queries
from riskframe.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    compute_text_statistics,
)
from riskframe.llm.toxicity import fit_toxicity_model
from riskframe.sources.local import create_local_dataframe
from tests.helpers import assert_rows_equal, collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id BIGINT, label INT"
INSULTS = ("grobnik", "snarfle", "kalomiwump")


def make_toxic_text(seed):
    return f"{generate_text(30, seed)} {INSULTS[seed % 3]} {generate_text(20, -seed)} {INSULTS[(seed + 1) % 3].title()}!"


@pytest.mark.parametrize(
    ("query", "column", "modulus", "remainder", "cutoff"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, tables, output, query, column, modulus, remainder, cutoff
):
    large_data_dir = tables.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row[column]
        for row in read_parquet_rows(large_data_dir, "labels")
    }
    held_out = {
        doc_id
        for doc_id in range(10_000)
        if zlib.crc32(str(doc_id).encode()) % modulus == remainder
    }
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    create_local_dataframe(
        spark, flipped_labels, f"doc_id BIGINT, {column} INT"
    ).write.parquet(f"{output}/labels.parquet")
    spark.read.parquet(f"{large_data_dir}/documents.parquet").select(
        "doc_id", "text"
    ).write.parquet(f"{output}/documents.parquet")

    scored = query(spark, output).toPandas().set_index("doc_id")
    assert set(scored.index[scored.held_out]) == held_out and len(scored) == 10_000
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= cutoff)).all()
    )
    for label in (0, 1):
        test_ids = [doc_id for doc_id in held_out if labels.get(doc_id) == label]
        assert (scored.predicted[test_ids] == label).mean() > 0.9


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["no", "no no no no\nWAY, 42!", ""]))[1],
        )
    )
    byte_counts = {
        "capitals": 3,
        "digits": 2,
        "sentence_marks": 1,
        "symbols": 1,
        "line_ends": 1,
    }
    word_counts = {
        "short_words": 5,
        "symbol_endings": 1,
        "stutters": 3,
        "repeated_words": 3,
        "commonest_word": 3,
    }
    ratios = {name: n / 40 for name, n in byte_counts.items()} | {
        name: n / 10 for name, n in word_counts.items()
    }
    expected = {
        name: np.arcsin(ratio**0.5)
        for name, ratio in (ratios | {"repeated_trigrams": 0.1}).items()
    }
    assert actual == pytest.approx(
        expected | {"log_words": np.log(7), "log_word_length": np.log(3.5)}
    )


def test_quality_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(90) % 3 > 0
    features = (
        rng.normal(size=(90, len(STATISTICS))) * (1 + labels[:, None]) + labels[:, None]
    )
    statistics_df = create_local_dataframe(
        spark, enumerate(features.tolist()), "doc_id BIGINT, statistics ARRAY<DOUBLE>"
    ).coalesce(2)
    label_rows = [
        *enumerate(labels[:80].astype(int).tolist()),
        (0, 0),
        (80, None),
        (81, 2),
        (82, 0),
        (82, 1),
        (None, 1),
    ]
    model = fit_quality_model(
        statistics_df,
        create_local_dataframe(spark, label_rows, LABEL_SCHEMA),
        pooling=0.3,
        shrinkage=0.2,
    )

    samples_by_class = [features[:80][labels[:80] == label] for label in (0, 1)]
    pooled_covariance = sum(
        len(samples) / 80 * np.cov(samples.T, bias=True) for samples in samples_by_class
    )
    densities = []
    for samples in samples_by_class:
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        ) + 0.2 * np.diag(features[:80].var(axis=0))
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score
        for _, score in collect_sorted_rows(
            statistics_df.select("doc_id", model.score())
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-5)


@pytest.mark.parametrize(
    ("labels", "n_kept"),
    [([], 11), ([(0, 1)], 11), ([(1, 0)], 0), ([(0, 1), (1, 0)], None)],
)
def test_quality_model_handles_few_or_no_labels(spark, labels, n_kept):
    rows = list(enumerate([generate_text(80, 1), "BUY!!! " * 80, *EDGE_CASE_TEXTS]))
    docs = documents(spark, [*rows, rows[0], (None, rows[0][1])])
    filtered_df = fit_quality_model(
        document_statistics(docs), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).keep_good(docs, 0.7)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")]
    assert filtered_df.columns == docs.columns
    assert (
        len(ids) == n_kept
        if n_kept is not None
        else ids[:3] == [None, 0, 0] and 1 not in ids
    )


def test_detects_toxicity_at_end_of_long_text_and_ignores_duplicated_training_text(
    spark,
):
    duplicated_text = f"{generate_text(60, 'copied')} quibbly quabbly"
    examples = [
        (make_toxic_text(n), 1) if n % 5 == 0 else (generate_text(50, n), 0)
        for n in range(1, 400)
    ]
    examples += [(f"{duplicated_text} grobnik snarfle {n}", 1) for n in range(30)]
    labels_df = create_local_dataframe(
        spark, [*enumerate(label for _, label in examples), (0, None)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, enumerate(text for text, _ in examples)),
        labels_df,
        max_rows_per_class=300,
    )

    toxic_texts = [
        make_toxic_text(1001),
        f"{generate_text(20_000, 1)} {make_toxic_text(1002)}",
    ]
    rows = list(
        enumerate(
            [*toxic_texts, duplicated_text, generate_text(20_000, 1), *EDGE_CASE_TEXTS]
        )
    )
    predictions = collect_sorted_rows(
        model.score(documents(spark, [*rows, rows[0], (None, toxic_texts[0])])),
        "doc_id",
        "score >= 0.5",
    )
    assert predictions == [
        (None, True),
        (0, True),
        *((doc_id, doc_id < 2) for doc_id, _ in rows),
    ]


def compressed_length(dictionary, word, **search_params):
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        dict_size=len(dictionary),
        write_dict_id=False,
        **search_params,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    return max(
        len(compressor.compress(f" {word} {word} ".encode() + b"\n" * 15)) - 14, 1
    )


def test_toxicity_scores_match_per_word_compression_reference(spark):
    examples = [
        (make_toxic_text(n), 1) if n % 5 == 0 else (generate_text(50, n), 0)
        for n in range(1, 200)
    ]
    labels_df = create_local_dataframe(
        spark, enumerate(label for _, label in examples), LABEL_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, enumerate(text for text, _ in examples)),
        labels_df,
        passage_words=30,
    )
    toxic_dict = model.dictionaries.toxic
    non_toxic_dict = model.dictionaries.ordinary

    def is_hit(word):
        toxic_length = compressed_length(
            toxic_dict,
            word,
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
            search_log=9,
        )
        return (
            1 - toxic_length / compressed_length(non_toxic_dict, word)
            >= model.min_saving
        )

    texts = [
        make_toxic_text(500),
        make_toxic_text(501) * 3,
        "Grobnik! " * 40,
        generate_text(80, 502),
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = [
            is_hit(word.lower())
            for word in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        ]
        max_hits = max(
            (sum(hits[start : start + 30]) for start in range(len(hits))), default=0
        )
        expected.append(
            (
                doc_id,
                float(
                    1
                    / (1 + np.exp(-model.intercept - model.slope * np.log1p(max_hits)))
                ),
                max_hits,
            )
        )
    assert [max_hits for _, _, max_hits in expected[:4]] == [2, 2, 30, 0]
    assert_rows_equal(model.score(documents(spark, enumerate(texts))), expected)


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(0, 0), (3, 0)], False), ([(0, 1), (3, 1)], True)],
)
def test_toxicity_model_handles_few_or_no_labels(spark, labels, is_toxic):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_toxicity_model(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert set(
        collect_sorted_rows(model.score(docs), "score >= 0.5", "score BETWEEN 0 AND 1")
    ) == {(is_toxic, True)}
