"""Test repeated passage removal against a brute-force reference implementation."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from riskframe.llm.bwt import build_lcp_array, build_suffix_array
from riskframe.llm.passages import PASSAGE_SCHEMA
from riskframe.llm.queries import repeated_passages
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.routing import BUNDLE_SCHEMA
from tests.helpers import assert_rows_equal, read_parquet_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def remove_repeats_brute_force(rows, length):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_doc_id_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = True
        runs = (
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removal_mask.item)
            if is_removed
        )
        yield doc_id, len(data), [(run[0], len(run)) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_lcp_array_matches_brute_force(pattern, n_repeats, limit):
    data = np.array(pattern * n_repeats + pattern[:3], np.uint8)
    suffix_array = build_suffix_array(data, limit)
    rotations = [
        (data.tobytes() * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.fixture(scope="module")
def rows():
    marker = "".join(f"{n:02x}" for n in range(40))
    passage = generate_text(60, "shared")
    boundary_texts = [
        marker,
        f"<{marker[:49]}>",
        f"[{marker[:50]}]",
        marker[:25],
        marker[25:50],
        f"{marker[:50]}|{marker[30:]}",
    ]
    periodic_texts = [
        "ab" * 200,
        "ba" * 26,
        "é" * 40,
        "ã" + "é" * 30,
        generate_text(30, "twice") * 2,
    ]
    overlapping_texts = [
        f"{generate_text(n % 7, n)} {apply_random_edits(passage, n % 3, n)} {generate_text(20, -n)}"
        for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w" * 50,
        *boundary_texts,
        *periodic_texts,
        *overlapping_texts,
        *[generate_text(2000, "copied")] * 3,
    ]
    base_rows = [(10 * index - 50, text) for index, text in enumerate(texts)]
    return [
        *base_rows,
        (2**63 - 1, passage),
        *[(-(2**63), generate_text(20, "row"))] * 2,
        (7, generate_text(20, "row")),
        (None, marker),
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "fan_in"), [(50, 4 << 20, 512), (23, 20_000, 3)]
)
def test_removes_exactly_the_bytes_duplicated_from_earlier_documents(
    spark, rows, length, block_bytes, fan_in, monkeypatch
):
    monkeypatch.setattr("riskframe.llm.passages._SLICE_BYTES", 3000)
    result = remove_repeats(documents(spark, rows), length, block_bytes, fan_in)
    assert_rows_equal(result, remove_repeats_brute_force(rows, length))


def test_common_phrase_in_different_contexts_does_not_cause_skew(spark, monkeypatch):
    rng = random.Random(1)
    phrase = "a phrase of forty bytes in every text..."
    shards = []
    rows = [
        (n, f"{rng.randbytes(20).hex()}{phrase}{rng.randbytes(20).hex()}")
        for n in range(6000)
    ]

    def apply_in_arrow_spy(
        grouped, func, schema, original_apply=GroupedData.applyInArrow
    ):
        shards.extend([grouped] if schema == PASSAGE_SCHEMA else [])
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    assert_rows_equal(
        remove_repeats(documents(spark, rows), block_bytes=30_000),
        remove_repeats_brute_force(rows, 50),
    )
    sizes = [row["count"] for row in shards[-1].count().collect()]
    assert len(sizes) > 20 and max(sizes) < 1.5 * np.median(sizes)


def test_finds_repeats_at_end_of_multi_megabyte_text(spark):
    long_text = random.Random(1).randbytes(1_500_000).hex()
    suffix = generate_text(40, "ending")
    rows = [(1, suffix), (2, long_text + suffix), (3, long_text[-200_000:])]
    assert_rows_equal(
        remove_repeats(documents(spark, rows), fan_in=4),
        remove_repeats_brute_force(rows, 50),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert_rows_equal(
        remove_repeats(documents(spark, rows)), remove_repeats_brute_force(rows, 50)
    )


def test_repeated_passages_query_shuffles_documents_once(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(tiny_tables, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in remove_repeats_brute_force(
            rows, 50
        )
    ]
    result = repeated_passages(spark, tiny_tables)
    assert_rows_equal(result, expected)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        >= 2
    )


def spy_on_grouped_frames(monkeypatch, schema):
    """Return a list that captures the input DataFrame of each applyInArrow call with the given output schema."""
    captured_dfs = []

    def apply_in_arrow_spy(
        grouped, func, output_schema, original_apply=GroupedData.applyInArrow
    ):
        captured_dfs.extend([grouped._df] if output_schema == schema else [])
        return original_apply(grouped, func, output_schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    return captured_dfs


def test_anchors_and_rare_passages_are_not_reshuffled_when_blocks_exceed_fan_in(
    spark, monkeypatch
):
    rows = [(n, random.Random(n // 2).randbytes(200).hex()) for n in range(60)]
    passage_dfs = spy_on_grouped_frames(monkeypatch, PASSAGE_SCHEMA)
    bundle_input_dfs = spy_on_grouped_frames(monkeypatch, BUNDLE_SCHEMA)
    assert_rows_equal(
        remove_repeats(documents(spark, rows), block_bytes=1300, fan_in=4),
        remove_repeats_brute_force(rows, 50),
    )
    assert passage_dfs[-1].filter("text IS NOT NULL").count() == 0
    # One shuffle for the texts, one for the anchors, and two relay hops to route the results back to 20 blocks.
    assert len(bundle_input_dfs) == 4


def test_moderately_common_phrase_is_not_split_into_single_windows(spark, monkeypatch):
    rng = random.Random(1)
    phrase = "a phrase of forty bytes in every text..."
    rows = [
        (n, f"{rng.randbytes(20).hex()}{phrase}{rng.randbytes(20).hex()}")
        for n in range(150)
    ]
    passage_dfs = spy_on_grouped_frames(monkeypatch, PASSAGE_SCHEMA)
    assert_rows_equal(
        remove_repeats(documents(spark, rows), block_bytes=5000),
        remove_repeats_brute_force(rows, 50),
    )
    assert passage_dfs[0].count() < 4 * len(rows)
