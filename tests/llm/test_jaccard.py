"""Tests for the similarity join and its connected components, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jaccard as join
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import (
    JoinSettings,
    drop_near_copies,
    find_similar_pairs,
    similarity_classes,
    find_similarity_groups,
)
from riskframe.llm.minhash import Banding, similarity_to_majority, sketch
from riskframe.llm.queries import near_duplicates
from riskframe.sources.local import create_local_dataframe
from tests.helpers import assert_rows_equal, collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    extract_ngrams,
    jaccard,
    generate_text,
)


def find_similar_pairs_brute_force(rows):
    ngrams_by_id = {
        doc_id: extract_ngrams(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = (
        (left, right, jaccard(ngrams_by_id[left], ngrams_by_id[right]))
        for left, right in combinations(sorted(ngrams_by_id), 2)
    )
    return ngrams_by_id, [pair for pair in pairs if pair[2] >= 0.8]


def cluster_brute_force(rows):
    ngrams_by_id, edges = find_similar_pairs_brute_force(rows)
    clusters = {doc_id: {doc_id} for doc_id in ngrams_by_id}
    for left, right, _ in edges:
        clusters |= dict.fromkeys(merged := clusters[left] | clusters[right], merged)
    return [
        (doc_id, min(clusters[doc_id]), sum(doc_id in edge[:2] for edge in edges))
        for doc_id in ngrams_by_id
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = JoinSettings().banding
    assert banding == Banding(31, 6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    assert Banding(192 // 7, 7).recall(0.8) < 0.9999
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, max_hashes=8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 94)
        for pair in range(400)
        for shift in (0, 10)
    ]
    buckets = np.array(
        sketch(5, Banding(31, 6), 1, pa.array(texts)).field("buckets").to_pylist()
    )
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.02)
    assert collisions.any(axis=1).all()


@pytest.mark.parametrize("slice_rows", [512, 16])
def test_clusters_and_edge_counts_match_brute_force(spark, slice_rows):
    cluster_texts = [
        apply_random_edits(generate_text(150, "crowd"), i % 4, i) for i in range(40)
    ]
    chain_texts = [
        make_numbered_words(8 * step, 8 * step + 104)
        for step in random.Random(1).sample(range(12), 12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x ",
        "one two",
        "one\ntwo",
        "One two",
        *cluster_texts,
        *chain_texts,
        *(generate_text(40, n) for n in range(10)),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (10, cluster_texts[4]),
        (None, cluster_texts[0]),
    ]
    docs = documents(spark, rows)
    settings = JoinSettings(slice_rows=slice_rows)
    expected = cluster_brute_force(rows)
    assert_rows_equal(similarity_classes(docs, settings), expected)
    assert_rows_equal(
        find_similarity_groups(docs, settings), [row[:2] for row in expected]
    )


def test_similarity_to_majority_uses_elements_shared_by_most_sets():
    sets = [
        np.array(elements, np.uint64)
        for elements in ([1, 2, 3], [1, 2, 4], [1, 5], [6])
    ]
    assert similarity_to_majority(sets, sets[:3]).tolist() == [2 / 3, 2 / 3, 1 / 3, 0]
    assert similarity_to_majority(sets, sets[2:]).tolist() == [0, 0, 0, 0]


def test_counts_edges_once_within_between_and_outside_cluster_cores(spark):
    originals = [
        make_numbered_words(0, 400),
        make_numbered_words(30, 430),
        make_numbered_words(100, 500),
    ]
    texts = [
        apply_random_edits(originals[i % 3], (1, 1, 2, 4, 7)[i % 5], i)
        for i in range(90)
    ]
    rows = list(enumerate([*texts, *texts[:20]]))
    assert_rows_equal(
        similarity_classes(documents(spark, rows), JoinSettings(slice_rows=8)),
        cluster_brute_force(rows),
    )


def test_dense_cluster_skips_pairwise_tile_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_link_summaries = join._link_summaries

    def spy_link_summaries(tiles, settings):
        tile_row_counts.append(sum(tile["count"] for tile in tiles.count().collect()))
        return original_link_summaries(tiles, settings)

    monkeypatch.setattr(join, "_link_summaries", spy_link_summaries)
    rows = [
        (doc_id, f"{make_numbered_words(0, 2000)} ending{doc_id}")
        for doc_id in range(200)
    ]
    clusters_df = similarity_classes(documents(spark, rows), JoinSettings(slice_rows=8))
    assert_rows_equal(clusters_df, [(doc_id, 0, 199) for doc_id in range(200)])
    assert tile_row_counts == [0]


def test_sparse_cluster_shuffle_volume_scales_roughly_linearly(spark, monkeypatch):
    tile_row_counts = []
    original_link_summaries = join._link_summaries
    shuffled_by_size = {}

    def spy_link_summaries(tiles, settings):
        tile_row_counts.append(sum(tile["count"] for tile in tiles.count().collect()))
        return original_link_summaries(tiles, settings)

    monkeypatch.setattr(join, "_link_summaries", spy_link_summaries)
    for n_texts in (2000, 8000):
        rows = [
            (doc_id, apply_random_edits(make_numbered_words(0, 200), 3, doc_id))
            for doc_id in range(n_texts)
        ]
        assert find_similarity_groups(documents(spark, rows)).count() == n_texts
        shuffled_by_size[n_texts] = sum(tile_row_counts)
        tile_row_counts.clear()
    print(
        f"Copies of text that were shuffled, by size of the group: {shuffled_by_size}"
    )
    assert shuffled_by_size[8000] < 5.5 * shuffled_by_size[2000]


def test_sparse_cluster_components_match_brute_force(spark):
    rows = [
        (doc_id, apply_random_edits(make_numbered_words(0, 200), 3, doc_id))
        for doc_id in range(400)
    ]
    expected = [row[:2] for row in cluster_brute_force(rows)]
    assert 1 < len({cluster_id for _, cluster_id in expected}) < 400
    assert_rows_equal(
        find_similarity_groups(documents(spark, rows), JoinSettings(slice_rows=64)),
        expected,
    )


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_pair_exactly_at_threshold_is_returned_once(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84)),
        (3, make_numbered_words(21, 104)),
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*rows, (4, rows[1][1])])
    )
    assert_rows_equal(pairs_df, [(1, 2, 0.8)])
    assert_rows_equal(members_df, [(1, 1), (2, 2), (3, 3), (4, 2)])


def test_drop_near_copies_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 1)
    docs = documents(
        spark,
        [
            (3, apply_random_edits(text, 1, 1)),
            (2, text),
            (2, text),
            (None, text),
            (5, generate_text(200, 2)),
        ],
    )
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (2,), (5,)]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50)),
        (7, 7),
        (500, 500),
        (None, 600),
        (99, 0),
    ]
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, 0) for node in [*range(1, 50), 99]),
    ]
    assert_rows_equal(
        connected_components(
            create_local_dataframe(spark, edges, "a BIGINT, b BIGINT")
        ),
        expected,
    )


def test_near_duplicates_query_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(tiny_tables, "documents")
    ]
    assert_rows_equal(near_duplicates(spark, tiny_tables), cluster_brute_force(rows))
