"""Tests for exact deduplication, comparing the tree merge of digests with a brute-force grouping by text."""

import hashlib
from collections import defaultdict

import pytest

from riskframe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def find_duplicates_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    for content, candidates in groups.items():
        keep_id, digest = (
            min(candidates)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        yield from (
            (doc_id, keep_id, len(candidates), doc_id == keep_id, digest)
            for _, doc_id in candidates
        )


@pytest.mark.parametrize(("n_runs", "fan_in"), [(1, 8), (11, 2)])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, n_runs, fan_in):
    whitespace_variants = [
        "ab c",
        "a bc",
        "abc",
        "a\x0bb\x0c\rc",
        "a bc",
        "ABC",
        "😀 😀",
        "😀\t😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_variants,
        *(generate_text(9, n % 3 and n) for n in range(60)),
    ]
    rows = [*enumerate(texts, start=-3), (0, "x")]
    result = find_exact_duplicates(
        documents(spark, [*rows, (None, "a  b  c")], n_runs), fan_in
    )
    assert_rows_equal(result, find_duplicates_brute_force(rows))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortAggregate" in plan
        and "Python" not in plan
        and "SinglePartition" not in plan
    )


def test_drop_exact_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "a  b"), (2, "a  b"), (3, None), (4, ""), (None, "ab")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "ab"),
        (2, "a  b"),
        (3, None),
    ]
