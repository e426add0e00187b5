"""Tests for I-Match: the lexicon against a reference implementation, and which edits change a fingerprint."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.arrays import Words, mix64, odd_multipliers
from riskframe.llm.fingerprint_trials import compare_fingerprints, with_next_text
from riskframe.llm.fingerprints import (
    Lexicon,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from riskframe.sources.local import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, jaccard, generate_text

TEXTS = [generate_text(300, seed) for seed in range(120)]


def extract_terms(text):
    return set(re.findall(r"\w+", text))


DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
TERMS_IN_IDF_RANGE = {
    term
    for term, doc_freq in DOCUMENT_FREQUENCIES.items()
    if 0.2 <= math.log(len(TEXTS) / doc_freq, len(TEXTS)) <= 0.8
}


def hash_terms(terms):
    return np.sort(Words.split(pa.array([" ".join(terms)])).hashes() >> 20)


def reference_fingerprint(text):
    term_hashes = hash_terms(extract_terms(text) & TERMS_IN_IDF_RANGE)
    fingerprint = (
        f"{len(term_hashes):08x}{hashlib.sha1(term_hashes.tobytes()).hexdigest()}"
    )
    for i, multiplier in enumerate(odd_multipliers(80, 42).tolist()):
        threshold = int(2 / 3 * 2 ** (32 - i / 6))
        fingerprint += f"{sum(term >> 32 for term in mix64(term_hashes).tolist() if term * multiplier % 2**32 < threshold) % 2**32:08x}"
    return fingerprint


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)))


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    assert 0 < len(TERMS_IN_IDF_RANGE) < len(DOCUMENT_FREQUENCIES)
    assert [term for (term,) in collect_sorted_rows(lexicon.terms)] == hash_terms(
        TERMS_IN_IDF_RANGE
    ).tolist()


def test_fingerprint_matches_reference_for_any_number_of_lexicon_terms(spark, lexicon):
    texts = [
        TEXTS[0],
        f"typo {min(TERMS_IN_IDF_RANGE)}",
        " ".join(sorted(TERMS_IN_IDF_RANGE)[:4]),
        "rare words",
        "",
        generate_text(400_000, 1),
    ]
    docs = with_next_text(
        documents(spark, [*enumerate(texts), (2, texts[2])]).select("doc_id", "text")
    )
    doc_ids = [0, 1, 2, 2, 3, 4, 5]
    assert collect_sorted_rows(docs, "doc_id", "next_text") == sorted(
        (n, texts[m]) for n, m in zip(doc_ids, [5, *doc_ids])
    )
    actual = collect_sorted_rows(
        compare_fingerprints(docs.selectExpr("*", "text AS edited_text"), lexicon)
    )
    assert [(row[3], row[5], row[7]) for row in actual] == [
        (
            reference_fingerprint(texts[n]),
            1.0,
            len(extract_terms(texts[n]) & TERMS_IN_IDF_RANGE),
        )
        for n in doc_ids
    ]


def test_fingerprint_depends_only_on_lexicon_term_set_with_or_without_broadcast(
    spark, lexicon
):
    text = TEXTS[0]
    most_common_term = DOCUMENT_FREQUENCIES.most_common(1)[0][0]
    equivalent_texts = [
        text,
        " ".join(reversed(text.title().split())),
        f"{text}, {text} {most_common_term} typo",
    ]
    different_texts = [
        f"{text} {min(TERMS_IN_IDF_RANGE - extract_terms(text))}",
        TEXTS[1],
        "rare words",
        "other rare words",
    ]
    rows = list(enumerate([*equivalent_texts, *different_texts, *EDGE_CASE_TEXTS]))
    docs = documents(spark, [*rows, (None, text), rows[0]])
    fingerprinted_dfs = [
        with_fingerprint(docs, variant)
        for variant in (lexicon, Lexicon(lexicon.terms, None))
    ]
    assert (
        fingerprinted_dfs[0].columns
        == fingerprinted_dfs[1].columns
        == [*docs.columns, "fingerprint"]
    )

    broadcast_rows, joined_rows = (
        collect_sorted_rows(df, "doc_id", "fingerprint") for df in fingerprinted_dfs
    )
    assert broadcast_rows == joined_rows
    fingerprints = [fingerprint for _, fingerprint in broadcast_rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        0,
        0,
        5,
        6,
        *[7] * 9,
    ]


def test_fingerprint_similarity_approximates_jaccard_similarity(spark, lexicon):
    def replace_words(text_index, n_replaced):
        return " ".join(
            TEXTS[text_index].split()[n_replaced:]
            + TEXTS[text_index + 60].split()[:n_replaced]
        )

    rows = [
        (n_replaced, TEXTS[n], replace_words(n, n_replaced))
        for n_replaced in (0, 15, 150, 300)
        for n in range(60)
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "doc_id INT, text STRING, other STRING"
    ).coalesce(1)
    fingerprinted_df = with_fingerprint(
        with_fingerprint(pairs_df, lexicon), lexicon, "other", "other_fingerprint"
    )
    estimates = np.reshape(
        fingerprinted_df.select(
            fingerprint_similarity("fingerprint", "other_fingerprint")
        ).collect(),
        (4, 60),
    )
    expected = np.reshape(
        [
            jaccard(
                extract_terms(left) & TERMS_IN_IDF_RANGE,
                extract_terms(right) & TERMS_IN_IDF_RANGE,
            )
            for _, left, right in rows
        ],
        (4, 60),
    )
    assert (estimates[0] == 1).all() and 0 <= estimates.min() and estimates.max() <= 1
    assert estimates.mean(axis=1) == pytest.approx(expected.mean(axis=1), abs=0.08)


def test_empty_corpus_produces_empty_lexicon(spark):
    lexicon = build_lexicon(documents(spark, []))
    assert with_fingerprint(documents(spark, []), lexicon).isEmpty()
    assert (
        len(
            set(
                collect_sorted_rows(
                    with_fingerprint(documents(spark, [(1, "a"), (2, "b")]), lexicon),
                    "fingerprint",
                )
            )
        )
        == 1
    )
