"""Test template automata against regular expressions, and built-in templates on notices with fictitious holders."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.license_templates import NAME, TEMPLATES
from riskframe.llm.licenses import compile_template, scan_licenses
from riskframe.llm.queries import license_scan
from tests.helpers import assert_rows_equal, collect_sorted_rows, read_parquet_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Strategies for (markup, equivalent regex) pairs. The regexes assume that every word is a single letter.
WORDS = st.sampled_from("ab").map(lambda word: (f" {word} ", word))
VARIABLES = st.integers(0, 3).map(
    lambda max_words: (f'<<var;name="x";words="{max_words}">>', f".{{0,{max_words}}}")
)


def joined(pieces):
    return tuple("".join(parts) for parts in zip(("", ""), *pieces))


TEMPLATE_FRAGMENTS = st.recursive(
    WORDS | VARIABLES,
    lambda inner: st.lists(inner, max_size=3)
    .map(joined)
    .map(
        lambda fragment: (
            f"<<beginOptional>>{fragment[0]}<<endOptional>>",
            f"(?:{fragment[1]})?",
        )
    ),
    max_leaves=5,
)


@settings(deadline=None)
@given(WORDS, st.lists(TEMPLATE_FRAGMENTS, max_size=4), st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(first_word, pieces, text):
    markup, pattern = joined([first_word, *pieces])
    automaton = compile_template(markup, {b"a": 0, b"b": 1})
    symbols = np.array(["ab".find(word) for word in text], int)
    starts = np.flatnonzero(np.isin(symbols, automaton.opening_words()))
    spans = {
        (i, j)
        for i in range(len(text))
        for j in range(i, len(text) + 1)
        if re.fullmatch(pattern, text[i:j])
    }
    maximal_spans = [
        [i, j]
        for i, j in sorted(spans)
        if not any(a <= i and j <= b for a, b in spans - {(i, j)})
    ]
    assert (
        automaton.run(symbols, starts, np.full(len(starts), len(text)))[:, :2].tolist()
        == maximal_spans
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup, {})


def test_required_words_must_match_within_one_document(spark):
    mit_excerpt = """Copyright (c) 2031 Example Widgets. Permission is hereby granted, free of charge, to any person obtaining
        a copy of this software and associated documentation files (the "Software"), to deal in the Software without
        restriction"""
    expected = {
        mit_excerpt: ["mit-excerpt"],
        mit_excerpt.replace("free of", "for a"): [],
        f"{generate_text(20_000, 1)} mit\nLICENSE, MIT_license": ["mit", "mit"],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0", "apache"],
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1", "gpl"],
        "CC BY-NC 4.0; submit license; MIT licenses; MİT license; ends in MIT": [
            "cc-by-nc-4.0"
        ],
        "License begins this one": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = list(enumerate(expected))
    actual = collect_sorted_rows(
        scan_licenses(
            documents(spark, [*rows, (None, mit_excerpt), rows[0]], 1).orderBy("doc_id")
        )
    )
    assert [[match[1] for match in matches] for _, _, matches in actual] == [
        *[["mit-excerpt"]] * 2,
        *expected.values(),
    ]
    assert [match[2:] for match in actual[4][2]] == [(20_000, 2, 1.0), (20_002, 2, 1.0)]
    assert 0.3 < actual[6][2][0][4] < 1
    assert scan_licenses(documents(spark, [])).isEmpty()


def split_lowercase_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def template_to_regex(markup):
    """Return a regex over space-terminated words that captures each literal section, and the literal word count."""
    pattern, n_literal_words = "", 0
    for part in re.split("(<<.*?>>)", markup):
        if limit_match := re.search(r'words="(\d+)"', part):
            pattern += f"(?:[^ ]+ ){{0,{limit_match[1]}}}"
        elif part.startswith("<<"):
            pattern += "(?:" if "begin" in part else ")?"
        else:
            pattern += (
                f"({''.join(f'{word} ' for word in split_lowercase_words(part))})"
            )
            n_literal_words += len(split_lowercase_words(part))
    return re.compile(f" (?=({pattern}))"), n_literal_words


def scan_with_regex(doc_id, text):
    normalized = "".join(f" {word}" for word in [*split_lowercase_words(text), ""])
    hits = []
    for label, markup, evidence in TEMPLATES:
        regex, n_literal_words = template_to_regex(markup)
        for match in regex.finditer(normalized):
            completeness = (
                sum(literal.count(" ") for literal in match.groups("")[1:])
                / n_literal_words
            )
            hits.append(
                (
                    evidence,
                    normalized.count(" ", 0, match.start()),
                    label,
                    (evidence + completeness) / 4,
                )
            )
    starts = [start for evidence, start, *_ in hits if evidence == NAME]
    labels = (
        ",".join(sorted({hit[2] for hit in hits if hit[0] <= max_evidence}))
        for max_evidence in (NAME, 3)
    )
    mention_stats = len(starts), min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(split_lowercase_words(text)),
        *mention_stats,
        *labels,
        max((hit[3] for hit in hits), default=0.0),
    )


def test_license_scan_matches_reference_and_full_text_requires_unmodified_license(
    spark, tiny_tables, tmp_path
):
    full_texts = {
        label: re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", "Example", markup))
        for label, markup, _ in TEMPLATES
        if label.endswith("full-text")
    }
    modified_mit = full_texts["mit-full-text"].replace(
        "restriction,", "restriction, except that commercial use is forbidden,"
    )
    ranked_texts = [
        "nothing",
        "this is not under the MIT license",
        modified_mit,
        "Apache License 2.0",
        full_texts["mit-full-text"],
    ]
    stored_texts = [row["text"] for row in read_parquet_rows(tiny_tables, "documents")]
    rows = list(
        enumerate(
            [
                *ranked_texts,
                *full_texts.values(),
                *EDGE_CASE_TEXTS,
                *stored_texts,
                f"{generate_text(300_000, 1)} {modified_mit}",
            ]
        )
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = [scan_with_regex(*row) for row in rows]
    assert_rows_equal(license_scan(spark, str(tmp_path)), expected)
    assert [row[-2] for row in expected[2:5]] == [
        "mit-excerpt",
        "apache,apache-2.0",
        "mit-excerpt,mit-full-text",
    ]
    assert (np.diff([row[-1] for row in expected[:5]]) > 0).all()
    assert all(label in row[-2] for label, row in zip(full_texts, expected[5:]))
