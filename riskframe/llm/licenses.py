"""License detection using templates compiled into word-level finite automata.

A template is license text in SPDX markup: ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, and
``<<var;...>>`` is a wildcard. All other text is required and must match word for word. Words are runs of ASCII letters,
digits and non-ASCII characters, so matching ignores ASCII case, punctuation and line breaks.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import ALPHANUMERIC, Words, change_mask
from riskframe.llm.frames import make_text_udf
from riskframe.llm.license_templates import FULL_TEXT, TEMPLATES, Template

_TAG = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_MAX_WORDS_ATTRIBUTE = re.compile(r';words="(\d+)"')
_DEFAULT_MAX_WORDS = 20

# Special symbols for epsilon transitions, wildcard transitions and out-of-vocabulary words.
_NOTHING, _ANY_WORD, _UNKNOWN = -3, -2, -1

_MATCH_SCHEMA = "struct<template_no: int, label: string, first_word: long, n_words: long, completeness: double>"


@dataclass(frozen=True)
class Automaton:
    """An NFA where ``edges[state]`` lists (symbol, next state). All edges lead forward, and the last state accepts."""

    edges: list[list[tuple[int, int]]]

    @property
    def n_fixed_words(self) -> int:
        """The number of literal words in the template, including optional ones."""
        return sum(
            symbol >= 0 for transitions in self.edges for symbol, _ in transitions
        )

    def opening_words(self) -> list[int]:
        """Return the ids of the words that can start a match."""
        reachable, word_ids = {0}, []
        for state, transitions in enumerate(self.edges):
            if state in reachable:
                reachable.update(
                    target for symbol, target in transitions if symbol == _NOTHING
                )
                word_ids.extend(symbol for symbol, _ in transitions if symbol >= 0)
        return word_ids

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Match from all start positions at once, each up to its limit.

        Returns rows of (start, end, literal words matched). Matches contained in another match are dropped.
        """
        pending = {
            0: [np.column_stack((starts, starts, np.zeros_like(starts), limits))]
        }
        for state, transitions in enumerate(self.edges[:-1]):
            if state not in pending:
                continue
            incoming = pending.pop(state)
            threads = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.concatenate(incoming), axis=0)
            )
            for symbol, target in transitions:
                advanced = threads
                if symbol != _NOTHING:
                    advanced = advanced[advanced[:, 1] < advanced[:, 3]]
                    advanced = (
                        advanced
                        if symbol == _ANY_WORD
                        else advanced[symbols[advanced[:, 1]] == symbol]
                    )
                    advanced = advanced + (0, 1, symbol != _ANY_WORD, 0)
                if len(advanced):
                    pending.setdefault(target, []).append(advanced)
        accepted = np.concatenate(
            pending.get(len(self.edges) - 1, [np.zeros((0, 4), np.int64)])
        )[:, :3]
        accepted = accepted[
            np.lexsort((-accepted[:, 2], -accepted[:, 1], accepted[:, 0]))
        ]
        return accepted[change_mask(np.maximum.accumulate(accepted[:, 1]))]


def compile_template(markup: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Compile a template, adding its words to the vocabulary. Optional regions may be nested.

    A wildcard matches up to 20 words, unless its ``words="n"`` attribute sets a different limit.
    """
    edges, optional_stack, n_required = [[]], [], 0

    def add_transition(symbol: int) -> None:
        edges[-1].append((symbol, len(edges)))
        edges.append([])

    parts = [*_TAG.split(markup), None, None]
    for literal_text, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
        for word in (
            Words.split(pa.array([literal_text]), ALPHANUMERIC, lower=True)
            .to_arrow()
            .to_pylist()
        ):
            add_transition(vocabulary.setdefault(word, len(vocabulary)))
            n_required += not optional_stack
        if tag == "beginOptional":
            optional_stack.append(len(edges) - 1)
            add_transition(_NOTHING)
        elif tag == "endOptional":
            if not optional_stack:
                raise ValueError("An optional region ends that has not begun.")
            edges[optional_stack.pop()].append((_NOTHING, len(edges) - 1))
        elif tag == "var":
            max_words_match = _MAX_WORDS_ATTRIBUTE.search(attributes)
            end_state = (
                len(edges)
                - 1
                + (int(max_words_match[1]) if max_words_match else _DEFAULT_MAX_WORDS)
            )
            while len(edges) <= end_state:
                edges[-1].append((_NOTHING, end_state))
                add_transition(_ANY_WORD)
    if optional_stack or not n_required:
        raise ValueError(
            "A template needs mandatory wording, and must end every optional region."
        )
    return Automaton(edges)


def _scan_batch(
    labels: pa.Array,
    automata: Sequence[Automaton],
    vocabulary: pa.Array,
    texts: pa.Array,
) -> pa.Array:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    symbols = pc.index_in(words.to_arrow(), vocabulary).fill_null(_UNKNOWN).to_numpy()
    known_positions = np.flatnonzero(symbols != _UNKNOWN)
    known_symbols = symbols[known_positions]

    match_arrays = [np.zeros((0, 5), np.int64)]
    for template_no, automaton in enumerate(automata):
        starts = known_positions[
            np.isin(known_symbols, automaton.opening_words(), kind="sort")
        ]
        matches = automaton.run(
            symbols,
            starts,
            words.offsets[np.searchsorted(words.offsets, starts, "right")],
        )
        match_arrays.append(
            np.hstack(
                (
                    matches,
                    np.tile((automaton.n_fixed_words, template_no), (len(matches), 1)),
                )
            )
        )
    matches = np.concatenate(match_arrays)
    starts, ends, n_matched, n_fixed, template_nos = matches[
        np.argsort(matches[:, 0], kind="stable")
    ].T

    offsets = np.searchsorted(starts, words.offsets)
    match_columns = {
        "template_no": template_nos.astype(np.int32),
        "label": labels.take(template_nos),
        "first_word": starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        "n_words": ends - starts,
        "completeness": n_matched / n_fixed,
    }
    matches_by_text = pa.ListArray.from_arrays(
        offsets, pa.record_batch(match_columns).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": np.diff(words.offsets), "matches": matches_by_text}
    ).to_struct_array()


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in text order for each row, without a shuffle.

    A match has ``template_no``, ``label``, ``first_word`` (0-based), ``n_words`` and ``completeness``, the fraction of
    the template's literal words that matched, including optional ones. Matches may overlap. A null or empty text has
    no words and no matches. Rows are scanned independently, so duplicate rows and null ids are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = {}
    automata = [compile_template(template.markup, vocabulary) for template in templates]
    labels = pa.array([template.label for template in templates], pa.string())
    scan_fn = partial(
        _scan_batch, labels, automata, pa.array(list(vocabulary), pa.binary())
    )
    result_col = make_text_udf(
        scan_fn,
        f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>",
        portion_bytes=4 << 20,
    )("text")
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")


def evidence_score(
    matches: str | Column, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Score the strength of the license evidence from 0 (no matches) to 1.

    Name-only, excerpt, notice and full-text matches each cover a quarter of the range, ranked within it by completeness.
    """
    evidence_levels = F.lit([template.evidence for template in templates])
    scores = F.transform(
        matches,
        lambda match: evidence_levels[match["template_no"]] + match["completeness"],
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0)) / (FULL_TEXT + 1)
