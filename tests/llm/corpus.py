"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from riskframe.sources.local import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "rank",
    "size",
    "digest",
    "block",
    "home",
    "score",
    "label",
    "draw",
    "row",
    "run",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "é😀 中文   z",
    "a\x00b \x0b\x0c c",
    "w" * 70_000,
]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "in",
    "pla",
    "ung",
    "zo",
)


def generate_text(n_words, seed):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 3, 4))))
        for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, n_partitions=2):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, with extra columns to test name collisions."""
    df = create_local_dataframe(
        spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(n_partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def extract_ngrams(text, n=5):
    words = split_words(text)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)
