"""Stratified splits and folds of exact size.

Each row gets a seeded hash of its key. Within a class, the lowest hashes go to the first split, the next ones to the
second, and so on. Only the boundary hashes have to be computed, so the rows themselves are neither sorted nor shuffled,
and the assignment does not depend on their order or partitioning. The input is scanned several times: materialize it
first if it is expensive to compute.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from riskframe.functions.hashing import SEED, seeded_hash
from riskframe.functions.literals import texts
from riskframe.operators.prepare import count_classes, filter_labelled
from riskframe.operators.quantiles import compute_order_statistics

SPLITS = ("train", "val", "test")

ClassCounts = tuple[int, int]


def _split_class_counts(
    counts: ClassCounts, share: Fraction
) -> tuple[ClassCounts, ClassCounts]:
    """Return the class counts of a share of the rows, rounded up, and of the remaining rows.

    Rows are allocated proportionally. The leftover row comes from the class with the larger remainder, label 0 on ties.
    """
    total = sum(counts)
    n_selected = math.ceil(share * total)
    n_legitimate = math.floor(
        Fraction(n_selected * counts[0], max(total, 1)) + Fraction(1, 2)
    )
    n_fraud = n_selected - n_legitimate
    return (n_legitimate, n_fraud), (counts[0] - n_legitimate, counts[1] - n_fraud)


def compute_split_sizes(
    counts: ClassCounts, val_share: float = 0.15, test_share: float = 0.15
) -> dict[str, ClassCounts]:
    """Return the class counts per split. The holdout is allocated first, then divided into test and validation."""
    val = Fraction(str(val_share))
    test = Fraction(str(test_share))
    if val < 0 or test < 0 or not 0 < val + test < 1:
        raise ValueError(
            f"The held-out shares must add up to between 0 and 1: {val_share} and {test_share}"
        )
    holdout_counts, train_counts = _split_class_counts(counts, val + test)
    test_counts, val_counts = _split_class_counts(holdout_counts, test / (val + test))
    return dict(zip(SPLITS, (train_counts, val_counts, test_counts)))


def compute_fold_sizes(counts: ClassCounts, n_folds: int) -> list[ClassCounts]:
    """Return the class counts per fold, allocating legitimate and then fraudulent rows round-robin."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds: {n_folds}")
    legitimate_counts = [
        len(range(fold, counts[0], n_folds)) for fold in range(n_folds)
    ]
    total_counts = [len(range(fold, sum(counts), n_folds)) for fold in range(n_folds)]
    return [
        (n_legitimate, total - n_legitimate)
        for n_legitimate, total in zip(legitimate_counts, total_counts)
    ]


def _split_index_sql(df: DataFrame, hash_sql: str, sizes: Sequence[ClassCounts]) -> str:
    """Build a SQL expression that maps a row's hash to its zero-based split index."""
    boundaries = {
        label: list(accumulate(size[label] for size in sizes[:-1])) for label in (0, 1)
    }
    cutoffs = compute_order_statistics(
        df.selectExpr("INT(label) AS series", f"{hash_sql} AS value"),
        lambda label, count: [
            boundary - 1 for boundary in boundaries[label] if boundary
        ],
    )
    legitimate_sql, fraud_sql = (
        " + ".join(
            f"INT({hash_sql} > {cutoffs[label].at(boundary - 1)}L)" if boundary else "1"
            for boundary in boundaries[label]
        )
        for label in (0, 1)
    )
    return f"IF(label = 0, {legitimate_sql}, {fraud_sql})"


def stratified_split(
    payments: DataFrame,
    val_share: float = 0.15,
    test_share: float = 0.15,
    seed: int = SEED,
    key: str = "txn_id",
) -> DataFrame:
    """Return the labelled payments with a ``split`` column of train, val or test. The key must be unique."""
    return assign_splits(
        payments,
        compute_split_sizes(count_classes(payments), val_share, test_share),
        seed,
        key,
    )


def assign_splits(
    payments: DataFrame,
    sizes: dict[str, ClassCounts],
    seed: int = SEED,
    key: str = "txn_id",
) -> DataFrame:
    """Assign splits like ``stratified_split``, using precomputed sizes from ``compute_split_sizes``."""
    labelled_df = filter_labelled(payments)
    index_sql = _split_index_sql(
        labelled_df, seeded_hash(key, seed, "split"), list(sizes.values())
    )
    return labelled_df.selectExpr("*", f"{texts(SPLITS)}[{index_sql}] AS split")


def stratified_sample(
    df: DataFrame, max_rows: int, seed: int = SEED, key: str = "txn_id"
) -> DataFrame:
    """Sample exactly ``max_rows`` labelled rows, stratified by class. Return the input unchanged if it has no more."""
    counts = count_classes(df)
    if sum(counts) <= max_rows:
        return df
    index_sql = _split_index_sql(
        filter_labelled(df),
        seeded_hash(key, seed, "sample"),
        _split_class_counts(counts, Fraction(max_rows, sum(counts))),
    )
    return filter_labelled(df).filter(f"{index_sql} = 0")


def stratified_folds(
    payments: DataFrame, n_folds: int = 5, seed: int = SEED, key: str = "txn_id"
) -> DataFrame:
    """Return the labelled payments with a 1-based ``fold``. Fold sizes differ by at most one, per class and overall."""
    labelled_df = filter_labelled(payments)
    index_sql = _split_index_sql(
        labelled_df,
        seeded_hash(key, seed, "fold"),
        compute_fold_sizes(count_classes(labelled_df), n_folds),
    )
    return labelled_df.selectExpr("*", f"1 + {index_sql} AS fold")


def has_all_splits(split_df: DataFrame) -> bool:
    """Return whether the train, validation and test splits are all non-empty."""
    return split_df.select("split").distinct().count() == len(SPLITS)


def summarize_splits(split_df: DataFrame) -> DataFrame:
    """Return the row count, fraud count and fraud rate per split and overall. Empty splits are included."""
    predicates = {**{name: f"split = '{name}'" for name in SPLITS}, "all": "true"}
    structs_sql = ", ".join(
        f"struct('{name}' AS split, count_if({predicate}) AS n_rows, count_if({predicate} AND label = 1) AS n_fraud)"
        for name, predicate in predicates.items()
    )
    return (
        split_df.selectExpr(f"array({structs_sql}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr("*", "try_divide(n_fraud, n_rows) AS fraud_rate")
    )
