"""Training tests: gradient boosting against reference calculations, baselines, model selection and exploration."""

from dataclasses import replace

import numpy as np
import pytest

from riskframe.models import selection
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize
from tests.helpers import (
    NAN,
    make_payment,
    make_payments_df,
    make_random_payments,
    collect_sorted_rows,
)

FRAUD_WEIGHT = 4.0


@pytest.fixture(scope="module")
def grid_rows():
    """Return three features and their labels. The features have low cardinality so that binning is lossless."""
    rng = np.random.default_rng(6)
    features = rng.integers(0, 6, (600, 3)).astype(float)
    labels = (
        rng.random(600)
        < np.where((features[:, 0] >= 4) & (features[:, 1] < 3), 0.9, 0.05)
    ).astype(int)
    return features, labels


def make_training_df(spark, features, labels):
    rows = [
        (txn_id, *row, label)
        for txn_id, (row, label) in enumerate(zip(features.tolist(), labels.tolist()))
    ]
    return create_local_dataframe(
        spark, rows, "txn_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, label INT"
    )


@pytest.fixture(scope="module")
def usable(spark):
    return materialize(
        make_payments_df(spark, make_random_payments(1500, fraud_every=15)).coalesce(2)
    )


def compute_gradients_and_hessians(margins, labels):
    scores = 1 / (1 + np.exp(-margins))
    weights = np.where(labels == 1, FRAUD_WEIGHT, 1)
    return weights * (scores - labels), weights * scores * (1 - scores)


def iter_node_row_masks(tree, features, node_no=0, depth=0, row_mask=None):
    node = tree[node_no]
    row_mask = np.ones(len(features), bool) if row_mask is None else row_mask
    yield node, depth, row_mask
    if node["feature_no"] >= 0:
        left_mask = features[:, node["feature_no"]] < node["split_at"]
        yield from iter_node_row_masks(
            tree, features, node["left_no"], depth + 1, row_mask & left_mask
        )
        yield from iter_node_row_masks(
            tree, features, node["right_no"], depth + 1, row_mask & ~left_mask
        )


def test_drops_invalid_and_duplicate_rows(spark):
    rejected_rows = [
        make_payment(2, v3=NAN),
        make_payment(3, amount=-0.01),
        make_payment(4, label=2),
        make_payment(5, label=None),
        make_payment(6),
    ]
    valid_df = selection.prepare_training_payments(
        make_payments_df(
            spark,
            [make_payment(1), *rejected_rows, make_payment(7, time_s=None, amount=0.0)],
        )
    )
    assert collect_sorted_rows(valid_df, "txn_id") == [(1,), (7,)]


def test_grid_search_selects_best_model_and_prefers_simplest_on_ties(usable):
    grid = selection.ParamGrid(n_trees=(6, 1), max_depth=(1, 3), learning_rate=(0.4,))
    results = collect_sorted_rows(selection.grid_search_boosting(usable, grid))
    assert [row[:4] for row in results] == [
        (n_trees, depth, 0.4, 1500) for n_trees in (1, 6) for depth in (1, 3)
    ]
    auc_scores = [row[4] for row in results]
    assert [row[5] for row in results] == [
        i == auc_scores.index(max(auc_scores)) for i in range(4)
    ]
    assert auc_scores[0] < max(auc_scores) > 0.8


@pytest.fixture(scope="module")
def own_columns(usable):
    """Return payments with no amount column and two predictive features whose names collide with internal columns."""
    renamed_df = usable.selectExpr(
        "txn_id", "v1", "v14 AS score", "v4 AS fold", "v2 AS `card.age`", "label"
    )
    incomplete_df = renamed_df.limit(1).selectExpr(
        "-1L", "v1", "score", "fold", "DOUBLE(NULL)", "label"
    )
    return selection.prepare_training_payments(renamed_df.union(incomplete_df))


def test_logistic_regression_requires_both_classes(usable):
    assert selection.logistic_coefficients(usable.filter("label = 0")).isEmpty()
