"""Check scores against a reference tree traversal and attributions against exact Shapley values."""

import math

import numpy as np
import pyarrow as pa
import pytest
from riskframe.models.bundle import Bundle, find_bundle, load_bundle
from riskframe.models.scoring import score
from riskframe.models.trees import Node
from riskframe.operators.scaling import Scaler
from riskframe.queries import drift, intake, scoring
from riskframe.schema import FEATURES
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.tables import read_table
from tests.helpers import (
    NAN,
    assert_rows_equal,
    collect_sorted_rows,
    scale_features,
    reference_shapley_values,
    read_parquet_rows,
    group_nodes_by_tree,
    reference_score,
)

ROW_SCHEMA = "txn_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, amount DOUBLE, unused DOUBLE"
ROW_FEATURES = ("a", "b", "c", "amount", "unused")


def make_bundle(nodes, **fields):
    return Bundle(
        pa.Table.from_pylist([node._asdict() for node in nodes]),
        features=ROW_FEATURES,
        **fields
    )


def make_leaf(node_no, value, cover, tree_no=0):
    return Node(tree_no, node_no, -1, 0.0, -1, -1, False, value, cover)


AND_TREE = [
    Node(0, 0, 0, 0.5, 1, 2, True, 0.0, 100.0),
    make_leaf(1, 0.0, 50.0),
    Node(0, 2, 3, 0.5, 3, 4, False, 0.0, 50.0),
    make_leaf(3, 0.0, 25.0),
    make_leaf(4, 1.0, 25.0),
]


def make_random_tree(tree_no, depth, rng, node_no=0, cover=1000.0):
    if depth == 0 or (node_no and rng.random() < 0.2):
        return [make_leaf(node_no, rng.normal(), cover, tree_no)]
    left_no = 2 * node_no + 1
    left_fraction = rng.uniform(0.05, 0.95)
    split = (
        int(rng.integers(4)),
        float(rng.integers(-1, 2)),
        left_no,
        left_no + 1,
        bool(rng.integers(2)),
    )
    return [
        Node(tree_no, node_no, *split, 0.0, cover),
        *make_random_tree(tree_no, depth - 1, rng, left_no, cover * left_fraction),
        *make_random_tree(
            tree_no, depth - 1, rng, left_no + 1, cover * (1 - left_fraction)
        ),
    ]


@pytest.fixture(scope="module")
def stored_bundles(tiny_tables):
    return {
        row["bundle_name"]: row
        for row in read_parquet_rows(tiny_tables, "model_bundles")
    }


def test_reloaded_bundle_scores_boundary_and_missing_values(spark, output):
    make_bundle(
        AND_TREE, scaler=Scaler("amount", 10.0, 4.0), threshold=1 / (1 + math.exp(-1))
    ).save(spark, output)
    cases = [
        (0.5, 12.0, 1),
        (0.4999, 12.0, 0),
        (0.5, 11.99, 0),
        (None, 12.0, 0),
        (NAN, 12.0, 0),
        (1.0, None, 1),
    ]
    df = create_local_dataframe(
        spark,
        [
            {"txn_id": i, "a": a, "amount": amount}
            for i, (a, amount, _) in enumerate(cases)
        ],
        ROW_SCHEMA,
    )
    scored_df = score(df, load_bundle(spark, output))
    assert collect_sorted_rows(scored_df, "txn_id", "prediction") == [
        (i, expected) for i, (*_, expected) in enumerate(cases)
    ]


def test_filter_on_prediction_evaluates_scoring_udf_once(spark):
    flagged_df = score(
        create_local_dataframe(spark, [{"a": 1.0}], ROW_SCHEMA), make_bundle(AND_TREE)
    ).filter("prediction = 1")
    assert (
        flagged_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_missing_bundle_raises(spark, tiny_tables, output):
    with pytest.raises(LookupError):
        find_bundle(read_table(spark, tiny_tables, "model_bundles"), "Runner-up")
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, output)


def test_champion_shap_outputs_are_consistent(spark, tiny_tables, stored_bundles):
    champion = stored_bundles["Champion"]
    trees = group_nodes_by_tree(champion["nodes"])
    raw_features = {
        row["txn_id"]: [row[name] for name in FEATURES]
        for row in read_parquet_rows(tiny_tables, "transactions")
    }
    scores = {
        txn_id: reference_score(trees, scale_features(champion, features))
        for txn_id, features in raw_features.items()
    }
    flagged_ids = [
        txn_id for txn_id in raw_features if scores[txn_id] >= champion["threshold"]
    ]

    shap_by_txn = {
        row.txn_id: row for row in scoring.shap_values(spark, tiny_tables).collect()
    }
    assert {
        txn_id: 1 / (1 + math.exp(-row.margin)) for txn_id, row in shap_by_txn.items()
    } == pytest.approx(scores)
    expected_attributions = reference_shapley_values(
        trees, scale_features(champion, raw_features[flagged_ids[0]])
    )
    assert shap_by_txn[flagged_ids[0]].attributions == pytest.approx(
        expected_attributions, abs=1e-9
    )

    mean_abs_shap = np.abs([row.attributions for row in shap_by_txn.values()]).mean(
        axis=0
    )
    ranked_features = [
        (FEATURES[i], float(mean_abs_shap[i]), rank)
        for rank, i in enumerate(np.argsort(-mean_abs_shap, kind="stable"), start=1)
    ]
    assert_rows_equal(
        scoring.shap_importance(spark, tiny_tables).select(
            "feature", "mean_abs_shap", "rank_no"
        ),
        ranked_features,
    )

    psi_by_feature = dict(
        collect_sorted_rows(drift.feature_psi(spark, tiny_tables), "feature", "psi")
    )
    drift_df = drift.important_feature_drift(spark, tiny_tables).select(
        "feature", "mean_abs_shap", "priority_no", "psi"
    )
    assert_rows_equal(
        drift_df, [(*row, psi_by_feature[row[0]]) for row in ranked_features[:10]]
    )

    assert_rows_equal(
        scoring.explain_flagged_transactions(spark, tiny_tables),
        [
            (
                txn_id,
                rank,
                scores[txn_id],
                FEATURES[i],
                raw_features[txn_id][i],
                shap_by_txn[txn_id].attributions[i],
            )
            for txn_id in flagged_ids
            for rank, i in enumerate(
                np.argsort(
                    np.negative(shap_by_txn[txn_id].attributions), kind="stable"
                )[:5],
                start=1,
            )
        ],
    )


def test_canary_traffic_is_scored_by_assigned_variant(spark, tables, stored_bundles):
    instances_by_request = {}
    for explode_requests in (intake.explode_csv_requests, intake.explode_json_requests):
        for request_id, _, features in collect_sorted_rows(
            explode_requests(spark, tables)
        ):
            instances_by_request.setdefault(request_id, []).append(features)
    trees_by_variant = {
        name: group_nodes_by_tree(bundle["nodes"])
        for name, bundle in stored_bundles.items()
    }

    responses = scoring.serve_canary_traffic(spark, tables).collect()

    assert sorted(row.request_id for row in responses) == sorted(instances_by_request)
    n_canary = sum(row.variant_name == "Challenger" for row in responses)
    assert abs(n_canary - len(responses) / 10) <= 1 + 1.5 * len(responses) ** 0.5
    for row in responses:
        bundle = stored_bundles[row.variant_name]
        scores = [
            reference_score(
                trees_by_variant[row.variant_name], scale_features(bundle, instance)
            )
            for instance in instances_by_request[row.request_id]
        ]
        assert row.probabilities == [round(value, 6) for value in scores]
        assert row.n_flagged == sum(
            value >= (bundle["threshold"] or 0.5) for value in scores
        )
