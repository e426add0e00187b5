"""Tests for model registry rules and jobs. Approvers, reasons and malformed reports are synthetic."""

import json
import random
from itertools import pairwise

import pytest

from riskframe.operators import registry, replay
from riskframe.operators.registry import APPROVED, PENDING, REJECTED
from riskframe.operators.replay import replay_decisions
from riskframe.queries.governance import replay_approval_decisions
from riskframe.schema import TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe
from tests.helpers import assert_rows_equal, at, collect_sorted_rows, read_parquet_rows

VERSION_SCHEMA = TABLE_SCHEMAS["model_versions"]
DECISION_SCHEMA = TABLE_SCHEMAS["approval_decisions"]
DEPLOY_SCHEMA = TABLE_SCHEMAS["deploy_requests"]


def make_model_version(model_id, approval=PENDING, auprc=0.9, **overrides):
    report = json.dumps({"avg_precision": auprc, "recall": 0.75, "precision": 0.70})
    defaults = {
        "group_id": 1,
        "version_no": model_id,
        "created_at": at(0),
        "status": "Completed",
    }
    return {
        "model_id": model_id,
        "approval": approval,
        "evaluation_json": report,
        **defaults,
        **overrides,
    }


def make_decision(decision_id, model_id, command="approve", **overrides):
    defaults = {
        "decided_at": at(decision_id),
        "new_approval": None,
        "forced": None,
        "reason": f"reason {decision_id}",
    }
    return {
        "decision_id": decision_id,
        "model_id": model_id,
        "command": command,
        **defaults,
        **overrides,
    }


def metric(version, name="avg_precision"):
    try:
        value = json.loads(version["evaluation_json"])[name]
    except (TypeError, ValueError, KeyError):
        return 0
    return value if type(value) in (int, float) else 0


def replay_decisions_sequentially(decisions, versions):
    """Replay decisions in order and return each decision's outcome and each model's final approval status."""
    models = {version["model_id"]: dict(version) for version in versions}
    newest_first = sorted(
        models.values(),
        key=lambda row: (row["created_at"], row["version_no"]),
        reverse=True,
    )
    outcomes = []
    for (_, decision_id), decision in sorted(
        {(row["decided_at"], row["decision_id"]): row for row in decisions}.items()
    ):
        model = models.get(decision["model_id"])
        recent_versions = [
            version
            for version in newest_first
            if model and version["group_id"] == model["group_id"]
        ][:50]
        champion = next(
            (
                version
                for version in recent_versions
                if (version["status"], version["approval"]) == ("Completed", APPROVED)
            ),
            None,
        )
        if model is None:
            outcome = "unknown_model"
        elif decision["command"] == "reject":
            outcome, model["approval"] = "rejected", REJECTED
        elif decision["command"] == "set" and decision["new_approval"] in (
            APPROVED,
            REJECTED,
            PENDING,
        ):
            outcome, model["approval"] = "set", decision["new_approval"]
        elif decision["command"] != "approve":
            outcome = "invalid"
        elif decision["forced"]:
            outcome, model["approval"] = "approved", APPROVED
        elif any(
            metric(model, name) < minimum
            for name, minimum in registry.APPROVAL_MINIMUMS.items()
        ):
            outcome = "fails_criteria"
        elif champion not in (None, model) and metric(model) - metric(champion) < 0.02:
            outcome = "loses_to_champion"
        else:
            outcome, model["approval"] = "approved", APPROVED
        outcomes.append((decision_id, champion and champion["model_id"], outcome))
    return outcomes, [
        (model_id, version["approval"]) for model_id, version in models.items()
    ]


def test_extracts_only_top_level_numeric_metrics_from_valid_json(spark):
    reports = {
        '{"recall": 1}': 1.0,
        ' {"recall": 7.5e-1, "Recall": 0}\n': 0.75,
        '{"note": 1, "note": 1, "recall": 0.5}': 0.5,
        '{"recall": "0.9"}': None,
        '{"recall": true}': None,
        '{"nested": {"recall": 0.9}}': None,
        '[{"recall": 0.9}]': None,
        '{"recall": 0.9': None,
        '{"recall": 0.9} trailing': None,
        None: None,
    }
    versions_df = create_local_dataframe(
        spark, [(report,) for report in reports], "evaluation_json STRING"
    )
    assert_rows_equal(registry.with_metrics(versions_df, ["recall"]), reports.items())


def test_type_mismatch_does_not_affect_other_fields(spark):
    shap = {
        "top_5_features": ["v4", "a.b", 7, "v1"],
        "feature_importance_mean_abs_shap": {"a.b": 2, "v4": "high"},
    }
    evaluation = {
        "n_test": "9",
        "confusion_matrix": {"tn": 1, "fp": 2.5},
        "business_cost": 3,
        "shap": shap,
    }
    version = make_model_version(
        1,
        evaluation_json=json.dumps(evaluation),
        training_json='{"n_train": 5, "cv_folds": 9999999999}',
    )
    details_df = registry.extract_report_details(
        create_local_dataframe(spark, [version], VERSION_SCHEMA)
    )
    assert_rows_equal(
        details_df,
        [
            (
                1,
                None,
                1,
                *[None] * 4,
                ["v4", "a.b", None, "v1"],
                [0, 2, 0, 0],
                5,
                *[None] * 3,
            )
        ],
    )


def test_champion_comparison_uses_latest_50_versions_and_double_precision_margin(spark):
    versions = [
        make_model_version(1, APPROVED, 0.80),
        make_model_version(2, auprc=0.82),
        make_model_version(3, auprc=0.83),
    ]
    versions += [
        make_model_version(4, APPROVED, 0.99, status="Failed"),
        make_model_version(100, APPROVED, 0.99, group_id=2),
    ]
    versions += [
        make_model_version(101 + n, REJECTED if n else PENDING, group_id=2)
        for n in range(50)
    ]
    comparisons_df = registry.compare_pending_to_champion(
        create_local_dataframe(spark, versions, VERSION_SCHEMA)
    )
    assert collect_sorted_rows(
        comparisons_df, "model_id", "champion_model_id", "beats_champion"
    ) == [
        (2, 1, False),
        (3, 1, True),
        (101, None, True),
    ]


@pytest.fixture(scope="module")
def busy_history():
    """Build a skewed history with many tied timestamps, where one group has most decisions and spans many partitions."""
    rng = random.Random(4)
    versions = [
        make_model_version(
            n,
            rng.choice([APPROVED, PENDING, PENDING, None]),
            rng.uniform(0.78, 1),
            group_id=max(n - 54, 0) // 3,
        )
        for n in range(70)
    ]
    decisions = [
        make_decision(
            n,
            rng.choice([rng.randrange(75), rng.randrange(48, 57)]),
            rng.choice(["approve"] * 6 + ["reject", "reject", "set", "APPROVE"]),
            decided_at=at(rng.choice([0, rng.randrange(50)])),
            new_approval=rng.choice([APPROVED, PENDING, "approved", None]),
            forced=rng.choice([None, True, *[False] * 8]),
        )
        for n in range(400)
    ]
    return decisions + decisions[:20], versions


def test_partitioned_replay_matches_sequential_and_skips_converged_partitions(
    spark, busy_history, monkeypatch
):
    decisions, versions = busy_history
    original_closing_changes = replay._closing_changes
    iterations = []

    def record_iteration(timeline, partition_ids, initial_states, margin):
        iterations.append(
            {
                partition_id: initial_states.get(partition_id, {})
                for partition_id in partition_ids
            }
        )
        return original_closing_changes(timeline, partition_ids, initial_states, margin)

    monkeypatch.setattr(replay, "_closing_changes", record_iteration)
    input_dfs = create_local_dataframe(
        spark, decisions, DECISION_SCHEMA
    ), create_local_dataframe(spark, versions, VERSION_SCHEMA)
    assert_rows_equal(
        replay_decisions(*input_dfs, stretches=24),
        replay_decisions_sequentially(decisions, versions)[0],
    )
    assert len(iterations[-1]) < len(iterations[0])
    for previous, current in pairwise(iterations):
        assert all(
            initial_state != previous.get(partition_id)
            for partition_id, initial_state in current.items()
        )


def test_current_champion_propagates_through_partitions_without_champion_changes(spark):
    versions = [
        make_model_version(1, APPROVED),
        make_model_version(2, status="Failed"),
        make_model_version(3, APPROVED, group_id=2),
    ]
    decisions = [make_decision(n, 2 if n < 25 else 3) for n in range(30)]
    input_dfs = create_local_dataframe(
        spark, decisions, DECISION_SCHEMA
    ), create_local_dataframe(spark, versions, VERSION_SCHEMA)
    assert_rows_equal(
        replay_decisions(*input_dfs, stretches=4),
        replay_decisions_sequentially(decisions, versions)[0],
    )


def test_replay_of_stored_decisions_matches_sequential(spark, tables):
    outcomes, _ = replay_decisions_sequentially(
        read_parquet_rows(tables, "approval_decisions"),
        read_parquet_rows(tables, "model_versions"),
    )
    assert_rows_equal(replay_approval_decisions(spark, tables), outcomes)
