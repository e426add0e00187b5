"""Evaluate a batch of approve, reject and set commands against a single snapshot of the model registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal
from riskframe.operators.aggregates import aggregate
from riskframe.operators.partitioning import lookup
from riskframe.operators.registry import (
    APPROVAL_MINIMUMS,
    APPROVED,
    CHAMPION_MARGIN,
    PENDING,
    REJECTED,
    unmet_minimums_sql,
    with_champion,
    with_metrics,
)

AUDITED_METRICS = (*APPROVAL_MINIMUMS, "roc_auc")

# Intermediate outcome of an approval that meets the metric minimums but still needs the champion comparison.
CONTESTED = "contested"

# Maps an outcome to the approval status written to the registry; null if there is nothing to update.
APPROVAL_STATUS_SQL = f"""
    CASE outcome WHEN 'approved' THEN '{APPROVED}' WHEN 'rejected' THEN '{REJECTED}' WHEN 'set' THEN new_approval END"""


def precheck_decisions(
    decisions: DataFrame, versions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate decisions, join each model's group and metrics, and add the ``outcome`` before champion comparison."""
    models = with_metrics(versions, AUDITED_METRICS).select(
        "model_id", "group_id", *AUDITED_METRICS, *keep
    )
    return lookup(
        decisions.dropDuplicates(["decision_id"]),
        models,
        ["model_id"],
        salt_by=["decision_id"],
    ).selectExpr(
        "*",
        f"""CASE WHEN group_id IS NULL THEN 'unknown_model'
                 WHEN command = 'reject' THEN 'rejected'
                 WHEN command = 'set' AND new_approval IN ('{APPROVED}', '{REJECTED}', '{PENDING}') THEN 'set'
                 WHEN command IS DISTINCT FROM 'approve' THEN 'invalid'
                 WHEN forced THEN 'approved'
                 WHEN size({unmet_minimums_sql()}) > 0 THEN 'fails_criteria'
                 ELSE '{CONTESTED}' END AS outcome""",
    )


def final_outcome_sql(margin: float) -> str:
    """Return SQL for a prechecked decision's final outcome. Requires ``champion_model_id`` and ``champion_auprc``."""
    loses_to_champion = f"model_id != champion_model_id AND avg_precision - champion_auprc < {double_literal(margin)}"
    return f"IF(outcome = '{CONTESTED}', IF({loses_to_champion}, 'loses_to_champion', 'approved'), outcome)"


def resolve_decisions(
    decisions: DataFrame, versions: DataFrame, margin: float = CHAMPION_MARGIN
) -> DataFrame:
    """Resolve each decision against the snapshot's champions and add the resulting ``approval`` status, if any."""
    # Join the champions to the versions first, so the decisions only go through one join.
    versions_with_champion = with_champion(versions, versions, "model_id")
    return (
        precheck_decisions(
            decisions,
            versions_with_champion,
            keep=["champion_model_id", "champion_auprc"],
        )
        .selectExpr("* EXCEPT (outcome)", f"{final_outcome_sql(margin)} AS outcome")
        .selectExpr("*", f"{APPROVAL_STATUS_SQL} AS approval")
    )


def get_final_approvals(resolved_decisions: DataFrame) -> DataFrame:
    """Return each model's latest effective decision: ``approval``, ``decided_at``, ``decision_id`` and ``reason``."""
    latest_decision_sql = (
        "max(struct(decided_at, decision_id, approval, reason)) AS last"
    )
    return aggregate(
        resolved_decisions.filter("approval IS NOT NULL"),
        ["model_id"],
        latest_decision_sql,
    ).select("model_id", "last.*")


def build_audit_records(resolved_decisions: DataFrame) -> DataFrame:
    """Build an audit record with the approver, reason and model metrics for each approval and rejection.

    Blocked approvals and set commands produce no record.
    """
    return resolved_decisions.filter("outcome IN ('approved', 'rejected')").selectExpr(
        "decision_id",
        "decided_at",
        "approval AS audit_action",
        "model_id",
        "coalesce(approver, 'unknown') AS approver",
        "reason",
        *AUDITED_METRICS,
    )
