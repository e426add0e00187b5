"""Model registry queries: versions, champions, registration, approvals, releases and deployments."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import registry
from riskframe.operators.partitioning import repartition_small_input
from riskframe.plans import governance
from riskframe.sources.storage import generate_temp_path
from riskframe.sources.tables import read_table


def _read_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_versions")


def _read_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "approval_decisions")


def latest_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 20 versions of each model group."""
    latest_df = registry.get_latest_versions(_read_versions(spark, sf_dir))
    return latest_df.select(
        "group_id",
        "rank_no",
        "model_id",
        "version_no",
        "created_at",
        "status",
        "approval",
    )


def current_champions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each group's serving champion and the approved version used as the benchmark for new candidates."""
    return registry.get_champions(_read_versions(spark, sf_dir)).drop("champion_auprc")


def challenge_pending_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each version pending approval outperforms its group's champion."""
    return registry.compare_pending_to_champion(_read_versions(spark, sf_dir))


def approval_criteria(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the approval criteria that each version fails."""
    return registry.check_approval_criteria(
        repartition_small_input(_read_versions(spark, sf_dir))
    )


def review_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each version's summary metrics and their required minimums for approval review."""
    return registry.extract_summary_metrics(
        repartition_small_input(_read_versions(spark, sf_dir))
    )


def load_model_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each version's JSON reports into a single typed table."""
    return registry.extract_report_details(
        repartition_small_input(_read_versions(spark, sf_dir))
    )


def register_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality gate to completed training runs and register those that pass as pending versions."""
    scores = read_table(spark, sf_dir, "holdout_scores")
    output_dir = generate_temp_path(spark, "registration")
    return governance.register_candidates(
        scores, _read_versions(spark, sf_dir), output_dir, datetime.now(timezone.utc)
    )


def apply_approval_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a batch of approval commands and return each version's approval status and the decision that set it."""
    output_dir = generate_temp_path(spark, "approvals")
    merged = governance.apply_decisions(
        _read_decisions(spark, sf_dir), _read_versions(spark, sf_dir), output_dir
    )
    return merged.select("model_id", "approval", "decision_id", "reason")


def approval_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audit log of applied approvals and rejections."""
    return governance.log_decisions(
        _read_decisions(spark, sf_dir),
        _read_versions(spark, sf_dir),
        generate_temp_path(spark, "audit"),
    )


def replay_approval_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay approval commands sequentially and return each command's outcome and the champion at that point."""
    return governance.replay(
        _read_decisions(spark, sf_dir),
        _read_versions(spark, sf_dir),
        generate_temp_path(spark, "replay"),
    )


def release_newest_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release each group's latest version to 100% of traffic, approving it first if it is pending."""
    return governance.release_newest(
        _read_versions(spark, sf_dir), generate_temp_path(spark, "releases")
    )


def resolve_deployments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each deployment request to a model version, canary traffic percentage and live status."""
    requests = read_table(spark, sf_dir, "deploy_requests")
    return governance.deploy(
        requests,
        _read_versions(spark, sf_dir),
        generate_temp_path(spark, "deployments"),
    )


def roll_back_failing_canaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each canary's invocation count, first error spike and whether it is rolled back to the champion."""
    requests, invocations = (
        read_table(spark, sf_dir, name) for name in ("deploy_requests", "invocations")
    )
    outcomes = governance.roll_back_canaries(
        requests,
        _read_versions(spark, sf_dir),
        invocations,
        generate_temp_path(spark, "rollbacks"),
    )
    return outcomes.select(
        "deploy_id", "endpoint", "n_calls", "spike_start", "outcome", "final_model_id"
    )
