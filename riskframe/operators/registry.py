"""Model registry queries, evaluated across all model groups at once."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskframe.functions.documents import (
    as_integer,
    as_number,
    field,
    has_type,
    with_parsed_json,
)
from riskframe.functions.literals import double_literal
from riskframe.operators.aggregates import aggregate
from riskframe.operators.partitioning import lookup
from riskframe.sources.local import collect_single_row

APPROVED = "Approved"
REJECTED = "Rejected"
PENDING = "PendingManualApproval"

# Number of latest versions per group considered when selecting a champion.
LOOKBACK_VERSIONS = 50

# Minimum gain in average precision that a challenger needs over the champion. The subtraction uses doubles, so
# 0.82 - 0.80 falls just below the margin.
CHAMPION_MARGIN = 0.02

# Minimum average precision for registration, and minimum metric values for approval. All bounds are inclusive.
MIN_REGISTRATION_AUPRC = 0.80
APPROVAL_MINIMUMS = {"avg_precision": 0.80, "recall": 0.75, "precision": 0.70}

SUMMARY_METRICS = (
    "avg_precision",
    "recall",
    "precision",
    "roc_auc",
    "f1",
    "threshold_used",
)


def with_metrics(
    versions_df: DataFrame, metrics: Collection[str], where: str = "true"
) -> DataFrame:
    """Add top-level evaluation report metrics as columns, null if missing. Only rows matching ``where`` are parsed."""
    metric_exprs = (
        f"{as_number(field('report', metric))} AS {metric}" for metric in metrics
    )
    parsed_df = with_parsed_json(
        versions_df, f"IF({where}, evaluation_json, NULL)", "report", metrics
    )
    return parsed_df.selectExpr("*", *metric_exprs).drop("report")


def get_latest_versions(versions_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest ``n`` versions of each group, ranked newest first by ``rank_no``.

    Spark applies the limit on both sides of the shuffle, so a task sends at most ``n`` rows of even the largest group.
    """
    window_spec = (
        "PARTITION BY group_id ORDER BY created_at DESC, version_no DESC, model_id DESC"
    )
    return versions_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS rank_no"
    ).filter(f"rank_no <= {n}")


def get_champions(
    versions_df: DataFrame, lookback: int = LOOKBACK_VERSIONS
) -> DataFrame:
    """Return each group's champion (its latest completed, approved version) and benchmark, null if there is none.

    The benchmark is the latest such version whose report includes an average precision. ``champion_auprc`` defaults to
    0 when the champion's report does not include one.
    """
    is_eligible = f"status = 'Completed' AND approval = '{APPROVED}'"
    latest_df = get_latest_versions(
        with_metrics(versions_df, ["avg_precision"], where=is_eligible), lookback
    )
    champion_rank = f"IF({is_eligible}, rank_no, NULL)"
    benchmark_rank = "IF(avg_precision IS NOT NULL, rank_no, NULL)"
    return aggregate(
        latest_df,
        ["group_id"],
        f"min_by(model_id, {champion_rank}) AS champion_model_id",
        f"min_by(version_no, {champion_rank}) AS champion_version_no",
        f"min_by(coalesce(avg_precision, 0D), {champion_rank}) AS champion_auprc",
        f"min_by(model_id, {benchmark_rank}) AS benchmark_model_id",
        f"min_by(avg_precision, {benchmark_rank}) AS benchmark_auprc",
    )


def get_benchmark_auprc(versions_df: DataFrame, group_id: int) -> float | None:
    """Return the average precision that a group's new candidates are compared against, or None if there is none."""
    return collect_single_row(
        get_champions(versions_df.filter(f"group_id = {int(group_id)}")).selectExpr(
            "max(benchmark_auprc)"
        )
    )[0]


def with_champion(df: DataFrame, versions_df: DataFrame, row_key: str) -> DataFrame:
    """Add ``champion_model_id`` and ``champion_auprc`` for each row's ``group_id``."""
    champions_df = get_champions(versions_df).select(
        "group_id", "champion_model_id", "champion_auprc"
    )
    return lookup(df, champions_df, ["group_id"], salt_by=[row_key])


def compare_pending_to_champion(
    versions_df: DataFrame, margin: float = CHAMPION_MARGIN
) -> DataFrame:
    """Compare each pending version with its group's champion. ``beats_champion`` is true if there is no champion."""
    pending_df = with_champion(
        versions_df.filter(f"approval = '{PENDING}'"), versions_df, "model_id"
    )
    return (
        with_metrics(pending_df, ["avg_precision"])
        .selectExpr(
            "model_id",
            "group_id",
            "champion_model_id",
            "coalesce(avg_precision, 0D) AS challenger_auprc",
            "champion_auprc",
        )
        .selectExpr("*", "challenger_auprc - champion_auprc AS delta")
        .selectExpr(
            "*", f"(delta >= {double_literal(margin)}) IS NOT FALSE AS beats_champion"
        )
    )


def unmet_minimums_sql() -> str:
    """Return SQL for an array listing the metrics that are missing or below their approval minimum."""
    failure_exprs = (
        f"CASE WHEN {metric} IS NULL THEN 'missing:{metric}' WHEN {metric} < {double_literal(minimum)} THEN 'below:{metric}' END"
        for metric, minimum in APPROVAL_MINIMUMS.items()
    )
    return f"array_compact(array({', '.join(failure_exprs)}))"


def check_approval_criteria(versions_df: DataFrame) -> DataFrame:
    """Check every version against the approval minimums, and list each failure."""
    checked_df = with_metrics(versions_df, APPROVAL_MINIMUMS).selectExpr(
        "model_id", f"{unmet_minimums_sql()} AS failures"
    )
    return checked_df.selectExpr("*", "size(failures) = 0 AS passes")


def gate_candidates(
    candidates_df: DataFrame,
    versions_df: DataFrame,
    min_auprc: float = MIN_REGISTRATION_AUPRC,
    margin: float = CHAMPION_MARGIN,
) -> DataFrame:
    """Add each training run's registration ``outcome`` and the ``champion_auprc`` its ``avg_precision`` had to beat."""
    benchmarks_df = get_champions(versions_df).selectExpr(
        "group_id", "benchmark_auprc AS champion_auprc"
    )
    return lookup(
        candidates_df, benchmarks_df, ["group_id"], salt_by=["run_id"]
    ).selectExpr(
        "*",
        f"""CASE WHEN (avg_precision >= {double_literal(min_auprc)}) IS NOT TRUE THEN 'below_gate'
                 WHEN avg_precision - champion_auprc < {double_literal(margin)} THEN 'loses_to_champion'
                 ELSE 'registered' END AS outcome""",
    )


def extract_summary_metrics(versions_df: DataFrame) -> DataFrame:
    """Return one row per version and reported summary metric, with the metric's approval minimum if it has one."""
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric_name, {position} AS position_no, {metric} AS metric_value, "
        f"{double_literal(APPROVAL_MINIMUMS.get(metric))} AS required_min)"
        for position, metric in enumerate(SUMMARY_METRICS, start=1)
    )
    return (
        with_metrics(versions_df, SUMMARY_METRICS)
        .selectExpr("model_id", f"inline(array({metric_structs}))")
        .filter("metric_value IS NOT NULL")
        .selectExpr("*", "metric_value >= required_min AS meets_min")
    )


def extract_report_details(versions_df: DataFrame) -> DataFrame:
    """Extract confusion counts, cost, top features and cross-validation statistics for each version.

    Values come from the evaluation and training reports, and are null if they cannot be parsed.
    """
    top_features_sql = (
        f"try_cast({field('evaluation', 'shap.top_5_features')} AS ARRAY<VARIANT>)"
    )
    importances_sql = f"try_cast({field('evaluation', 'shap.feature_importance_mean_abs_shap')} AS MAP<STRING, VARIANT>)"
    evaluation_fields = ("n_test", "confusion_matrix", "business_cost", "shap")
    training_fields = ("n_train", "cv_auprc_mean", "cv_auprc_std", "cv_folds")
    reports_df = with_parsed_json(
        versions_df, "evaluation_json", "evaluation", evaluation_fields
    )
    reports_df = with_parsed_json(
        reports_df, "training_json", "training", training_fields
    )
    return reports_df.selectExpr(
        "*",
        f"""inline(array(struct(
                transform({top_features_sql}, entry -> IF({has_type("entry", "STRING")}, STRING(entry), NULL)) AS top_features,
                {importances_sql} AS importances)))""",
    ).selectExpr(
        "model_id",
        f"{as_integer(field('evaluation', 'n_test'))} AS n_test",
        *(
            f"{as_integer(field('evaluation', f'confusion_matrix.{cell}'))} AS {cell}"
            for cell in ("tn", "fp", "fn", "tp")
        ),
        f"{as_number(field('evaluation', 'business_cost.total'))} AS business_cost",
        "top_features",
        f"transform(top_features, name -> coalesce({as_number('importances[name]')}, 0D)) AS top_importances",
        f"{as_integer(field('training', 'n_train'))} AS n_train",
        f"{as_number(field('training', 'cv_auprc_mean'))} AS cv_auprc_mean",
        f"{as_number(field('training', 'cv_auprc_std'))} AS cv_auprc_std",
        f"{as_integer(field('training', 'cv_folds'), 'INT')} AS cv_folds",
    )
