"""Model evaluation at a fixed threshold: confusion counts, per-class metrics, cost, and the nested report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal, names
from riskframe.functions.numeric import round_for_ranking, ratio_or_zero
from riskframe.operators.aggregates import aggregate, merge_by_group
from riskframe.operators.curves import (
    DEFAULT_THRESHOLD,
    RANKING_AGGREGATES,
    MisclassificationCosts,
    filter_labelled_scores,
    optimal_threshold,
    compute_ranking_metrics,
    compute_threshold_counts,
)
from riskframe.operators.partitioning import lookup
from riskframe.operators.registry import CHAMPION_MARGIN

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")

ATTRIBUTION_SUMMARY_TYPE = (
    "STRUCT<method: STRING, reason: STRING, n_samples: BIGINT, "
    "feature_importance_mean_abs_shap: MAP<STRING, DOUBLE>, top_5_features: ARRAY<STRING>>"
)

EVALUATION_REPORT_SCHEMA = f"""
    avg_precision DOUBLE, beats_champion INT, roc_auc DOUBLE, f1 DOUBLE, precision DOUBLE, recall DOUBLE,
    threshold_used DOUBLE, n_test BIGINT, n_fraud_test BIGINT,
    confusion_matrix STRUCT<tn: BIGINT, fp: BIGINT, fn: BIGINT, tp: BIGINT>,
    business_cost STRUCT<total: DOUBLE, fn_cost_weight: DOUBLE, fp_cost_weight: DOUBLE>,
    champion_comparison STRUCT<champion_auprc: DOUBLE, delta: DOUBLE, margin_required: DOUBLE>,
    classification_report STRUCT<
        accuracy: DOUBLE,
        lines: ARRAY<STRUCT<line_name: STRING, precision: DOUBLE, recall: DOUBLE, f1: DOUBLE, support: BIGINT>>
    >,
    shap {ATTRIBUTION_SUMMARY_TYPE}
"""

_ROW_COUNT_SQL = "(tn + fp + fn + tp)"
_ACCURACY_SQL = f"try_divide(tn + tp, {_ROW_COUNT_SQL})"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_FRAUD_METRICS = _class_metrics_sql("tp", "fp", "fn")
_LEGITIMATE_METRICS = _class_metrics_sql("tn", "fn", "fp")


def _classification_report_sql() -> str:
    """Return SQL that builds the four rows of a classification report from the confusion counts."""
    macro_avg = {
        name: f"({_LEGITIMATE_METRICS[name]} + {_FRAUD_METRICS[name]}) / 2"
        for name in _FRAUD_METRICS
    }
    weighted_avg = {
        name: ratio_or_zero(
            f"{_LEGITIMATE_METRICS[name]} * (tn + fp) + {_FRAUD_METRICS[name]} * (tp + fn)",
            _ROW_COUNT_SQL,
        )
        for name in _FRAUD_METRICS
    }
    line_structs = [
        f"struct('{line_name}' AS line_name, {metrics['precision']} AS precision, {metrics['recall']} AS recall, "
        f"{metrics['f1']} AS f1, {support} AS support)"
        for line_name, metrics, support in (
            ("legitimate", _LEGITIMATE_METRICS, "tn + fp"),
            ("fraud", _FRAUD_METRICS, "tp + fn"),
            ("macro_avg", macro_avg, _ROW_COUNT_SQL),
            ("weighted_avg", weighted_avg, _ROW_COUNT_SQL),
        )
    ]
    return f"array({', '.join(line_structs)})"


def _confusion_aggregates(
    is_flagged: str,
    n_fraud: str = "label",
    n_legitimate: str = "1 - label",
    suffix: str = "",
) -> list[str]:
    """Return SQL aggregates for the four confusion counts. Each input row may represent several payments."""
    count_exprs = {
        "tn": f"IF({is_flagged}, 0, {n_legitimate})",
        "fp": f"IF({is_flagged}, {n_legitimate}, 0)",
        "fn": f"IF({is_flagged}, 0, {n_fraud})",
        "tp": f"IF({is_flagged}, {n_fraud}, 0)",
    }
    return [
        f"BIGINT(coalesce(sum({expr}), 0)) AS {name}{suffix}"
        for name, expr in count_exprs.items()
    ]


def with_tuned_threshold(
    df: DataFrame,
    val_df: DataFrame,
    by: Sequence[str],
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Add ``threshold_used``: the group's minimum-cost threshold on ``val_df``, or 0.5 if it has no fraud there."""
    optimal_df = optimal_threshold(val_df, by, costs)
    if not by:
        optimal_row = optimal_df.first()
        return df.selectExpr(
            "*",
            f"{double_literal(optimal_row.threshold if optimal_row else DEFAULT_THRESHOLD)} AS threshold_used",
        )
    group_key_expr = f"struct({names(by)}) AS _group"
    thresholds_df = optimal_df.selectExpr(group_key_expr, "threshold AS tuned")
    joined_df = lookup(
        df.selectExpr("*", group_key_expr),
        thresholds_df,
        ["_group"],
        salt_by=df.columns,
    )
    return joined_df.selectExpr(
        *df.columns,
        f"coalesce(tuned, {double_literal(DEFAULT_THRESHOLD)}) AS threshold_used",
    )


def compute_confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), threshold: float | None = None
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` at ``threshold``, defaulting to each row's ``threshold_used``."""
    threshold_expr = (
        "threshold_used" if threshold is None else double_literal(threshold)
    )
    return aggregate(
        filter_labelled_scores(scored),
        by,
        *_confusion_aggregates(f"score >= {threshold_expr}"),
    )


def build_classification_report(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Derive per-class metrics, macro and weighted averages, and accuracy from ``compute_confusion_counts`` output."""
    return counts_df.selectExpr(
        *by, f"inline({_classification_report_sql()})", f"{_ACCURACY_SQL} AS accuracy"
    )


def compare_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
    naive_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare confusion counts and integer-rounded cost at each row's ``threshold_used`` and at ``naive_threshold``."""
    counts_df = aggregate(
        filter_labelled_scores(scored),
        by,
        "max(threshold_used) AS tuned_threshold",
        *_confusion_aggregates(
            f"score >= {double_literal(naive_threshold)}", suffix="_naive"
        ),
        *_confusion_aggregates("score >= threshold_used", suffix="_tuned"),
    ).selectExpr(
        "*",
        *(
            f"BIGINT(round({costs.of(f'fn_{variant}', f'fp_{variant}')})) AS cost_{variant}"
            for variant in ("naive", "tuned")
        ),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_naive, {name}_tuned" for name in (*CONFUSION_COLUMNS, "cost")
    )
    return counts_df.selectExpr(
        "*", f"stack(5, {stack_args}) AS (measure, at_naive, at_tuned)"
    ).selectExpr(
        *by,
        "measure",
        "tuned_threshold",
        "at_naive",
        "at_tuned",
        "at_tuned - at_naive AS difference",
    )


def _evaluate_curve(
    counts_df: DataFrame, by: Sequence[str], costs: MisclassificationCosts
) -> DataFrame:
    """Compute the ranking metrics and the metrics at ``threshold_used`` in a single pass over the threshold counts."""
    totals_df = aggregate(
        counts_df,
        by,
        "max(threshold_used) AS threshold_used",
        *_confusion_aggregates("threshold >= threshold_used", "frauds", "legitimate"),
        *RANKING_AGGREGATES,
    )
    return totals_df.selectExpr(
        *by,
        f"{_ROW_COUNT_SQL} AS n_test",
        "tp + fn AS n_fraud_test",
        "threshold_used",
        *CONFUSION_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in _FRAUD_METRICS.items()),
        f"{costs.of()} AS business_cost",
        "avg_precision",
        "roc_auc",
    )


def evaluate(
    scored: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and cost at ``threshold``, plus average precision and ROC AUC."""
    counts_df = compute_threshold_counts(scored, by).selectExpr(
        "*", f"{double_literal(threshold)} AS threshold_used"
    )
    return _evaluate_curve(counts_df, by, costs)


def tune_and_evaluate(
    val_df: DataFrame,
    test_df: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute the ``evaluate`` metrics on each group's test set at the threshold tuned on its validation set."""
    return _evaluate_curve(
        with_tuned_threshold(compute_threshold_counts(test_df, by), val_df, by, costs),
        by,
        costs,
    )


def build_evaluation_reports(
    metrics_df: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
    margin: float = CHAMPION_MARGIN,
) -> DataFrame:
    """Convert ``evaluate`` output to the nested ``EVALUATION_REPORT_SCHEMA``.

    The ``champion_auprc`` and ``shap`` columns are optional. If there is no champion, ``beats_champion`` is 1.
    """
    champion_auprc_expr = (
        "champion_auprc"
        if "champion_auprc" in metrics_df.columns
        else double_literal(None)
    )
    shap_expr = (
        "shap"
        if "shap" in metrics_df.columns
        else f"CAST(NULL AS {ATTRIBUTION_SUMMARY_TYPE})"
    )
    delta_expr = f"avg_precision - {champion_auprc_expr}"
    return metrics_df.selectExpr(
        *by,
        "avg_precision",
        f"IF({champion_auprc_expr} IS NULL OR {delta_expr} >= {double_literal(margin)}, 1, 0) AS beats_champion",
        "roc_auc",
        "f1",
        "precision",
        "recall",
        "threshold_used",
        "n_test",
        "n_fraud_test",
        "struct(tn, fp, fn, tp) AS confusion_matrix",
        f"""struct(business_cost AS total, {double_literal(costs.fn_cost)} AS fn_cost_weight,
                   {double_literal(costs.fp_cost)} AS fp_cost_weight) AS business_cost""",
        f"""struct({champion_auprc_expr} AS champion_auprc, {delta_expr} AS delta,
                   {double_literal(margin)} AS margin_required) AS champion_comparison""",
        f"struct({_ACCURACY_SQL} AS accuracy, {_classification_report_sql()} AS lines) AS classification_report",
        f"{shap_expr} AS shap",
    )


def extract_report_metrics(reports_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten the main metrics of ``build_evaluation_reports`` output into top-level columns."""
    return reports_df.selectExpr(
        *by,
        "n_test",
        "n_fraud_test",
        "threshold_used",
        "confusion_matrix.*",
        "precision",
        "recall",
        "f1",
        "business_cost.total AS business_cost",
        "avg_precision",
        "roc_auc",
        "champion_comparison.champion_auprc",
        "beats_champion",
    )


def compare_models(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
    margin: float = CHAMPION_MARGIN,
) -> DataFrame:
    """Compare the champion and challenger models on the same labelled rows.

    ``scored`` must have ``<model>_score`` and ``<model>_prediction`` columns for both models.
    """
    models = ("champion", "challenger")
    prediction_stats_df = aggregate(
        scored,
        by,
        "count(*) AS n_rows",
        "count_if(label = 1) AS n_fraud",
        "count_if(champion_prediction != challenger_prediction) AS n_disagree",
        *(
            costs.of(
                f"count_if(label > {model}_prediction)",
                f"count_if(label < {model}_prediction)",
            )
            + f" AS {model}_cost"
            for model in models
        ),
    )
    unpivoted_df = scored.selectExpr(
        *by,
        "label",
        "posexplode(array(champion_score, challenger_score)) AS (side, score)",
    )
    auprc_df = aggregate(
        compute_ranking_metrics(unpivoted_df, [*by, "side"]),
        by,
        *(
            f"max(IF(side = {index}, avg_precision, NULL)) AS {model}_auprc"
            for index, model in enumerate(models)
        ),
    )
    delta_expr = round_for_ranking("challenger_auprc - champion_auprc")
    return merge_by_group([prediction_stats_df, auprc_df], by).selectExpr(
        "*", f"{delta_expr} >= {double_literal(margin)} AS beats_champion"
    )
