"""Precision-recall and ROC curves, area-under-curve metrics, and threshold search.

Functions take rows with ``label`` and ``score`` columns and compute results per ``by`` group, so one job can cover many
runs, folds or portfolios. A row is predicted positive when ``score >= threshold``, so tied scores always get the same
prediction. Rows with a missing score, or with a label other than 0 or 1, are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal
from riskframe.operators.aggregates import aggregate
from riskframe.operators.running import compute_running_totals, compute_range_boundaries

DEFAULT_THRESHOLD = 0.5

F1_SQL = "2 * tp / (2 * tp + fp + fn)"

# Aggregates over ``compute_threshold_counts``. Average precision is a step sum; MLlib's ``areaUnderPR`` interpolates.
RANKING_AGGREGATES = (
    "sum(frauds + legitimate) AS n_rows",
    "sum(frauds) AS n_fraud",
    "try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds)) AS avg_precision",
    "try_divide(sum(legitimate * (tp - frauds / 2)), DOUBLE(sum(frauds)) * sum(legitimate)) AS roc_auc",
)


@dataclass(frozen=True)
class MisclassificationCosts:
    """Business cost of a false negative (missed fraud) and a false positive, independent of the payment amount."""

    fn_cost: float = 10.0
    fp_cost: float = 1.0

    def of(self, fn: str = "fn", fp: str = "fp") -> str:
        """Return SQL for the total cost of the given false negative and false positive counts."""
        return f"({double_literal(self.fn_cost)} * ({fn}) + {double_literal(self.fp_cost)} * ({fp}))"


def filter_labelled_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score that is neither null nor NaN."""
    return scored.filter("label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)")


def accumulate_confusion_counts(
    class_counts: DataFrame,
    by: Sequence[str],
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Accumulate the ``frauds`` and ``legitimate`` counts at each ``threshold`` into confusion matrix counts."""
    counts = compute_running_totals(
        class_counts,
        by,
        "threshold",
        {"frauds": "tp", "legitimate": "fp"},
        descending=True,
        borders=boundaries,
    )
    return counts.selectExpr(
        "*", "total_frauds - tp AS fn", "total_legitimate - fp AS tn"
    )


def compute_threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` using each distinct score as the ``threshold``.

    This scans ``scored`` twice, so materialize it first if it is produced by model inference.
    """
    valid_scores = filter_labelled_scores(scored).selectExpr(
        *by, "label", "DOUBLE(score) AS threshold"
    )
    class_counts = aggregate(
        valid_scores,
        [*by, "threshold"],
        "count_if(label = 1) AS frauds",
        "count_if(label = 0) AS legitimate",
    )
    return accumulate_confusion_counts(
        class_counts, by, compute_range_boundaries(valid_scores, "threshold")
    )


def _add_curve_origin(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's origin point, where nothing is predicted positive, by exploding its first point."""
    is_first = "tp = frauds AND fp = legitimate"
    return counts.selectExpr(
        "*", f"explode(IF({is_first}, array(true, false), array(false))) AS origin"
    ).selectExpr(
        *by,
        "IF(origin, NULL, threshold) AS threshold",
        "IF(origin, 0, tp) AS tp",
        "IF(origin, 0, fp) AS fp",
        "total_frauds",
        "total_legitimate",
    )


def pr_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at each distinct score, plus the end point (precision 1, recall 0, null threshold)."""
    return _add_curve_origin(compute_threshold_counts(scored, by), by).selectExpr(
        *by,
        "tp + fp AS n_flagged",
        "threshold",
        "tp",
        "fp",
        "total_frauds - tp AS fn",
        "total_legitimate - fp AS tn",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "IF(threshold IS NULL, 0D, try_divide(tp, total_frauds)) AS recall",
    )


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Return false and true positive rates, including the origin.

    ``drop_intermediate`` omits collinear points that lie between two equal steps.
    """
    counts = compute_threshold_counts(scored, by)
    if drop_intermediate:
        counts = counts.filter(
            "(tp = frauds AND fp = legitimate) OR NOT (frauds <=> next_frauds AND legitimate <=> next_legitimate)"
        )
    return _add_curve_origin(counts, by).selectExpr(
        *by,
        "tp + fp AS n_flagged",
        "threshold",
        "try_divide(fp, total_legitimate) AS fpr",
        "try_divide(tp, total_frauds) AS tpr",
    )


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact average precision and ROC AUC. Each is null where undefined."""
    return aggregate(compute_threshold_counts(scored, by), by, *RANKING_AGGREGATES)


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize per-fold ``compute_ranking_metrics`` output using unweighted means and population standard deviations."""
    return aggregate(
        fold_metrics,
        by,
        "INT(count(*)) AS cv_folds",
        "avg(avg_precision) AS cv_auprc_mean",
        "stddev_pop(avg_precision) AS cv_auprc_std",
        "min(avg_precision) AS cv_auprc_min",
        "max(avg_precision) AS cv_auprc_max",
        "avg(roc_auc) AS cv_roc_auc_mean",
        "stddev_pop(roc_auc) AS cv_roc_auc_std",
    )


def threshold_sweep(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the business cost and F1 at each threshold with at least one true positive."""
    candidates = compute_threshold_counts(scored, by).filter("tp > 0")
    return candidates.selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "fn",
        f"{costs.of()} AS business_cost",
        f"{F1_SQL} AS f1",
    )


def _select_min_loss(sweep: DataFrame, by: Sequence[str], loss_sql: str) -> DataFrame:
    argmin_sql = f"min(struct({loss_sql} AS loss, threshold, tp, fp, fn, business_cost, f1)) AS best"
    return (
        aggregate(sweep, by, argmin_sql)
        .filter("best IS NOT NULL")
        .selectExpr(*by, "best.*")
    )


def optimal_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the minimum-cost threshold with at least one true positive.

    Ties resolve to the lowest threshold. Groups with no fraud produce no row.
    """
    return _select_min_loss(
        threshold_sweep(scored, by, costs), by, "business_cost"
    ).selectExpr(
        *by,
        "threshold",
        "fn",
        "fp",
        "business_cost",
        "tp / (tp + fp) AS precision",
        "tp / (tp + fn) AS recall",
    )


def best_f1_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the threshold that maximizes F1, with its business cost. Ties resolve to the lowest threshold."""
    best = _select_min_loss(threshold_sweep(scored, by, costs), by, "-f1")
    return best.selectExpr(*by, "threshold", "f1", "tp", "fp", "fn", "business_cost")


def build_threshold_records(
    thresholds: DataFrame, costs: MisclassificationCosts
) -> DataFrame:
    """Add the costs and selection method to ``optimal_threshold`` rows so they can be stored with a model."""
    return thresholds.selectExpr(
        "*",
        f"{double_literal(costs.fn_cost)} AS fn_cost",
        f"{double_literal(costs.fp_cost)} AS fp_cost",
        "'cost_minimisation' AS selection_method",
    )
