"""Approximate ranking metrics and threshold search from a score histogram, with guaranteed error bounds.

The exact operators shuffle one row per distinct score. These operators bin scores on a fixed log-odds grid instead,
which bounds the number of rows per group. Ordering within a cell is lost, but the worst-case error can be computed from
the counts. A cell's rows are rescanned with their exact scores only where that error exceeds the tolerance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal, names
from riskframe.operators.aggregates import aggregate
from riskframe.operators.curves import (
    MisclassificationCosts,
    accumulate_confusion_counts,
    filter_labelled_scores,
)
from riskframe.operators.partitioning import lookup
from riskframe.sources.storage import materialize

# 256 cells per unit of log-odds, which separates scores clustered near 0 or 1: under 18,000 cells per group.
_GRID_CELL_SQL = (
    "INT(floor(-256 * ln(1 / least(greatest(score, 1e-15D), 1 - 1e-15D) - 1)))"
)

# Upper and lower bounds on the precision at a cell's fraud rows. They are equal when all scores in the cell are tied.
_MAX_PRECISION_SQL = "tp / (tp + fp - IF(tied OR frauds = 0, 0, legitimate))"
_MIN_PRECISION_SQL = (
    "IF(tied OR frauds = 0, tp / (tp + fp), (tp - frauds + 1) / (tp - frauds + 1 + fp))"
)

_CLASS_COUNT_AGGREGATES = (
    "count_if(label = 1) AS frauds",
    "count_if(label = 0) AS legitimate",
)


def _partition_by_sql(group_columns: Sequence[str]) -> str:
    return f"PARTITION BY {names(group_columns)}" if group_columns else ""


def _assign_grid_cells(scored_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return filter_labelled_scores(scored_df).selectExpr(
        *group_columns, "label", "score", f"{_GRID_CELL_SQL} AS cell"
    )


def build_score_histogram(
    scored_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty cell, with the exact confusion counts at ``threshold``, the cell's lowest score."""
    cells_df = aggregate(
        _assign_grid_cells(scored_df, group_columns),
        [*group_columns, "cell"],
        "min(score) AS threshold",
        "min(score) = max(score) AS tied",
        *_CLASS_COUNT_AGGREGATES,
    )
    over_cells_desc = f"OVER ({_partition_by_sql(group_columns)} ORDER BY cell DESC)"
    return cells_df.selectExpr(
        "*",
        f"sum(frauds) {over_cells_desc} AS tp",
        f"sum(legitimate) {over_cells_desc} AS fp",
        f"sum(frauds) OVER ({_partition_by_sql(group_columns)}) AS total_frauds",
        f"sum(legitimate) OVER ({_partition_by_sql(group_columns)}) AS total_legitimate",
    ).selectExpr("*", "total_frauds - tp AS fn")


def _refine_histogram(
    scored_df: DataFrame, histogram_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Replace the histogram's ``too_coarse`` cells with one row per distinct score."""
    cells_df = materialize(histogram_df)
    join_key_sql = f"struct({names([*group_columns, 'cell'])}) AS place"
    coarse_cells_df = cells_df.filter("too_coarse").selectExpr(
        join_key_sql, "too_coarse"
    )
    if coarse_cells_df.isEmpty():
        return cells_df
    binned_df = _assign_grid_cells(scored_df, group_columns).selectExpr(
        "*", join_key_sql, "score AS threshold"
    )
    coarse_rows_df = lookup(
        binned_df, coarse_cells_df, ["place"], salt_by=["score"]
    ).filter("too_coarse")
    exact_df = aggregate(
        coarse_rows_df,
        [*group_columns, "threshold"],
        "true AS tied",
        *_CLASS_COUNT_AGGREGATES,
    )
    return accumulate_confusion_counts(
        materialize(
            cells_df.filter("NOT too_coarse")
            .select(*exact_df.columns)
            .unionByName(exact_df)
        ),
        group_columns,
    )


def approx_ranking_metrics(
    scored_df: DataFrame, group_columns: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Compute average precision and ROC AUC, each within ``tolerance`` of its exact value."""
    precision_error_bound = f"try_divide(frauds, total_frauds) * ({_MAX_PRECISION_SQL} - {_MIN_PRECISION_SQL}) / 2"
    roc_error_bound = "try_divide(frauds, total_frauds) * try_divide(legitimate, total_legitimate) / 2"
    histogram_df = (
        build_score_histogram(scored_df, group_columns)
        .selectExpr(
            "*",
            f"IF(tied, 0D, greatest({precision_error_bound}, {roc_error_bound}, 0D)) AS doubt",
        )
        .selectExpr(
            "*",
            f"sum(doubt) OVER ({_partition_by_sql(group_columns)} ORDER BY doubt, cell) AS doubt_so_far",
        )
        .selectExpr(
            "*", f"doubt_so_far > {double_literal(0.9 * tolerance)} AS too_coarse"
        )
    )
    return aggregate(
        _refine_histogram(scored_df, histogram_df, group_columns),
        group_columns,
        "sum(frauds + legitimate) AS n_rows",
        "sum(frauds) AS n_fraud",
        f"try_divide(sum(frauds * ({_MAX_PRECISION_SQL} + {_MIN_PRECISION_SQL}) / 2), sum(frauds)) AS avg_precision",
        "try_divide(sum(legitimate * (tp - frauds / 2)), DOUBLE(sum(frauds)) * sum(legitimate)) AS roc_auc",
    )


def approx_optimal_threshold(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    costs: MisclassificationCosts = MisclassificationCosts(),
    tolerance: float = 0.01,
) -> DataFrame:
    """Find a threshold that costs at most ``1 + tolerance`` times the minimum, plus the cost of one false positive.

    The counts and the cost are exact for the returned threshold.
    """
    min_boundary_cost = (
        f"min(IF(tp > 0, {costs.of()}, NULL)) OVER ({_partition_by_sql(group_columns)})"
    )
    cell_cost_lower_bound = costs.of(fp="fp - legitimate")
    max_allowed_cost = f"{double_literal(1 + tolerance)} * {cell_cost_lower_bound} + {double_literal(costs.fp_cost)}"
    histogram_df = build_score_histogram(scored_df, group_columns).selectExpr(
        "*",
        f"NOT tied AND frauds > 0 AND {min_boundary_cost} > {max_allowed_cost} AS too_coarse",
    )
    best_df = aggregate(
        _refine_histogram(scored_df, histogram_df, group_columns),
        group_columns,
        "sum(frauds + legitimate) AS n_rows",
        "sum(frauds) AS n_fraud",
        f"min(struct({costs.of()} AS business_cost, threshold, fn, fp)) FILTER (WHERE tp > 0) AS best",
    )
    return best_df.filter("n_fraud > 0").selectExpr(
        *group_columns,
        "n_rows",
        "n_fraud",
        "best.threshold",
        "best.fn",
        "best.fp",
        "best.business_cost",
    )
