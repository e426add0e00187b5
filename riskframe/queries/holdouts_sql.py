"""DuckDB SQL equivalents of the queries in ``riskframe.queries.holdouts``."""

from riskframe.queries.shared_sql import (
    ranking_metrics_sql,
    threshold_counts_sql,
    is_present_sql,
)

_VAL = "(SELECT * FROM holdout_scores WHERE split = 'val')"
_TEST = "(SELECT * FROM holdout_scores WHERE split = 'test')"
_OUT_OF_FOLD = "(SELECT * FROM holdout_scores WHERE split = 'cv' AND fold IS NOT NULL)"

PR_CURVES = f"""
    WITH points AS ({threshold_counts_sql(_TEST, "run_id")})
    SELECT run_id, tp + fp AS n_flagged, threshold, tp, fp, fn, tn, tp / (tp + fp) AS precision,
           tp / nullif(positives, 0) AS recall
    FROM points
    UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0, positives, negatives, 1, 0 FROM points"""

ROC_CURVES = f"""
    WITH points AS ({threshold_counts_sql(_TEST, "run_id")}),
    corners AS (
        SELECT run_id, threshold, tp, fp, positives, negatives FROM points
        WINDOW along AS (PARTITION BY run_id ORDER BY threshold DESC)
        QUALIFY coalesce(lag(tp) OVER along + lead(tp) OVER along != 2 * tp
                         OR lag(fp) OVER along + lead(fp) OVER along != 2 * fp, true)
        UNION ALL SELECT DISTINCT run_id, NULL, 0, 0, positives, negatives FROM points)
    SELECT run_id, tp + fp AS n_flagged, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
    FROM corners"""

RANKING_METRICS = ranking_metrics_sql("holdout_scores", "run_id, split")

FOLD_SUMMARIES = f"""
    SELECT run_id, count(*)::INT AS cv_folds, avg(avg_precision) AS cv_auprc_mean,
           stddev_pop(avg_precision) AS cv_auprc_std, min(avg_precision) AS cv_auprc_min,
           max(avg_precision) AS cv_auprc_max, avg(roc_auc) AS cv_roc_auc_mean, stddev_pop(roc_auc) AS cv_roc_auc_std
    FROM ({ranking_metrics_sql(_OUT_OF_FOLD, "run_id, fold")}) GROUP BY run_id"""

THRESHOLD_SWEEPS = f"""
    SELECT run_id, threshold, tp, fp, fn, (10 * fn + fp)::DOUBLE AS business_cost, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM ({threshold_counts_sql(_VAL, "run_id")}) WHERE tp > 0"""

MIN_COST_THRESHOLDS = f"""
    SELECT run_id, threshold, fn, fp, business_cost, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall
    FROM ({THRESHOLD_SWEEPS}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY business_cost, threshold) = 1"""

BEST_F1_THRESHOLDS = f"""
    SELECT run_id, threshold, f1, tp, fp, fn, business_cost
    FROM ({THRESHOLD_SWEEPS}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1"""


def _thresholded_scores_cte(scores_table: str) -> str:
    return f"""
        tested AS (
            SELECT run_id, label, score, coalesce(threshold, 0.5) AS cutoff
            FROM {scores_table} LEFT JOIN ({MIN_COST_THRESHOLDS}) USING (run_id)
            WHERE label IN (0, 1) AND {is_present_sql("score")})"""


def _confusion_counts_sql(cutoff: str) -> str:
    return f"""
        SELECT run_id, cutoff,
               count(*) FILTER (label = 0 AND score < {cutoff}) AS tn,
               count(*) FILTER (label = 0 AND score >= {cutoff}) AS fp,
               count(*) FILTER (label = 1 AND score < {cutoff}) AS fn,
               count(*) FILTER (label = 1 AND score >= {cutoff}) AS tp
        FROM tested GROUP BY ALL"""


_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CLASSIFICATION_REPORTS = f"""
    WITH {_thresholded_scores_cte(_TEST)},
    counts AS ({_confusion_counts_sql("cutoff")}),
    classes AS (
        SELECT run_id, line_name, {_METRICS}, tp + fn AS support, (tp + tn) / (tp + tn + fp + fn) AS accuracy
        FROM (SELECT run_id, 'fraud' AS line_name, tn, fp, fn, tp FROM counts
              UNION ALL SELECT run_id, 'legitimate', tp, fn, fp, tn FROM counts))
    SELECT * FROM classes
    UNION ALL
    SELECT run_id, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT run_id, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY run_id, accuracy"""

THRESHOLD_COMPARISONS = f"""
    WITH {_thresholded_scores_cte(_TEST)}
    SELECT *, at_tuned - at_naive AS difference FROM (
        SELECT run_id, unnest(['tn', 'fp', 'fn', 'tp', 'cost']) AS measure, b.cutoff AS tuned_threshold,
               unnest([a.tn, a.fp, a.fn, a.tp, 10 * a.fn + a.fp]) AS at_naive,
               unnest([b.tn, b.fp, b.fn, b.tp, 10 * b.fn + b.fp]) AS at_tuned
        FROM ({_confusion_counts_sql("0.5")}) a JOIN ({_confusion_counts_sql("cutoff")}) b USING (run_id))"""

TRAINING_REPORTS = f"""
    WITH {_thresholded_scores_cte(_VAL)},
    validated AS (
        SELECT run_id, n_rows AS n_val, cutoff AS threshold, {_METRICS},
               (10 * fn + fp)::DOUBLE AS business_cost, avg_precision, roc_auc
        FROM ({_confusion_counts_sql("cutoff")}) JOIN ({ranking_metrics_sql("tested", "run_id")}) USING (run_id))
    SELECT * FROM validated FULL JOIN ({FOLD_SUMMARIES}) USING (run_id)"""

CANDIDATE_EVALUATIONS = f"""
    WITH {_thresholded_scores_cte(_TEST)}
    SELECT run_id, cutoff AS threshold_used, n_rows AS n_test, tn, fp, fn, tp, {_METRICS},
           (10 * fn + fp)::DOUBLE AS business_cost, avg_precision, roc_auc
    FROM ({_confusion_counts_sql("cutoff")}) JOIN ({ranking_metrics_sql("tested", "run_id")}) USING (run_id)"""
