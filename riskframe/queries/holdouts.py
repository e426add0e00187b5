"""Batch evaluation of all past training runs from their stored holdout scores: curves, thresholds and test reports."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import curves, evaluation, score_summaries
from riskframe.operators.aggregates import merge_by_group
from riskframe.plans.evaluation import evaluate_runs
from riskframe.sources.outputs import JsonTable
from riskframe.sources.storage import generate_temp_path
from riskframe.sources.tables import read_table

_RUN_KEYS = ("run_id",)
_METRICS = ("precision", "recall", "f1", "business_cost", "avg_precision", "roc_auc")


def _read_scores(
    spark: SparkSession, sf_dir: str, split: str | None = None
) -> DataFrame:
    scores = read_table(spark, sf_dir, "holdout_scores")
    return scores if split is None else scores.filter(f"split = '{split}'")


def _load_tuned_test_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    test_scores = _read_scores(spark, sf_dir, "test").select(
        *_RUN_KEYS, "label", "score"
    )
    return evaluation.with_tuned_threshold(
        test_scores, _read_scores(spark, sf_dir, "val"), _RUN_KEYS
    )


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve on the test split, with confusion counts at each threshold."""
    return curves.pr_curve(_read_scores(spark, sf_dir, "test"), _RUN_KEYS)


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's ROC curve on the test split, dropping redundant intermediate points."""
    return curves.roc_curve(_read_scores(spark, sf_dir, "test"), _RUN_KEYS)


def ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact average precision and ROC AUC for each run and split."""
    return curves.compute_ranking_metrics(
        _read_scores(spark, sf_dir), [*_RUN_KEYS, "split"]
    )


def approx_ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate average precision and ROC AUC for each run and split to within 0.005, using a score histogram."""
    return score_summaries.approx_ranking_metrics(
        _read_scores(spark, sf_dir), [*_RUN_KEYS, "split"]
    )


def fold_metrics_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the variation in each run's ranking metrics across cross-validation folds."""
    out_of_fold = _read_scores(spark, sf_dir, "cv").filter("fold IS NOT NULL")
    return curves.summarize_folds(
        curves.compute_ranking_metrics(out_of_fold, [*_RUN_KEYS, "fold"]), _RUN_KEYS
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's business cost and F1 at every threshold on the validation split."""
    return curves.threshold_sweep(_read_scores(spark, sf_dir, "val"), _RUN_KEYS)


def optimal_threshold(
    spark: SparkSession,
    sf_dir: str,
    costs: curves.MisclassificationCosts = curves.MisclassificationCosts(),
) -> DataFrame:
    """Find each run's minimum-cost threshold on the validation split and write it as a JSON threshold record."""
    thresholds = curves.optimal_threshold(
        _read_scores(spark, sf_dir, "val"), _RUN_KEYS, costs
    )
    records = curves.build_threshold_records(thresholds, costs)
    return JsonTable.write(
        records, generate_temp_path(spark, "thresholds"), "threshold_records"
    ).select(*thresholds.columns)


def approx_optimal_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a threshold within 1% of the minimum cost for each run, using a histogram of validation scores."""
    return score_summaries.approx_optimal_threshold(
        _read_scores(spark, sf_dir, "val"), _RUN_KEYS
    )


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold that maximizes each run's validation F1, along with its business cost."""
    return curves.best_f1_threshold(_read_scores(spark, sf_dir, "val"), _RUN_KEYS)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1 on the test split at its tuned threshold."""
    return evaluation.build_classification_report(
        evaluation.compute_confusion_counts(
            _load_tuned_test_scores(spark, sf_dir), _RUN_KEYS
        ),
        _RUN_KEYS,
    )


def compare_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's tuned threshold with the default of 0.5 on the test split."""
    return evaluation.compare_thresholds(
        _load_tuned_test_scores(spark, sf_dir), _RUN_KEYS
    )


def run_training_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's validation metrics at its tuned threshold, along with its cross-validation summary."""
    val_scores = _read_scores(spark, sf_dir, "val")
    val_metrics = evaluation.tune_and_evaluate(
        val_scores, val_scores, _RUN_KEYS
    ).selectExpr(
        *_RUN_KEYS, "n_test AS n_val", "threshold_used AS threshold", *_METRICS
    )
    return merge_by_group([val_metrics, fold_metrics_summary(spark, sf_dir)], _RUN_KEYS)


def evaluate_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's JSON evaluation report and read back its test metrics at the tuned threshold."""
    reports = evaluate_runs(
        _read_scores(spark, sf_dir), generate_temp_path(spark, "candidate-reports")
    )
    return evaluation.extract_report_metrics(reports, _RUN_KEYS).select(
        *_RUN_KEYS, "threshold_used", "n_test", *evaluation.CONFUSION_COLUMNS, *_METRICS
    )
