"""Exploratory analysis of a payments table, with each result written to its own table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from riskframe.models.baselines import Forest
from riskframe.models.boosting import Boosting
from riskframe.models.explain import shap_importance
from riskframe.models.selection import (
    BENCHMARK_BOOSTING,
    Benchmark,
    benchmark_models,
    prepare_training_payments,
)
from riskframe.operators import correlations, curves, evaluation, histograms, profile
from riskframe.operators.assumptions import validate_assumptions
from riskframe.operators.scaling import compare_scalers
from riskframe.operators.splitting import summarize_splits, stratified_split
from riskframe.session import run_concurrently
from riskframe.sources.local import create_local_dataframe, collect_single_row
from riskframe.sources.outputs import Table

# Maps (section, table name) to the function that computes the table.
AnalysisRegistry = dict[tuple[str, str], Callable[[], DataFrame]]


def _build_data_analyses(payments: DataFrame) -> AnalysisRegistry:
    operators = {
        ("profile", "table_profile"): profile.table_profile,
        ("profile", "class_distribution"): profile.class_distribution,
        ("profile", "time_span"): profile.time_span,
        ("profile", "feature_ranges"): profile.feature_ranges,
        ("distributions", "fraud_rate_by_hour"): profile.fraud_rate_by_time,
        ("distributions", "fraud_rate_by_amount"): profile.fraud_rate_by_bucket,
        ("distributions", "amount_by_class"): profile.describe_by_class,
        ("distributions", "amount_percentiles"): profile.percentiles,
        ("distributions", "amount_box_stats"): profile.box_stats,
        ("distributions", "class_histograms"): histograms.class_histograms,
        ("correlations", "label_correlations"): correlations.label_correlations,
        ("correlations", "correlation_matrix"): correlations.correlation_matrix,
        ("correlations", "class_contrast"): histograms.class_contrast,
        ("preparation", "split_summary"): lambda df: summarize_splits(
            stratified_split(df)
        ),
        ("preparation", "scaler_comparison"): compare_scalers,
        ("preparation", "amount_outliers"): profile.outlier_rate,
    }
    return {key: partial(operator, payments) for key, operator in operators.items()}


def _build_model_analyses(
    payments: DataFrame, benchmark: Benchmark, costs: curves.MisclassificationCosts
) -> AnalysisRegistry:
    scores = benchmark.scores
    group_keys = ["model_name"]
    boosted_scores = scores.filter("model_name = 'boosted'")

    def build_threshold_comparison() -> DataFrame:
        return evaluation.compare_thresholds(
            evaluation.with_tuned_threshold(boosted_scores, boosted_scores, (), costs),
            costs=costs,
        )

    def check_assumptions() -> DataFrame:
        return validate_assumptions(
            payments,
            collect_single_row(
                curves.compute_ranking_metrics(boosted_scores)
            ).avg_precision,
        )

    return {
        ("models", "model_benchmark"): partial(
            evaluation.evaluate, scores, curves.DEFAULT_THRESHOLD, group_keys, costs
        ),
        ("models", "pr_curves"): partial(curves.pr_curve, scores, group_keys),
        ("models", "roc_curves"): partial(curves.roc_curve, scores, group_keys),
        ("thresholds", "threshold_sweep"): partial(
            curves.threshold_sweep, boosted_scores, costs=costs
        ),
        ("thresholds", "cheapest_threshold"): partial(
            curves.optimal_threshold, boosted_scores, costs=costs
        ),
        ("thresholds", "best_f1_threshold"): partial(
            curves.best_f1_threshold, boosted_scores, costs=costs
        ),
        ("thresholds", "threshold_comparison"): build_threshold_comparison,
        ("attributions", "feature_importance"): partial(
            shap_importance, benchmark.held_out, benchmark.boosted
        ),
        ("audit", "assumptions"): check_assumptions,
    }


def run_exploration(
    payments: DataFrame,
    output_dir: str,
    boosting: Boosting = BENCHMARK_BOOSTING,
    forest: Forest = Forest(),
    costs: curves.MisclassificationCosts = curves.MisclassificationCosts(),
) -> DataFrame:
    """Write each analysis to ``<section>/<table_name>``, then write and return the table of contents.

    Model analyses are skipped if no payments are usable for training.
    """
    spark = payments.sparkSession

    def write_analysis(
        section: str, name: str, analysis: Callable[[], DataFrame]
    ) -> tuple:
        written_df = Table.write(analysis(), f"{output_dir}/{section}", name)
        return section, name, written_df.count(), written_df.columns

    def write_analyses(analyses: AnalysisRegistry) -> list[tuple]:
        return run_concurrently(
            spark,
            [
                partial(write_analysis, *key, analysis)
                for key, analysis in analyses.items()
            ],
        )

    def run_model_analyses() -> list[tuple]:
        benchmark = benchmark_models(
            prepare_training_payments(payments), boosting, forest
        )
        return (
            write_analyses(_build_model_analyses(payments, benchmark, costs))
            if benchmark.boosted
            else []
        )

    data_entries, model_entries = run_concurrently(
        spark,
        [partial(write_analyses, _build_data_analyses(payments)), run_model_analyses],
    )
    contents = create_local_dataframe(
        spark,
        data_entries + model_entries,
        "section STRING, table_name STRING, n_rows BIGINT, columns ARRAY<STRING>",
    )
    return Table.write(contents.coalesce(1), output_dir, "contents")
