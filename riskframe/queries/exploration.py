"""Exploratory analysis of payments: data profiling, distributions, correlations and assumption checks."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.bundle import find_bundle
from riskframe.models.scoring import score
from riskframe.operators import assumptions, correlations, histograms, profile, scaling
from riskframe.operators.curves import compute_ranking_metrics
from riskframe.operators.partitioning import repartition_small_input
from riskframe.operators.prepare import filter_labelled
from riskframe.plans.exploration import run_exploration
from riskframe.schema import CHALLENGER
from riskframe.sources.local import collect_single_row
from riskframe.sources.storage import materialize, generate_temp_path
from riskframe.sources.tables import read_table


def _read_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "transactions")


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each data column's type and missing-value count, with the table's row and duplicate counts."""
    return profile.table_profile(_read_payments(spark, sf_dir))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize class imbalance: row count and share per label, fraud rate and class ratio."""
    return profile.class_distribution(_read_payments(spark, sf_dir))


def time_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time range covered by each portfolio's payments."""
    return profile.time_span(_read_payments(spark, sf_dir), ["portfolio_id"])


def fraud_rate_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraud rate per elapsed hour since the start of the extract, along with the overall rate."""
    return profile.fraud_rate_by_time(_read_payments(spark, sf_dir))


def fraud_rate_by_amount_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraud rate for each of six amount buckets."""
    return profile.fraud_rate_by_bucket(_read_payments(spark, sf_dir))


def amount_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics of the amount for legitimate and fraudulent payments."""
    return profile.describe_by_class(_read_payments(spark, sf_dir))


def amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact upper percentiles of the amount."""
    return profile.percentiles(_read_payments(spark, sf_dir))


def amount_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of the amount for each class."""
    return profile.box_stats(_read_payments(spark, sf_dir))


def amount_outlier_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each portfolio's share of amounts above ten times the global third quartile."""
    return profile.outlier_rate(_read_payments(spark, sf_dir), ["portfolio_id"])


def compare_scalers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the range and standard deviation of the raw, robust-scaled and standardised amounts."""
    return scaling.compare_scalers(_read_payments(spark, sf_dir))


def feature_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the range, mean and standard deviation of each anonymised PCA component."""
    return profile.feature_ranges(_read_payments(spark, sf_dir))


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 13 approximate percentiles per feature, with a relative rank error of at most 0.001."""
    return profile.approx_percentiles(_read_payments(spark, sf_dir))


def label_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank columns by their absolute Pearson correlation with the fraud label."""
    return correlations.label_correlations(_read_payments(spark, sf_dir))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and the ten columns most correlated with it."""
    return correlations.correlation_matrix(_read_payments(spark, sf_dir))


def class_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute density histograms of time, capped amount and log amount for each class."""
    return histograms.class_histograms(_read_payments(spark, sf_dir))


def class_contrast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class histograms with shared bins for the eight columns most correlated with the label."""
    return histograms.class_contrast(_read_payments(spark, sf_dir))


def audit_assumptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the training workflow's eight assumptions against the payments and the challenger model."""
    payments = _read_payments(spark, sf_dir)
    bundle = find_bundle(read_table(spark, sf_dir, "model_bundles"), CHALLENGER)
    scores = materialize(
        score(repartition_small_input(filter_labelled(payments)), bundle).select(
            "label", "score"
        )
    )
    return assumptions.validate_assumptions(
        payments, collect_single_row(compute_ranking_metrics(scores)).avg_precision
    )


def exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full exploratory analysis, including the model benchmark, and list the output tables."""
    return run_exploration(
        _read_payments(spark, sf_dir), generate_temp_path(spark, "exploration")
    )
