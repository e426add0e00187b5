"""Drift of served payments relative to the training data, and the resulting monitoring actions."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.calendar import to_utc_date
from riskframe.models.bundle import find_bundle
from riskframe.models.explain import shap_importance
from riskframe.operators import drift, requests
from riskframe.operators.partitioning import repartition_small_input
from riskframe.operators.prepare import expand_feature_array
from riskframe.plans import feeds, monitoring, traffic
from riskframe.schema import CHAMPION
from riskframe.sources.storage import generate_temp_path
from riskframe.sources.tables import read_table, read_table_stream
from riskframe.streaming.drift import start_window_psi, get_window_psi_table
from riskframe.streaming.serving import start_serving


def _read_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "transactions")


def _read_recent(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "recent_transactions")


def _fit_baseline_profile(
    spark: SparkSession,
    sf_dir: str,
    recent: DataFrame,
    only: Sequence[str] | None = None,
    rank_error: float = 0.0,
) -> drift.BaselineProfile:
    baseline = _read_baseline(spark, sf_dir)
    features = [
        feature
        for feature in drift.get_shared_features(baseline, recent)
        if only is None or feature in only
    ]
    return drift.fit_baseline(baseline, features, rank_error=rank_error)


def feature_psi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) and drift severity of each feature."""
    recent = _read_recent(spark, sf_dir)
    psi = drift.compute_feature_psi(
        _fit_baseline_profile(spark, sf_dir, recent), recent
    )
    return psi.select("feature", "n_baseline", "n_recent", "psi", "severity")


def approx_feature_psi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature PSI with approximate decile edges, which usually need only one scan of a large baseline."""
    recent = _read_recent(spark, sf_dir)
    psi = drift.compute_feature_psi(
        _fit_baseline_profile(spark, sf_dir, recent, rank_error=0.001), recent
    )
    return psi.select("feature", "n_baseline", "n_recent", "edges", "psi", "severity")


def drift_bin_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the baseline decile profile and return the baseline and recent share of each bin."""
    recent = _read_recent(spark, sf_dir)
    profile = _fit_baseline_profile(spark, sf_dir, recent)
    profile.save(spark, generate_temp_path(spark, "baseline"))
    return drift.compute_bin_shares(profile, recent)


def watch_list_psi_by_variant(
    spark: SparkSession, sf_dir: str, watch_list: Sequence[str] = drift.WATCH_LIST
) -> DataFrame:
    """Compute PSI for the watch list features, separately for champion and challenger traffic."""
    recent = _read_recent(spark, sf_dir).filter("variant_name IS NOT NULL")
    psi = drift.compute_feature_psi(
        _fit_baseline_profile(spark, sf_dir, recent, only=watch_list),
        recent,
        ["variant_name"],
    )
    return drift.filter_watched_features(psi, watch_list).select(
        "variant_name", "feature", "priority_no", "psi", "severity"
    )


def top_drifted_by_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most drifted features per portfolio, measured against the shared baseline."""
    recent = _read_recent(spark, sf_dir)
    psi = drift.compute_feature_psi(
        _fit_baseline_profile(spark, sf_dir, recent), recent, ["portfolio_id"]
    )
    return drift.get_top_drifted_features(psi, ["portfolio_id"]).select(
        "portfolio_id", "rank_no", "feature", "psi", "severity"
    )


def important_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PSI for the champion model's top ten features by SHAP importance."""
    champion = find_bundle(read_table(spark, sf_dir, "model_bundles"), CHAMPION)
    top_features = shap_importance(
        repartition_small_input(_read_baseline(spark, sf_dir)), champion
    ).filter("rank_no <= 10")
    recent = _read_recent(spark, sf_dir)
    profile = _fit_baseline_profile(
        spark, sf_dir, recent, only=[row.feature for row in top_features.collect()]
    )
    return top_features.join(
        drift.compute_feature_psi(profile, recent), "feature"
    ).selectExpr(
        "feature", "rank_no AS priority_no", "mean_abs_shap", "psi", "severity"
    )


def request_traffic_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature PSI per endpoint directly from the raw request bodies."""
    parsed_requests = requests.parse_requests(
        read_table(spark, sf_dir, "scoring_requests").dropDuplicates(["request_id"])
    )
    instances = expand_feature_array(
        requests.explode_instances(parsed_requests, keep=["endpoint"])
    )
    psi = drift.compute_feature_psi(
        _fit_baseline_profile(spark, sf_dir, instances), instances, ["endpoint"]
    )
    return psi.selectExpr(
        "endpoint", "feature", "n_recent AS n_instances", "psi", "severity"
    )


def label_drift_by_day(
    spark: SparkSession,
    sf_dir: str,
    training_rate: float = drift.TRAINING_FRAUD_RATE,
    multiplier: float = 2.0,
) -> DataFrame:
    """Check, per day, whether the labelled fraud rate rose or fell by a factor of ``multiplier`` relative to training."""
    recent = _read_recent(spark, sf_dir).selectExpr(
        "*", f"{to_utc_date('captured_at')} AS capture_date"
    )
    return drift.detect_label_drift(
        recent, ["capture_date"], training_rate, multiplier
    ).drop("available")


def monitor_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the five latest files for drift, publish metrics, history and any alert, and return a summary."""
    recent = monitoring.rows_of_newest_files(_read_recent(spark, sf_dir))
    output_dir = generate_temp_path(spark, "monitoring")
    report = monitoring.monitor_drift(
        _read_baseline(spark, sf_dir), recent, output_dir, datetime.now(timezone.utc)
    )
    return report.selectExpr(
        "n_rows",
        "psi_max",
        "psi_mean",
        "label_drift.recent_fraud_rate",
        "label_drift.rate_ratio",
        "label_drift.drifted AS label_drifted",
        "action_taken",
    )


def monitor_csv_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift of each folder's five latest CSV uploads against its older ones, for the columns in their headers."""
    output_dir = generate_temp_path(spark, "feed-monitoring")
    return feeds.monitor_uploads(
        read_table(spark, sf_dir, "csv_files"), output_dir, datetime.now(timezone.utc)
    )


def monitor_served_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve the request stream, then report daily traffic and drift per endpoint from the captured requests."""
    output_dir = generate_temp_path(spark, "served-traffic")
    baseline = _read_baseline(spark, sf_dir)
    champion = find_bundle(read_table(spark, sf_dir, "model_bundles"), CHAMPION)
    drift.fit_baseline(baseline, champion.features).save(spark, output_dir)
    start_serving(
        read_table_stream(spark, sf_dir, "scoring_requests"), output_dir, champion
    ).awaitTermination()
    return traffic.monitor_captures(
        spark, drift.BaselineProfile.load(spark, output_dir), output_dir, output_dir
    ).selectExpr(
        *(
            "endpoint",
            "capture_date",
            "n_requests",
            "n_refused",
            "n_instances",
            "n_flagged",
            "psi_max",
            "psi_mean",
        ),
        "get(top_features, 0).feature AS top_feature",
        "action_taken",
    )


def drift_metric_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each portfolio's drift metrics to a metric table as named metric points, and return them."""
    output_dir = generate_temp_path(spark, "drift-metrics")
    now = datetime.now(timezone.utc)
    baseline = _read_baseline(spark, sf_dir)
    recent = _read_recent(spark, sf_dir)
    return monitoring.publish_group_metrics(
        baseline, recent, ["portfolio_id"], output_dir, now
    )


def drift_history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the drift history for all past days in one run, including the action required for each day."""
    output_dir = generate_temp_path(spark, "drift-history")
    reports = monitoring.backfill_history(
        _read_baseline(spark, sf_dir), _read_recent(spark, sf_dir), output_dir
    )
    return reports.select(
        "capture_date", "n_rows", "psi_max", "psi_mean", "reasons", "action_taken"
    )


def feature_psi_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PSI per feature and six-hour window incrementally from the stream of served payments."""
    output_dir = generate_temp_path(spark, "drift-stream")
    recent_stream = read_table_stream(spark, sf_dir, "recent_transactions")
    start_window_psi(
        recent_stream, _fit_baseline_profile(spark, sf_dir, recent_stream), output_dir
    ).awaitTermination()
    return get_window_psi_table(spark, output_dir).read().drop("date")
