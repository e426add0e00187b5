"""Build the daily drift history of each endpoint from captured serving requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.aggregates import aggregate
from riskframe.operators.drift import (
    BaselineProfile,
    compute_feature_psi,
    detect_label_drift,
)
from riskframe.operators.drift_reports import DriftRules, combine_findings, metric_rows
from riskframe.plans.monitoring import append_metric_points, store_daily_reports
from riskframe.sources.storage import materialize
from riskframe.streaming.serving import captured_requests

_REPORT_KEYS = ["endpoint", "capture_date"]


def monitor_captures(
    spark: SparkSession,
    baseline: BaselineProfile,
    serving_dir: str,
    output_dir: str,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Write and return a report per endpoint and UTC date with requests, and write its metric points and any alert.

    Requests have no labels, so label drift is unavailable. PSI is null for a day on which every request was rejected.
    """
    captured_df = captured_requests(spark, serving_dir).withColumnRenamed(
        "date", "capture_date"
    )
    # Captured data has one file per date, endpoint and batch; materialize it so that each file is opened only once.
    requests = materialize(
        captured_df.select(*_REPORT_KEYS, "verdict", "n_flagged", "payments")
    )
    traffic = aggregate(
        requests,
        _REPORT_KEYS,
        "count(*) AS n_requests",
        "count_if(verdict != 'ok') AS n_refused",
        "coalesce(sum(array_size(payments)), 0) AS n_instances",
        "coalesce(sum(n_flagged), 0) AS n_flagged",
    )
    instances = requests.selectExpr(*_REPORT_KEYS, "inline(payments)")
    psi = compute_feature_psi(
        baseline.restricted_to(instances.columns), instances, _REPORT_KEYS
    )
    label_drift = detect_label_drift(
        traffic,
        _REPORT_KEYS,
        rules.training_fraud_rate,
        rules.rate_multiplier,
        weight="n_instances",
    )
    psi_columns = {
        name: F.expr(f"IF(n_instances > 0, {name}, NULL)")
        for name in ("psi_max", "psi_mean")
    }
    reports = materialize(
        traffic.join(
            combine_findings(psi, label_drift, _REPORT_KEYS, rules), _REPORT_KEYS
        ).withColumns(psi_columns)
    )

    store_daily_reports(reports, output_dir, "endpoint_drift", ["endpoint"])
    timestamped_reports = reports.selectExpr(
        "*", "timestamp_seconds(86400L * unix_date(capture_date)) AS checked_at"
    )
    append_metric_points(
        metric_rows(timestamped_reports, keep=["endpoint", "checked_at"]),
        output_dir,
        ["endpoint"],
    )
    return reports
