"""Compare each built-in job that can be expressed in SQL against its reference query, run in DuckDB."""

import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from riskframe.queries import (
    alerting,
    alerting_sql,
    drift,
    drift_sql,
    exploration,
    exploration_sql,
    governance,
    governance_sql,
    holdouts,
    holdouts_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from tests.helpers import assert_rows_equal

SQL_BY_QUERY = {
    intake.ingest_transaction_files: intake_sql.INGESTED_LINES,
    intake.infer_csv_tables: intake_sql.INFERRED_COLUMNS,
    intake.read_newest_files: intake_sql.NEWEST_FILE_LINES,
    intake.check_file_headers: intake_sql.HEADER_CHECKS,
    intake.validate_transactions: intake_sql.QUALITY_CHECKS,
    intake.validate_by_portfolio: intake_sql.PORTFOLIO_FINDINGS,
    intake.check_requests: intake_sql.REQUEST_VERDICTS,
    intake.explode_csv_requests: intake_sql.CSV_INSTANCES,
    intake.explode_json_requests: intake_sql.JSON_INSTANCES,
    preparation.deduplicate_transactions: preparation_sql.DISTINCT_PAYMENTS,
    preparation.prepare_training_splits: preparation_sql.PREPARED_PAYMENTS,
    preparation.split_summary: preparation_sql.SPLIT_SIZES,
    preparation.scale_amounts: preparation_sql.SCALED_AMOUNTS,
    preparation.scale_amounts_in_pipeline: preparation_sql.SCALED_AMOUNTS,
    preparation.tame_amount_tails: preparation_sql.TAIL_TRANSFORMED_AMOUNTS,
    preparation.weighted_feature_vectors: preparation_sql.WEIGHTED_VECTORS,
    preparation.explanation_sample: preparation_sql.EXPLANATION_SAMPLES,
    exploration.table_profile: exploration_sql.TABLE_PROFILE,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.time_span: exploration_sql.TIME_SPANS,
    exploration.fraud_rate_by_hour: exploration_sql.HOURLY_FRAUD_RATES,
    exploration.fraud_rate_by_amount_bucket: exploration_sql.AMOUNT_BUCKET_FRAUD_RATES,
    exploration.amount_by_class: exploration_sql.AMOUNTS_BY_CLASS,
    exploration.amount_percentiles: exploration_sql.AMOUNT_PERCENTILES,
    exploration.amount_box_stats: exploration_sql.AMOUNT_BOXES,
    exploration.amount_outlier_rate: exploration_sql.AMOUNT_OUTLIER_RATES,
    exploration.compare_scalers: exploration_sql.SCALER_COMPARISON,
    exploration.feature_ranges: exploration_sql.FEATURE_RANGES,
    exploration.label_correlations: exploration_sql.LABEL_CORRELATIONS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.class_histograms: exploration_sql.CLASS_HISTOGRAMS,
    exploration.class_contrast: exploration_sql.CLASS_CONTRAST,
    exploration.audit_assumptions: exploration_sql.AUDITED_ASSUMPTIONS,
    scoring.score_transactions: scoring_sql.CHALLENGER_SCORES,
    scoring.evaluate_model_bundle: scoring_sql.CHALLENGER_EVALUATION,
    scoring.compare_bundles_by_portfolio: scoring_sql.PORTFOLIO_COMPARISON,
    scoring.learning_curve: scoring_sql.LEARNING_CURVES,
    scoring.answer_stored_requests: scoring_sql.CHAMPION_ANSWERS,
    scoring.serve_request_stream: scoring_sql.CHAMPION_ANSWERS,
    holdouts.pr_curve: holdouts_sql.PR_CURVES,
    holdouts.roc_curve: holdouts_sql.ROC_CURVES,
    holdouts.ranking_metrics: holdouts_sql.RANKING_METRICS,
    holdouts.fold_metrics_summary: holdouts_sql.FOLD_SUMMARIES,
    holdouts.threshold_sweep: holdouts_sql.THRESHOLD_SWEEPS,
    holdouts.optimal_threshold: holdouts_sql.MIN_COST_THRESHOLDS,
    holdouts.best_f1_threshold: holdouts_sql.BEST_F1_THRESHOLDS,
    holdouts.classification_report: holdouts_sql.CLASSIFICATION_REPORTS,
    holdouts.compare_thresholds: holdouts_sql.THRESHOLD_COMPARISONS,
    holdouts.run_training_reports: holdouts_sql.TRAINING_REPORTS,
    holdouts.evaluate_candidates: holdouts_sql.CANDIDATE_EVALUATIONS,
    drift.feature_psi: drift_sql.FEATURE_PSI,
    drift.drift_bin_shares: drift_sql.BIN_SHARES,
    drift.watch_list_psi_by_variant: drift_sql.WATCH_LIST_PSI,
    drift.top_drifted_by_portfolio: drift_sql.MOST_DRIFTED_FEATURES,
    drift.request_traffic_drift: drift_sql.ENDPOINT_PSI,
    drift.label_drift_by_day: drift_sql.DAILY_LABEL_DRIFT,
    drift.monitor_drift: drift_sql.NEWEST_FILES_CHECK,
    drift.monitor_csv_feeds: drift_sql.FEED_PSI,
    drift.monitor_served_traffic: drift_sql.DAILY_ENDPOINT_DRIFT,
    drift.drift_metric_rows: drift_sql.PORTFOLIO_METRIC_POINTS,
    drift.drift_history_backfill: drift_sql.DAILY_DRIFT_HISTORY,
    drift.feature_psi_stream: drift_sql.WINDOW_PSI,
    alerting.drift_alarm_stream: alerting_sql.DRIFT_ALARM_TRANSITIONS,
    alerting.drift_alarm_windows: alerting_sql.DRIFT_ALARM_WINDOWS,
    alerting.health_alarm_stream: alerting_sql.HEALTH_ALARMS,
    alerting.health_windows_stream: alerting_sql.HEALTH_WINDOWS,
    alerting.settle_alarm_periods: alerting_sql.FINALIZED_PERIODS,
    alerting.route_lifecycle_events: alerting_sql.ROUTED_EVENTS,
    alerting.lifecycle_alert_stream: alerting_sql.FAILURE_ALERTS,
    alerting.format_alert_subjects: alerting_sql.ALERT_SUBJECTS,
    governance.latest_versions: governance_sql.LATEST_VERSIONS,
    governance.current_champions: governance_sql.CHAMPIONS,
    governance.challenge_pending_versions: governance_sql.PENDING_CHALLENGES,
    governance.approval_criteria: governance_sql.CRITERIA_FAILURES,
    governance.review_metrics: governance_sql.SUMMARY_METRIC_ROWS,
    governance.load_model_reports: governance_sql.REPORT_DETAILS,
    governance.register_candidates: governance_sql.REGISTERED_CANDIDATES,
    governance.apply_approval_decisions: governance_sql.APPLIED_APPROVALS,
    governance.approval_audit_log: governance_sql.AUDIT_LOG,
    governance.release_newest_versions: governance_sql.NEWEST_RELEASES,
    governance.resolve_deployments: governance_sql.RESOLVED_DEPLOYMENTS,
    governance.roll_back_failing_canaries: governance_sql.CANARY_VERDICTS,
}

# Free text and random split assignments cannot be reproduced in SQL. Other tests cover them.
COLUMNS_NOT_IN_SQL = {
    intake.validate_transactions: "message",
    preparation.prepare_training_splits: "split",
    drift.label_drift_by_day: "message",
    alerting.lifecycle_alert_stream: "body",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# All Spark actions the jobs use to trigger execution.
ACTIONS = {
    DataFrame: ("collect", "toArrow", "count", "checkpoint"),
    DataFrameWriter: ("save", "parquet"),
}


@pytest.fixture(scope="module")
def database(tables):
    connection = duckdb.connect()
    for table_path in Path(tables).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    yield connection
    connection.close()


@pytest.fixture(scope="module")
def unscalable_steps():
    """Inspect the physical plan before each Spark action and record unscalable operators by thread ID."""
    operators_by_thread = defaultdict(list)

    def with_plan_inspection(action):
        def inspect_and_run(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plan = df._jdf.queryExecution().sparkPlan().toString()
            operators_by_thread[threading.get_ident()] += [
                op for op in UNSCALABLE_OPERATORS if op in plan
            ]
            return action(target, *args, **kwargs)

        return inspect_and_run

    with pytest.MonkeyPatch.context() as patcher:
        for cls, method_names in ACTIONS.items():
            for method_name in method_names:
                patcher.setattr(
                    cls, method_name, with_plan_inspection(getattr(cls, method_name))
                )
        yield operators_by_thread
    # Any remaining entries come from streaming queries, which run in their own threads.
    assert not any(operators_by_thread.values())


@pytest.fixture(scope="module")
def results(request, spark, tables, unscalable_steps):
    """Run the selected queries in a thread pool and yield futures for their results and unscalable operators."""

    def run_query(query):
        result_df = query(spark, tables).drop(COLUMNS_NOT_IN_SQL.get(query, ""))
        result_df.collect()
        return result_df, unscalable_steps.pop(threading.get_ident())

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, database, query):
    expected = database.execute(SQL_BY_QUERY[query]).fetchall()
    result_df, unscalable_steps = results[query].result()

    assert result_df.columns == [column[0] for column in database.description]
    assert expected
    assert_rows_equal(result_df, expected)
    assert unscalable_steps == []
