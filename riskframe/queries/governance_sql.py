"""DuckDB SQL equivalents of the queries in ``riskframe.queries.governance``."""

from riskframe.operators.registry import SUMMARY_METRICS
from riskframe.queries.shared_sql import ranking_metrics_sql


def _json_double_sql(json_col: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_col}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN json_extract_string({json_col}, {path})::DOUBLE END"""


def _json_bigint_sql(json_col: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_col}, {path}) IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string({json_col}, {path}) AS BIGINT) END"""


_REGISTRY_CTE = f"""
    versions AS (
        SELECT *, {", ".join(f"{_json_double_sql('evaluation', repr(f'$.{name}'))} AS {name}" for name in SUMMARY_METRICS)},
               (row_number() OVER (PARTITION BY group_id ORDER BY created_at DESC, version_no DESC))::INT AS rank_no
        FROM (SELECT *, CASE WHEN json_valid(evaluation_json) THEN evaluation_json::JSON END AS evaluation,
                     CASE WHEN json_valid(training_json) THEN training_json::JSON END AS training
              FROM model_versions)),
    eligible AS (SELECT * FROM versions WHERE rank_no <= 50 AND status = 'Completed' AND approval = 'Approved'),
    champions AS (
        SELECT DISTINCT ON (group_id) group_id, model_id AS champion_model_id, version_no AS champion_version_no,
               coalesce(avg_precision, 0) AS champion_auprc
        FROM eligible ORDER BY group_id, rank_no),
    benchmarks AS (
        SELECT DISTINCT ON (group_id) group_id, model_id AS benchmark_model_id, avg_precision AS benchmark_auprc
        FROM eligible WHERE avg_precision IS NOT NULL ORDER BY group_id, rank_no)"""

LATEST_VERSIONS = f"""
    WITH {_REGISTRY_CTE}
    SELECT group_id, rank_no, model_id, version_no, created_at, status, approval FROM versions WHERE rank_no <= 20"""

CHAMPIONS = f"""
    WITH {_REGISTRY_CTE}
    SELECT group_id, champion_model_id, champion_version_no, benchmark_model_id, benchmark_auprc
    FROM (SELECT DISTINCT group_id FROM versions)
    LEFT JOIN champions USING (group_id) LEFT JOIN benchmarks USING (group_id)"""

PENDING_CHALLENGES = f"""
    WITH {_REGISTRY_CTE}
    SELECT model_id, group_id, champion_model_id, coalesce(avg_precision, 0) AS challenger_auprc, champion_auprc,
           challenger_auprc - champion_auprc AS delta, coalesce(delta >= 0.02::DOUBLE, true) AS beats_champion
    FROM versions LEFT JOIN champions USING (group_id) WHERE approval = 'PendingManualApproval'"""

_METRIC_ROWS_CTE = f"""
    {_REGISTRY_CTE},
    metric_lines AS (
        SELECT model_id, unnest({list(SUMMARY_METRICS)}) AS metric_name, unnest([1, 2, 3, 4, 5, 6]) AS position_no,
               unnest([{", ".join(SUMMARY_METRICS)}]) AS metric_value,
               unnest([0.80, 0.75, 0.70]::DOUBLE[]) AS required_min
        FROM versions)"""

CRITERIA_FAILURES = f"""
    WITH {_METRIC_ROWS_CTE}
    SELECT model_id,
           coalesce(list(IF(metric_value IS NULL, 'missing:', 'below:') || metric_name ORDER BY position_no)
                    FILTER (coalesce(metric_value < required_min, true)), []) AS failures,
           len(failures) = 0 AS passes
    FROM metric_lines WHERE position_no <= 3 GROUP BY model_id"""

SUMMARY_METRIC_ROWS = f"""
    WITH {_METRIC_ROWS_CTE}
    SELECT *, metric_value >= required_min AS meets_min FROM metric_lines WHERE metric_value IS NOT NULL"""

REPORT_DETAILS = f"""
    WITH {_REGISTRY_CTE},
    listed AS (
        SELECT *, CASE WHEN json_type(evaluation, '$.shap.top_5_features') = 'ARRAY'
                       THEN json_extract_string(evaluation, '$.shap.top_5_features[*]') END AS top_features
        FROM versions)
    SELECT model_id,
           {_json_bigint_sql("evaluation", "'$.n_test'")} AS n_test,
           {_json_bigint_sql("evaluation", "'$.confusion_matrix.tn'")} AS tn,
           {_json_bigint_sql("evaluation", "'$.confusion_matrix.fp'")} AS fp,
           {_json_bigint_sql("evaluation", "'$.confusion_matrix.fn'")} AS fn,
           {_json_bigint_sql("evaluation", "'$.confusion_matrix.tp'")} AS tp,
           {_json_double_sql("evaluation", "'$.business_cost.total'")} AS business_cost,
           top_features,
           [coalesce({_json_double_sql("evaluation", "'$.shap.feature_importance_mean_abs_shap.' || name")}, 0)
            FOR name IN top_features] AS top_importances,
           {_json_bigint_sql("training", "'$.n_train'")} AS n_train,
           {_json_double_sql("training", "'$.cv_auprc_mean'")} AS cv_auprc_mean,
           {_json_double_sql("training", "'$.cv_auprc_std'")} AS cv_auprc_std,
           ({_json_bigint_sql("training", "'$.cv_folds'")})::INT AS cv_folds
    FROM listed"""

REGISTERED_CANDIDATES = f"""
    WITH {_REGISTRY_CTE},
    gated AS (
        SELECT group_id, run_id, round(runs.avg_precision, 9) AS area, benchmark_auprc,
               CASE WHEN area IS NULL OR area < 0.80 THEN 'below_gate'
                    WHEN area - benchmark_auprc < 0.02::DOUBLE THEN 'loses_to_champion'
                    ELSE 'registered' END AS outcome
        FROM ({ranking_metrics_sql("(SELECT * FROM holdout_scores WHERE split = 'test')", "group_id, run_id")}) runs
        LEFT JOIN benchmarks USING (group_id))
    SELECT group_id, run_id, area AS avg_precision, benchmark_auprc AS champion_auprc, outcome,
           CASE WHEN outcome = 'registered'
                THEN coalesce(highest, 0) + row_number() OVER (PARTITION BY group_id, outcome ORDER BY run_id)
           END AS version_no
    FROM gated LEFT JOIN (SELECT group_id, max(version_no) AS highest FROM versions GROUP BY ALL) USING (group_id)"""

_EFFECTIVE_DECISIONS_CTE = f"""
    {_REGISTRY_CTE},
    effective AS (
        SELECT decisions.*, avg_precision, recall, precision, roc_auc,
               CASE WHEN command = 'reject' THEN 'Rejected'
                    WHEN command = 'set' AND new_approval IN ('Approved', 'Rejected', 'PendingManualApproval')
                    THEN new_approval
                    WHEN command = 'approve' AND (forced OR (
                        avg_precision >= 0.80 AND recall >= 0.75 AND precision >= 0.70 AND (
                            champion_model_id IS NULL OR champion_model_id = model_id
                            OR avg_precision - champion_auprc >= 0.02::DOUBLE)))
                    THEN 'Approved' END AS written
        FROM (SELECT DISTINCT * FROM approval_decisions) decisions
        JOIN versions USING (model_id) LEFT JOIN champions USING (group_id)
        WHERE written IS NOT NULL)"""

APPLIED_APPROVALS = f"""
    WITH {_EFFECTIVE_DECISIONS_CTE}
    SELECT model_id, coalesce(written, approval) AS approval, decision_id, reason
    FROM model_versions
    LEFT JOIN (SELECT DISTINCT ON (model_id) * FROM effective ORDER BY model_id, decided_at DESC, decision_id DESC)
    USING (model_id)"""

AUDIT_LOG = f"""
    WITH {_EFFECTIVE_DECISIONS_CTE}
    SELECT decision_id, decided_at, written AS audit_action, model_id, coalesce(approver, 'unknown') AS approver,
           reason, avg_precision, recall, precision, roc_auc
    FROM effective WHERE command != 'set'"""

NEWEST_RELEASES = f"""
    WITH {_REGISTRY_CTE}
    SELECT group_id, model_id, version_no,
           CASE versions.approval WHEN 'PendingManualApproval' THEN 'auto_approved'
                                  WHEN 'Approved' THEN 'already_approved' ELSE 'refused' END AS outcome,
           IF(outcome = 'refused', versions.approval, 'Approved') AS approval,
           IF(outcome = 'refused', NULL, 100) AS traffic_pct
    FROM versions WHERE rank_no = 1"""

RESOLVED_DEPLOYMENTS = f"""
    WITH {_REGISTRY_CTE},
    wanted AS (
        SELECT deploy_requests.*, coalesce(pinned_model_id, champion_model_id) AS model_id
        FROM deploy_requests LEFT JOIN champions USING (group_id)),
    resolved AS (
        SELECT wanted.*, serving_model_id IS NULL OR coalesce(canary_pct, 10) <= 0 AS takes_all,
               CASE WHEN wanted.model_id IS NULL THEN 'no_champion'
                    WHEN versions.model_id IS NULL THEN 'unknown_model'
                    WHEN approval = 'Approved' OR allow_pending THEN 'deployed'
                    ELSE 'not_approved' END AS outcome
        FROM wanted LEFT JOIN versions ON versions.model_id = wanted.model_id)
    SELECT deploy_id, endpoint, model_id, outcome,
           CASE WHEN outcome = 'deployed' THEN IF(takes_all, 100, coalesce(canary_pct, 10)) END AS challenger_pct,
           CASE WHEN outcome = 'deployed' AND NOT takes_all THEN serving_model_id END AS champion_model_id,
           outcome = 'deployed' AND row_number() OVER (
               PARTITION BY endpoint, outcome ORDER BY requested_at DESC, deploy_id DESC) = 1 AS is_live
    FROM resolved"""

CANARY_VERDICTS = f"""
    WITH spans AS (
        SELECT *, lead(requested_at) OVER (PARTITION BY endpoint ORDER BY requested_at, deploy_id) AS replaced_at
        FROM ({RESOLVED_DEPLOYMENTS}) JOIN deploy_requests USING (deploy_id, endpoint) WHERE outcome = 'deployed'),
    periods AS (
        SELECT deploy_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start, count(*) AS n_calls,
               sum(errors_4xx) > 10 OR sum(errors_5xx) > 1 AS spikes
        FROM spans JOIN (SELECT DISTINCT * FROM invocations WHERE variant_name = 'Challenger') USING (endpoint)
        WHERE ts >= requested_at AND (replaced_at IS NULL OR ts < replaced_at) GROUP BY ALL),
    traffic AS (
        SELECT deploy_id, sum(n_calls)::BIGINT AS n_served, min(period_start) FILTER (spikes) AS spike_start
        FROM periods GROUP BY deploy_id)
    SELECT deploy_id, endpoint, coalesce(n_served, 0) AS n_calls, spike_start,
           CASE WHEN spike_start IS NOT NULL THEN 'rolled_back' WHEN n_served IS NULL THEN 'no_traffic'
                ELSE 'kept' END AS outcome,
           IF(spike_start IS NULL, model_id, champion_model_id) AS final_model_id
    FROM spans LEFT JOIN traffic USING (deploy_id) WHERE champion_model_id IS NOT NULL"""
