"""DuckDB reference queries for ``riskframe.queries.alerting``."""

from riskframe.queries.shared_sql import is_present_sql

_PERIOD = "floor(epoch(ts) / 300)::BIGINT AS period"

_PERIOD_MAX_CTE = f"""
    maxima AS (
        SELECT project, {_PERIOD}, max(metric_value) AS max_value FROM metric_points
        WHERE metric_namespace = 'Risk/Drift' AND metric_name = 'OverallPSI_Max' AND {is_present_sql("metric_value")}
        GROUP BY ALL)"""

DRIFT_ALARM_TRANSITIONS = f"""
    WITH {_PERIOD_MAX_CTE},
    states AS (
        SELECT project, period, max_value, IF(max_value >= 0.25, 'ALARM', 'OK') AS alarm_state
        FROM (SELECT DISTINCT project, unnest([period, period + 1]) AS period FROM maxima)
        LEFT JOIN maxima USING (project, period))
    SELECT project, to_timestamp(period * 300) AS period_start, alarm_state, max_value FROM states
    QUALIFY alarm_state != lag(alarm_state, 1, 'OK') OVER (PARTITION BY project ORDER BY period)"""

DRIFT_ALARM_WINDOWS = f"""
    WITH {_PERIOD_MAX_CTE}
    SELECT project, to_timestamp((period + ahead) * 300) AS window_end, max(maxima.max_value) AS max_value,
           (count(*) FILTER (maxima.max_value >= 0.25))::INT AS n_breaching, n_breaching >= 1 AS in_alarm
    FROM maxima, range(1, 4) AS offsets (ahead) GROUP BY project, window_end"""

_HEALTH_CTE = f"""
    health AS (
        SELECT endpoint, variant_name, {_PERIOD}, count(*) AS n_calls,
               avg(latency_us) FILTER ({is_present_sql("latency_us")}) AS mean_latency_us,
               coalesce(sum(errors_4xx), 0)::BIGINT AS sum_4xx, coalesce(sum(errors_5xx), 0)::BIGINT AS sum_5xx
        FROM (SELECT DISTINCT * FROM invocations) GROUP BY ALL)"""

HEALTH_WINDOWS = f"""
    WITH {_HEALTH_CTE}
    SELECT endpoint, variant_name, to_timestamp(period * 300) AS period_start, n_calls, mean_latency_us, sum_4xx,
           sum_5xx, coalesce(mean_latency_us > 500000 OR sum_4xx > 10 OR sum_5xx > 1, false) AS breaching
    FROM health"""

HEALTH_ALARMS = f"""
    WITH {_HEALTH_CTE},
    readings AS (
        SELECT endpoint, period, unnest(['latency_high', 'invocation_4xx', 'invocation_5xx']) AS alarm_name,
               unnest([mean_latency_us, sum_4xx, sum_5xx]) AS observed, unnest([500000, 10, 1]) AS allowed
        FROM health WHERE variant_name = 'Challenger')
    SELECT endpoint, alarm_name, to_timestamp(period * 300) AS period_start, observed
    FROM readings WHERE observed > allowed
    QUALIFY lag(period) OVER (PARTITION BY endpoint, alarm_name ORDER BY period) IS DISTINCT FROM period - 1"""

FINALIZED_PERIODS = f"""
    WITH readings AS (
        SELECT 'drift' AS alarm_name, project AS target, ts, arrived_at, metric_value AS reading, 0.25 AS allowed
        FROM metric_points
        WHERE metric_namespace = 'Risk/Drift' AND metric_name = 'OverallPSI_Max' AND {is_present_sql("metric_value")}
        UNION ALL
        SELECT unnest(['latency_high', 'invocation_4xx', 'invocation_5xx']), endpoint, ts, arrived_at,
               unnest([latency_us, errors_4xx, errors_5xx]), unnest([500000, 10, 1])
        FROM (SELECT DISTINCT * FROM invocations) WHERE variant_name = 'Challenger'),
    placed AS (SELECT *, {_PERIOD}, epoch_us(arrived_at) >= (period * 300 + 900) * 1000000 AS late FROM readings),
    periods AS (
        SELECT alarm_name, target, period, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
               CASE alarm_name WHEN 'drift' THEN max(counted) WHEN 'latency_high' THEN avg(counted)
                               ELSE sum(counted) END AS observed,
               IF(alarm_name = 'drift', observed >= max(allowed), observed > max(allowed)) AS breaches
        FROM (SELECT *, IF(NOT late AND {is_present_sql("reading")}, reading, NULL) AS counted FROM placed)
        GROUP BY alarm_name, target, period),
    successors AS (SELECT alarm_name, target, period + 1 AS period, true AS follows_alarm FROM periods WHERE breaches)
    SELECT alarm_name, target, to_timestamp(period * 300) AS period_start, coalesce(n_on_time, 0) AS n_on_time,
           coalesce(n_late, 0) AS n_late, observed, IF(breaches, 'ALARM', 'OK') AS alarm_state,
           IF(breaches, follows_alarm IS NULL, follows_alarm IS NOT NULL AND alarm_name = 'drift') AS notified
    FROM periods FULL JOIN successors USING (alarm_name, target, period)"""


def _detail_field_sql(key: str) -> str:
    return f"coalesce(event ->> '$.detail.{key}', '')"


def _first_non_empty_sql(preferred_key: str, fallback_key: str) -> str:
    branches = (
        rf"WHEN regexp_matches({_detail_field_sql(key)}, '[^\s\pZ]') THEN {_detail_field_sql(key)}"
        for key in (preferred_key, fallback_key)
    )
    return f"CASE {' '.join(branches)} ELSE '' END"


_EVENTS_CTE = f"""
    parsed AS (
        SELECT *, coalesce(event ->> '$."detail-type"', '') AS detail_type
        FROM (SELECT DISTINCT event_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS event
              FROM lifecycle_events)
        WHERE json_type(event) = 'OBJECT'),
    classified AS (
        SELECT *,
               CASE WHEN contains(detail_type, 'Pipeline Execution Status Change') THEN 'run'
                    WHEN contains(detail_type, 'Pipeline Execution Step Status Change') THEN 'step'
                    WHEN contains(detail_type, 'Model Package State Change') THEN 'model'
                    ELSE 'other' END AS kind,
               CASE kind WHEN 'run' THEN {_first_non_empty_sql("currentPipelineExecutionStatus", "status")}
                         WHEN 'step' THEN {_first_non_empty_sql("stepStatus", "StepStatus")}
                         WHEN 'model' THEN {_detail_field_sql("ModelApprovalStatus")}
                         ELSE '' END AS status,
               (event ->> '$.source') = 'ml.platform' AND detail_type IN (
                   'Pipeline Execution Status Change', 'Pipeline Execution Step Status Change',
                   'Model Package State Change') AS routable,
               CASE kind WHEN 'run' THEN {_detail_field_sql("currentPipelineExecutionStatus")} = 'Failed'
                         WHEN 'step' THEN {_detail_field_sql("stepStatus")} = 'Failed'
                         ELSE true END AS urgent
        FROM parsed),
    worded AS (
        SELECT *,
               CASE WHEN kind IN ('run', 'step') AND lower(status) = 'failed' THEN '❌'
                    WHEN kind = 'run' THEN CASE lower(status) WHEN 'stopped' THEN '🛑' WHEN 'executing' THEN '⏳'
                                                              WHEN 'succeeded' THEN '✅' ELSE 'ℹ️' END
                    WHEN kind = 'step' THEN IF(contains(lower(status), 'execut'), '⏳', '✅')
                    WHEN kind = 'model' THEN CASE lower(status) WHEN 'approved' THEN '✅' WHEN 'rejected' THEN '❌'
                                                                ELSE '📦' END
                    ELSE 'ℹ️' END AS mark,
               CASE kind WHEN 'run' THEN 'Pipeline ' || status
                         WHEN 'step' THEN 'Step ''' || {_first_non_empty_sql("stepName", "StepName")} || ''' → ' || status
                         WHEN 'model' THEN 'Model v' || {_detail_field_sql("ModelPackageVersion")} || ' → ' || status
                         ELSE detail_type END AS title,
               left(mark || ' [card-risk] ' || title, 100) AS subject
        FROM classified)"""

ALERT_SUBJECTS = (
    f"WITH {_EVENTS_CTE} SELECT event_id, kind, status, subject FROM worded"
)

ROUTED_EVENTS = f"""
    WITH {_EVENTS_CTE}
    SELECT unnest(IF(urgent, ['all', 'failures'], ['all'])) AS alert_mode, event_id, kind, received_at
    FROM classified WHERE routable"""

# Omits the alert body because its format is unspecified.
FAILURE_ALERTS = f"WITH {_EVENTS_CTE} SELECT event_id, kind, subject FROM worded WHERE routable AND urgent"
