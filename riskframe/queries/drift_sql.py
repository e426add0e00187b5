"""DuckDB SQL equivalents of the queries in ``riskframe.queries.drift``."""

from riskframe.operators.drift import WATCH_LIST
from riskframe.queries.shared_sql import (
    PAYMENTS_CTE,
    REQUESTS_CTE,
    SEVERITY,
    UPLOADS_CTE,
    cells,
    csv_fields_sql,
    number,
    tree_scoring_ctes,
    nan_to_null_sql,
)
from riskframe.schema import FEATURES

_RECENT_TRANSACTIONS = f"({nan_to_null_sql('recent_transactions', FEATURES)})"
_CAPTURE_DATE = "make_timestamp(epoch_us(captured_at))::DATE"
_LABEL_DRIFTED = "coalesce(rate_ratio >= 2 OR rate_ratio <= 0.5, false)"


def _drift_ctes(recent_sql: str) -> str:
    """Build the ``bins``, ``drift`` and ``overall`` CTEs for ``recent_sql``, grouped by its ``grp`` column."""
    return f"""
        {PAYMENTS_CTE},
        recent AS ({recent_sql}),
        expected AS ({cells("payments", FEATURES)}),
        actual AS ({cells("recent", FEATURES, "grp")}),
        edges AS (
            SELECT feature, place, coalesce(list_sort(list_distinct([round(edge, 9) FOR edge IN deciles])), []) AS cuts
            FROM (SELECT feature, place, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
                  FROM expected GROUP BY ALL)),
        grid AS (
            SELECT feature, place, bin_no, cuts[bin_no] AS lower_edge, cuts[bin_no + 1] AS upper_edge
            FROM (SELECT *, unnest(range(len(cuts) + 1)) AS bin_no FROM edges)),
        counted AS (
            SELECT * FROM (
                SELECT grid.*, count(x) FILTER (x > coalesce(lower_edge, '-inf') AND x <= coalesce(upper_edge, 'inf'))
                       AS n_baseline
                FROM grid JOIN expected USING (feature) GROUP BY ALL)
            JOIN (
                SELECT grp, feature, bin_no,
                       count(x) FILTER (x > coalesce(lower_edge, '-inf') AND x <= coalesce(upper_edge, 'inf'))
                       AS n_recent
                FROM grid JOIN actual USING (feature) GROUP BY ALL) USING (feature, bin_no)),
        bins AS (
            SELECT *, coalesce(n_baseline / nullif(sum(n_baseline) OVER whole, 0), (bin_no = 0)::INT) AS baseline_share,
                   coalesce(n_recent / nullif(sum(n_recent) OVER whole, 0), (bin_no = 0)::INT) AS recent_share
            FROM counted WINDOW whole AS (PARTITION BY grp, feature)),
        drift AS (
            SELECT *, {SEVERITY} AS severity,
                   (row_number() OVER (PARTITION BY grp ORDER BY round(psi, 9) DESC, place))::INT AS rank_no
            FROM (SELECT grp, feature, place, sum(n_baseline)::BIGINT AS n_baseline, sum(n_recent)::BIGINT AS n_recent,
                         sum((a - e) * ln(a / e)) AS psi
                  FROM (SELECT *, greatest(recent_share, 1e-6) AS a, greatest(baseline_share, 1e-6) AS e FROM bins)
                  GROUP BY ALL)),
        overall AS (
            SELECT * FROM (SELECT grp, max(psi) AS psi_max, avg(psi) AS psi_mean FROM drift GROUP BY grp)
            JOIN (SELECT grp, count(*) AS n_rows, avg(label) AS recent_fraud_rate, avg(label) / 0.02 AS rate_ratio
                  FROM recent GROUP BY grp) USING (grp))"""


def _bin_share_sql(values: str) -> str:
    bin_count_sql = f"len([x FOR x IN {values} IF x > low AND x <= high])"
    return f"greatest(IF(len({values}) = 0, isinf(low)::INT, {bin_count_sql} / len({values})), 1e-6)"


def _grouped_drift_ctes(group_expr: str) -> str:
    return _drift_ctes(f"SELECT *, {group_expr} AS grp FROM {_RECENT_TRANSACTIONS}")


FEATURE_PSI = f"WITH {_grouped_drift_ctes('0')} SELECT feature, n_baseline, n_recent, psi, severity FROM drift"

BIN_SHARES = f"""
    WITH {_grouped_drift_ctes("0")}
    SELECT feature, bin_no::INT AS bin_no, lower_edge, upper_edge, n_baseline, n_recent, baseline_share, recent_share
    FROM bins"""

WATCH_LIST_PSI = f"""
    WITH {_grouped_drift_ctes("variant_name")}
    SELECT grp AS variant_name, feature, list_position({list(WATCH_LIST)}, feature) AS priority_no, psi, severity
    FROM drift WHERE priority_no > 0 AND grp IS NOT NULL"""

MOST_DRIFTED_FEATURES = f"""
    WITH {_grouped_drift_ctes("portfolio_id")}
    SELECT grp AS portfolio_id, rank_no, feature, psi, severity FROM drift WHERE rank_no <= 10"""

_NAMED_FEATURES = ", ".join(
    f"features[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1)
)
_SERVED_INSTANCES = (
    f"SELECT endpoint AS grp, NULL::INT AS label, {_NAMED_FEATURES} FROM instances"
)

ENDPOINT_PSI = f"""
    WITH {REQUESTS_CTE}, {_drift_ctes(_SERVED_INSTANCES)}
    SELECT grp AS endpoint, feature, n_recent AS n_instances, psi, severity FROM drift"""

WINDOW_PSI = f"""
    WITH {_grouped_drift_ctes("to_timestamp(floor(epoch(captured_at) / 21600) * 21600)")}
    SELECT grp AS window_start, feature, n_recent AS n_values, psi, severity FROM drift"""

# Omits the message column because it is free text.
DAILY_LABEL_DRIFT = f"""
    SELECT *, {_LABEL_DRIFTED} AS drifted, IF(drifted, 'HIGH', 'OK') AS severity
    FROM (SELECT {_CAPTURE_DATE} AS capture_date, count(*) AS n_rows, count(label) AS n_labelled,
                 avg(label) AS recent_fraud_rate, avg(label) / 0.02 AS rate_ratio
          FROM recent_transactions GROUP BY capture_date)"""

_NEWEST_ROWS = f"""
    SELECT *, 0 AS grp FROM {_RECENT_TRANSACTIONS} WHERE file_name IN (
        SELECT file_name FROM recent_transactions WHERE lower(file_name) LIKE '%.csv'
        GROUP BY file_name ORDER BY max(file_modified_at) DESC, file_name LIMIT 5)"""

NEWEST_FILES_CHECK = f"""
    WITH {_drift_ctes(_NEWEST_ROWS)}
    SELECT n_rows, psi_max, psi_mean, recent_fraud_rate, rate_ratio, {_LABEL_DRIFTED} AS label_drifted,
           IF(psi_max >= 0.25 OR label_drifted, 'alert_sent', 'none') AS action_taken
    FROM overall"""

PORTFOLIO_METRIC_POINTS = f"""
    WITH {_grouped_drift_ctes("portfolio_id")}
    SELECT * FROM (
        SELECT grp AS portfolio_id,
               unnest(['OverallPSI_Max', 'OverallPSI_Mean', 'RecentFraudRate', 'FraudRateRatio']) AS metric_name,
               unnest([psi_max, psi_mean, recent_fraud_rate, rate_ratio]) AS metric_value
        FROM overall)
    WHERE metric_value IS NOT NULL
    UNION ALL SELECT grp, 'FeaturePSI_' || feature, psi FROM drift WHERE rank_no <= 10"""

DAILY_DRIFT_HISTORY = f"""
    WITH {_grouped_drift_ctes(_CAPTURE_DATE)}
    SELECT grp AS capture_date, n_rows, psi_max, psi_mean,
           IF(psi_max >= 0.25, ['feature_psi'], []) || IF({_LABEL_DRIFTED}, ['fraud_rate'], []) AS reasons,
           IF(len(reasons) = 0, 'none', 'alert_sent') AS action_taken
    FROM overall"""

DAILY_ENDPOINT_DRIFT = f"""
    WITH RECURSIVE {REQUESTS_CTE},
    days AS (
        SELECT request_id, verdict, {{endpoint: endpoint, day: make_timestamp(epoch_us(received_at))::DATE}} AS grp
        FROM requests),
    vectors AS (SELECT [request_id, instance_no] AS id, grp, features FROM instances JOIN days USING (request_id)),
    {tree_scoring_ctes("vectors")},
    {_drift_ctes(f"SELECT grp, NULL::INT AS label, {_NAMED_FEATURES} FROM vectors")},
    traffic AS (
        SELECT grp, count(*) AS n_requests, count(*) FILTER (verdict != 'ok') AS n_refused FROM days GROUP BY grp),
    flagged AS (
        SELECT grp, sum(prediction)::BIGINT AS n_flagged
        FROM model_scores JOIN vectors USING (id) WHERE bundle_name = 'Champion' GROUP BY grp)
    SELECT grp.endpoint AS endpoint, grp.day AS capture_date, n_requests, n_refused, coalesce(n_rows, 0) AS n_instances,
           coalesce(n_flagged, 0) AS n_flagged, psi_max, psi_mean, feature AS top_feature,
           IF(psi_max >= 0.25, 'alert_sent', 'none') AS action_taken
    FROM traffic LEFT JOIN flagged USING (grp) LEFT JOIN overall USING (grp)
    LEFT JOIN (SELECT grp, feature FROM drift WHERE rank_no = 1) USING (grp)"""

FEED_PSI = f"""
    WITH {UPLOADS_CTE},
    titles AS (SELECT folder, file_rank <= 5 AS is_recent, unnest(header) AS column_name FROM files),
    entries AS (SELECT folder, file_rank <= 5 AS is_recent, header, unnest(lines[2:]) AS entry FROM files),
    fields AS (
        SELECT folder, is_recent, column_name, parts[list_position(header, column_name)] AS field, {
            number("field")
        } AS x
        FROM (SELECT *, unnest(list_distinct(header)) AS column_name
              FROM (SELECT *, {csv_fields_sql("entry")} AS parts FROM entries) WHERE len(parts) = len(header))),
    compared AS (
        SELECT folder, column_name FROM titles WHERE column_name != 'Class'
        GROUP BY ALL HAVING count(DISTINCT is_recent) = 2
        EXCEPT SELECT folder, column_name FROM fields WHERE NOT is_recent AND x IS NULL AND field NOT IN ('', 'NaN')),
    sides AS (
        SELECT folder, column_name, coalesce(list(x) FILTER (NOT is_recent AND x IS NOT NULL), []) AS older,
               coalesce(list(x) FILTER (is_recent AND x IS NOT NULL), []) AS newer,
               quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FILTER (NOT is_recent) AS deciles
        FROM compared LEFT JOIN fields USING (folder, column_name) GROUP BY ALL),
    grid AS (
        SELECT *, unnest(['-inf'::DOUBLE] || cuts) AS low, unnest(cuts || ['inf'::DOUBLE]) AS high
        FROM (SELECT *, coalesce(list_sort(list_distinct([round(edge, 9) FOR edge IN deciles])), []) AS cuts
              FROM sides)),
    shares AS (
        SELECT folder, column_name, len(older) AS n_baseline, len(newer) AS n_recent,
               {_bin_share_sql("older")} AS e, {_bin_share_sql("newer")} AS a
        FROM grid),
    drift AS (
        SELECT folder, column_name, n_baseline, n_recent, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL),
    rates AS (
        SELECT folder, avg(x) AS recent_fraud_rate, avg(x) / 0.02 AS rate_ratio
        FROM fields WHERE is_recent AND column_name = 'Class' GROUP BY folder)
    SELECT folder, column_name, n_baseline, n_recent, psi, {SEVERITY} AS severity, recent_fraud_rate,
           IF(max(psi) OVER (PARTITION BY folder) >= 0.25 OR {_LABEL_DRIFTED}, 'alert_sent', 'none') AS action_taken
    FROM drift LEFT JOIN rates USING (folder)"""
