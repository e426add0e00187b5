"""DuckDB SQL equivalents of the queries in ``riskframe.queries.exploration``."""

from riskframe.queries.shared_sql import (
    DATA_COLUMN_LIST,
    PAYMENTS_CTE,
    SCORED_PAYMENTS_CTE,
    ranking_metrics_sql,
    cells,
)
from riskframe.schema import PCA_COMPONENTS, DATA_COLUMNS, FEATURES

TABLE_PROFILE = f"""
    WITH {PAYMENTS_CTE},
    whole AS (SELECT count(*) AS n_rows, count(*) - count(DISTINCT row({DATA_COLUMN_LIST})) AS n_duplicates FROM payments)
    SELECT feature AS column_name, (place + 1)::INT AS position_no, IF(feature = 'label', 'int', 'double') AS data_type,
           count(*) - count(x) AS n_missing, n_rows, n_duplicates, n_duplicates / greatest(n_rows, 1) AS duplicate_share
    FROM ({cells("payments", DATA_COLUMNS)}), whole GROUP BY ALL"""

CLASS_DISTRIBUTION = """
    WITH whole AS (
        SELECT count(*) AS n, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1 FROM transactions)
    SELECT label, n_rows, n_rows / n AS share, n1 / nullif(n0 + n1, 0) AS fraud_rate, n0 / nullif(n1, 0) AS class_ratio
    FROM (SELECT label, count(*) AS n_rows FROM transactions WHERE label IS NOT NULL GROUP BY label), whole"""

TIME_SPANS = f"""
    WITH {PAYMENTS_CTE}
    SELECT portfolio_id, count(time_s) AS n_timed, min(time_s) AS min_time_s, max(time_s) AS max_time_s,
           max(time_s) / 3600 AS span_hours, max(time_s) / 86400 AS span_days
    FROM payments GROUP BY portfolio_id"""

HOURLY_FRAUD_RATES = f"""
    WITH {PAYMENTS_CTE}
    SELECT floor(time_s / 3600)::BIGINT AS elapsed_hour, count(*) AS n_rows, sum(label)::BIGINT AS n_fraud,
           avg(label) AS fraud_rate, (SELECT avg(label) FROM labelled) AS overall_rate
    FROM labelled WHERE time_s IS NOT NULL GROUP BY elapsed_hour"""

AMOUNT_BUCKET_FRAUD_RATES = f"""
    WITH {PAYMENTS_CTE},
    buckets (bucket_no, bucket_name, low, high) AS (VALUES
        (1, '0-10', 0, 10), (2, '10-50', 10, 50), (3, '50-100', 50, 100), (4, '100-500', 100, 500),
        (5, '500-1k', 500, 1000), (6, '1k+', 1000, 'inf'::DOUBLE))
    SELECT bucket_no, bucket_name, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_fraud,
           avg(label) AS fraud_rate
    FROM buckets LEFT JOIN labelled ON amount > low AND amount <= high GROUP BY ALL"""

_QUARTILES = "quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS q2, quantile_cont(amount, 0.75) AS q3"

AMOUNTS_BY_CLASS = f"""
    WITH {PAYMENTS_CTE}
    SELECT label, count(*) AS n_values, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
           min(amount) AS min_amount, {_QUARTILES}, max(amount) AS max_amount
    FROM labelled WHERE amount IS NOT NULL GROUP BY label"""

AMOUNT_PERCENTILES = f"""
    WITH {PAYMENTS_CTE}
    SELECT unnest(['p50', 'p75', 'p90', 'p95', 'p99', 'p99.9', 'p100']) AS percentile_name,
           unnest(quantile_cont(amount, [0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0])) AS amount
    FROM payments"""

AMOUNT_BOXES = f"""
    WITH {PAYMENTS_CTE},
    boxes AS (
        SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
        FROM (SELECT label, {_QUARTILES} FROM labelled WHERE amount IS NOT NULL GROUP BY label))
    SELECT label, q1, q2, q3, least(min(amount) FILTER (amount >= low), q1) AS whisker_low,
           greatest(max(amount) FILTER (amount <= high), q3) AS whisker_high,
           count(*) FILTER (amount < low) AS n_below, count(*) FILTER (amount > high) AS n_above
    FROM labelled JOIN boxes USING (label) GROUP BY label, q1, q2, q3"""

_OUTLIER_LIMIT = (
    "(SELECT round(10 * quantile_cont(amount, 0.75), 9) AS outlier_limit FROM payments)"
)

AMOUNT_OUTLIER_RATES = f"""
    WITH {PAYMENTS_CTE}
    SELECT portfolio_id, outlier_limit, count(*) AS n_rows, count(*) FILTER (amount > outlier_limit) AS n_outliers,
           n_outliers / n_rows AS outlier_rate
    FROM payments, {_OUTLIER_LIMIT} GROUP BY portfolio_id, outlier_limit"""

SCALER_COMPARISON = f"""
    WITH {PAYMENTS_CTE},
    scaled AS (
        SELECT amount, (amount - q2) / coalesce(nullif(q3 - q1, 0), 1) AS robust,
               (amount - center) / coalesce(nullif(deviation, 0), 1) AS standard
        FROM payments, (SELECT {_QUARTILES}, avg(amount) AS center, stddev_pop(amount) AS deviation FROM payments))
    SELECT 'raw' AS scaler, min(amount) AS min_value, max(amount) AS max_value, stddev_samp(amount) AS std_value
    FROM scaled
    UNION ALL SELECT 'robust', min(robust), max(robust), stddev_pop(robust) FROM scaled
    UNION ALL SELECT 'standard', min(standard), max(standard), stddev_pop(standard) FROM scaled"""

FEATURE_RANGES = f"""
    WITH {PAYMENTS_CTE}
    SELECT feature, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, max(abs(x)) AS abs_max, min(min(x)) OVER () AS global_min,
           max(max(x)) OVER () AS global_max
    FROM ({cells("payments", PCA_COMPONENTS)}) GROUP BY feature"""

_RANKED_FEATURES_CTE = f"""
    {PAYMENTS_CTE},
    points AS ({cells("labelled", (*FEATURES, "time_s", "label"), "txn_id, label")}),
    ranked AS (
        SELECT feature, n_pairs, correlation,
               (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, place))::INT AS rank_no
        FROM (SELECT feature, place, count(x) AS n_pairs, nullif(corr(x, label), 'nan') AS correlation
              FROM points WHERE feature != 'label' GROUP BY ALL))"""

LABEL_CORRELATIONS = f"WITH {_RANKED_FEATURES_CTE} SELECT * FROM ranked"

CORRELATION_MATRIX = f"""
    WITH {_RANKED_FEATURES_CTE},
    chosen AS (
        SELECT txn_id, feature, x, coalesce(rank_no, 11) AS rank_no FROM points LEFT JOIN ranked USING (feature)
        WHERE feature = 'label' OR ranked.rank_no <= 10)
    SELECT a.rank_no AS row_no, b.rank_no AS col_no, a.feature AS row_name, b.feature AS col_name,
           nullif(corr(a.x, b.x), 'nan') AS correlation
    FROM chosen a JOIN chosen b ON a.txn_id = b.txn_id AND b.rank_no <= a.rank_no GROUP BY ALL"""

CLASS_HISTOGRAMS = f"""
    WITH {PAYMENTS_CTE},
    points AS (
        SELECT * FROM (
            SELECT label, unnest(['time', 'capped_amount', 'log_amount']) AS measure, unnest([60, 80, 60]) AS bins,
                   unnest([time_s, IF(amount > 2000, 2000, amount), CASE WHEN amount > -1 THEN ln(1 + amount) END]) AS x
            FROM labelled)
        WHERE x IS NOT NULL),
    axes AS (
        SELECT measure, label, bins, count(*) AS total, min(x) - 0.5 * (min(x) = max(x))::INT AS low,
               max(x) + 0.5 * (min(x) = max(x))::INT AS high
        FROM points GROUP BY ALL),
    hits AS (
        SELECT measure, label, least(floor((x - low) * bins / (high - low)), bins - 1) AS bin_no, count(*) AS n
        FROM points JOIN axes USING (measure, label, bins) GROUP BY ALL)
    SELECT measure, label, bin_no::INT AS bin_no, low + bin_no * width AS bin_start, width AS bin_width,
           coalesce(n, 0) AS n_values, n_values / (total * width) AS density
    FROM (SELECT *, (high - low) / bins AS width, unnest(range(bins)) AS bin_no FROM axes)
    LEFT JOIN hits USING (measure, label, bin_no)"""

CLASS_CONTRAST = f"""
    WITH {_RANKED_FEATURES_CTE},
    axes AS (
        SELECT feature, round(quantile_cont(x, 0.01), 9) AS low, round(quantile_cont(x, 0.99), 9) AS high
        FROM points JOIN ranked USING (feature) WHERE rank_no <= 8 GROUP BY feature HAVING low < high),
    hits AS (
        SELECT feature, label, count(*) AS n,
               least(floor((least(greatest(x, low), high) - low) * 49 / (high - low)), 48) AS bin_no
        FROM points JOIN axes USING (feature) WHERE x IS NOT NULL GROUP BY ALL),
    grid AS (SELECT * FROM axes, range(2) AS labels (label), range(49) AS bins (bin_no))
    SELECT feature, label::INT AS label, bin_no::INT AS bin_no, low AS range_low, high AS range_high,
           coalesce(n, 0) AS n_values,
           coalesce(n, 0) / (sum(n) OVER (PARTITION BY feature, label) * (high - low) / 49) AS density
    FROM grid LEFT JOIN hits USING (feature, label, bin_no)"""

AUDITED_ASSUMPTIONS = f"""
    WITH RECURSIVE {SCORED_PAYMENTS_CTE},
    seen AS (
        SELECT (SELECT avg(label) FROM labelled) AS rate,
               (SELECT sum(1 - label) / nullif(sum(label), 0) FROM labelled) AS ratio,
               (SELECT max(abs(x)) FROM ({cells("payments", PCA_COMPONENTS)})) AS magnitude,
               (SELECT count(*) - count(x) FROM ({cells("payments", DATA_COLUMNS)})) AS missing_cells,
               (SELECT count(*) FROM payments) AS n_rows,
               (SELECT count(*) FROM payments WHERE amount > {_OUTLIER_LIMIT}) AS outliers,
               (SELECT abs(nullif(corr(time_s, label), 'nan')) FROM labelled) AS signal,
               (SELECT avg_precision FROM ({ranking_metrics_sql("scored", "bundle_name")}) WHERE bundle_name = 'Challenger') AS area)
    SELECT assumption, observed::DOUBLE AS observed, coalesce(holds, false) AS holds
    FROM seen, LATERAL (VALUES
        ('fraud_rate', rate, abs(rate - 0.0017) < 0.001), ('class_ratio', ratio, abs(ratio - 578) < 50),
        ('feature_range', magnitude, magnitude < 50), ('no_nulls', missing_cells, missing_cells = 0),
        ('row_count', n_rows, n_rows > 200000), ('amount_outliers', outliers, outliers > 100),
        ('time_signal', signal, signal < 0.05), ('model_auprc', area, area BETWEEN 0.75 AND 0.95)
    ) AS audited (assumption, observed, holds)"""
