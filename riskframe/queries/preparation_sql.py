"""DuckDB SQL equivalents of the queries in ``riskframe.queries.preparation``."""

from riskframe.queries.shared_sql import DATA_COLUMN_LIST, FEATURE_LIST, PAYMENTS_CTE

_ROBUST_AMOUNT = """
    (amount - quantile_cont(amount, 0.5) OVER ())
    / coalesce(nullif(quantile_cont(amount, 0.75) OVER () - quantile_cont(amount, 0.25) OVER (), 0), 1)"""

_DEDUPLICATED_CTE = f"""
    {PAYMENTS_CTE},
    kept AS (SELECT * FROM labelled QUALIFY txn_id = min(txn_id) OVER (PARTITION BY {DATA_COLUMN_LIST}))"""

DISTINCT_PAYMENTS = f"""
    WITH {PAYMENTS_CTE}
    SELECT txn_id, portfolio_id, time_s, amount, label, count(*) OVER copies AS n_copies
    FROM payments WINDOW copies AS (PARTITION BY {DATA_COLUMN_LIST}) QUALIFY txn_id = min(txn_id) OVER copies"""

# Omits the split column, which is assigned randomly.
PREPARED_PAYMENTS = f"WITH {_DEDUPLICATED_CTE} SELECT txn_id, label, {_ROBUST_AMOUNT} AS scaled_amount FROM kept"

SPLIT_SIZES = f"""
    WITH {_DEDUPLICATED_CTE},
    sizes AS (
        SELECT n, f, (3 * n + 9) // 10 AS held,
               held * f // n + (held * f % n > held * (n - f) % n)::INT AS held_f,
               (held + 1) // 2 AS tested,
               tested * held_f // held + (tested * held_f % held > tested * (held - held_f) % held)::INT AS tested_f
        FROM (SELECT count(*) AS n, count(*) FILTER (label = 1) AS f FROM kept))
    SELECT split, n_rows, n_fraud, n_fraud / nullif(n_rows, 0) AS fraud_rate
    FROM sizes, LATERAL (VALUES
        ('train', n - held, f - held_f), ('val', held - tested, held_f - tested_f), ('test', tested, tested_f),
        ('all', n, f)
    ) AS splits (split, n_rows, n_fraud)"""

SCALED_AMOUNTS = f"""
    WITH {PAYMENTS_CTE}
    SELECT txn_id, {_ROBUST_AMOUNT} AS robust_amount,
           (amount - avg(amount) OVER ()) / coalesce(nullif(stddev_pop(amount) OVER (), 0), 1) AS standard_amount
    FROM payments"""

TAIL_TRANSFORMED_AMOUNTS = f"""
    WITH {PAYMENTS_CTE},
    ends AS (SELECT quantile_cont(amount, 0.01) AS low, quantile_cont(amount, 0.99) AS high FROM payments)
    SELECT txn_id, IF(amount > 2000, 2000, amount) AS capped_amount,
           CASE WHEN amount < low THEN low WHEN amount > high THEN high ELSE amount END AS clipped_amount,
           CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
    FROM payments, ends"""

WEIGHTED_VECTORS = f"""
    WITH {PAYMENTS_CTE}
    SELECT txn_id, [{FEATURE_LIST}] AS features, label,
           IF(label = 1, sum(1 - label) OVER () / greatest(sum(label) OVER (), 1), 1) AS ratio_weight,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight
    FROM labelled"""

EXPLANATION_SAMPLES = f"""
    WITH {PAYMENTS_CTE},
    mixed AS (
        SELECT * FROM labelled
        QUALIFY row_number() OVER (PARTITION BY label ORDER BY time_s NULLS LAST, txn_id) <= IF(label = 1, 200, 800))
    SELECT 'first_rows' AS sample_name, txn_id, label,
           (row_number() OVER (ORDER BY time_s NULLS LAST, txn_id))::INT AS position_no
    FROM labelled QUALIFY position_no <= 2000
    UNION ALL
    SELECT 'by_class', txn_id, label, (row_number() OVER (ORDER BY label DESC, time_s NULLS LAST, txn_id))::INT
    FROM mixed"""
