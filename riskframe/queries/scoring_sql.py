"""DuckDB SQL equivalents of the queries in ``riskframe.queries.scoring``."""

from riskframe.queries.shared_sql import (
    REQUESTS_CTE,
    SCORED_PAYMENTS_CTE,
    ranking_metrics_sql,
    tree_scoring_ctes,
)

CHALLENGER_SCORES = f"""
    WITH RECURSIVE {SCORED_PAYMENTS_CTE} SELECT txn_id, score, prediction FROM scored WHERE bundle_name = 'Challenger'"""

CHALLENGER_EVALUATION = f"""
    WITH RECURSIVE {SCORED_PAYMENTS_CTE},
    quality AS ({ranking_metrics_sql("scored", "bundle_name")}),
    counts AS (
        SELECT max(cutoff) AS threshold_used,
               count(*) FILTER (label = 0 AND prediction = 0) AS tn,
               count(*) FILTER (label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (label = 1 AND prediction = 1) AS tp
        FROM scored WHERE bundle_name = 'Challenger')
    SELECT own.n_rows AS n_test, own.n_fraud AS n_fraud_test, counts.*,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (10 * fn + fp)::DOUBLE AS business_cost,
           own.avg_precision, own.roc_auc, rival.avg_precision AS champion_auprc,
           coalesce(own.avg_precision - rival.avg_precision >= 0.02, true)::INT AS beats_champion
    FROM counts, quality own, quality rival WHERE own.bundle_name = 'Challenger' AND rival.bundle_name = 'Champion'"""

PORTFOLIO_COMPARISON = f"""
    WITH RECURSIVE {SCORED_PAYMENTS_CTE},
    judged AS (SELECT * FROM scored WHERE label IN (0, 1)),
    sides AS (
        SELECT * FROM ({ranking_metrics_sql("judged", "portfolio_id, bundle_name")})
        JOIN (SELECT portfolio_id, bundle_name,
                     sum(10 * (label > prediction)::INT + (label < prediction)::INT)::DOUBLE AS cost
              FROM judged GROUP BY ALL) USING (portfolio_id, bundle_name)),
    disputes AS (
        SELECT portfolio_id, count(*) FILTER (flags = 1) AS n_disagree
        FROM (SELECT portfolio_id, txn_id, sum(prediction) AS flags FROM judged GROUP BY ALL) GROUP BY ALL)
    SELECT portfolio_id, own.n_rows, own.n_fraud, n_disagree, rival.cost AS champion_cost, own.cost AS challenger_cost,
           rival.avg_precision AS champion_auprc, own.avg_precision AS challenger_auprc,
           round(own.avg_precision - rival.avg_precision, 9) >= 0.02 AS beats_champion
    FROM sides own JOIN sides rival USING (portfolio_id) JOIN disputes USING (portfolio_id)
    WHERE own.bundle_name = 'Challenger' AND rival.bundle_name = 'Champion'"""

LEARNING_CURVES = f"""
    WITH RECURSIVE {SCORED_PAYMENTS_CTE},
    staged AS (
        SELECT bundle_name, tree_no + 1 AS n_trees, label,
               sum(leaf_value) OVER (PARTITION BY bundle_name, id ORDER BY tree_no) AS score
        FROM leaves JOIN labelled ON txn_id = id
        QUALIFY n_trees % 50 = 0 OR tree_no = max(tree_no) OVER (PARTITION BY bundle_name, id))
    SELECT bundle_name, n_trees, avg_precision FROM ({ranking_metrics_sql("staged", "bundle_name, n_trees")})"""

CHAMPION_ANSWERS = f"""
    WITH RECURSIVE {REQUESTS_CTE},
    vectors AS (SELECT [request_id, instance_no] AS id, features FROM instances),
    {tree_scoring_ctes("vectors")},
    answers AS (
        SELECT id[1] AS request_id, list(prediction ORDER BY id) AS predictions,
               list(round_even(score, 6) ORDER BY id) AS probabilities, max(cutoff) AS threshold,
               sum(prediction)::BIGINT AS n_flagged
        FROM model_scores WHERE bundle_name = 'Champion' GROUP BY ALL)
    SELECT request_id, verdict = 'ok' AS accepted, predictions, probabilities, threshold, n_flagged
    FROM requests LEFT JOIN answers USING (request_id)"""
