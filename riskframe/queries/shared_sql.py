"""DuckDB SQL fragments shared by the query modules."""

from riskframe.schema import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
DATA_COLUMN_LIST = f"time_s, {FEATURE_LIST}, label"

SEVERITY = (
    "CASE WHEN psi < 0.10 THEN 'OK' WHEN psi < 0.25 THEN 'MODERATE' ELSE 'HIGH' END"
)


def is_present_sql(column: str) -> str:
    """Build a predicate that checks a double is neither null nor NaN.

    Avoids ``isnan`` because DuckDB may evaluate it from Parquet statistics, which omit NaN.
    """
    return f"{column}::VARCHAR NOT LIKE '%nan'"


def nan_to_null_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build a query that replaces NaN with null in the given columns."""
    replacements = ", ".join(
        f"CASE WHEN {is_present_sql(column)} THEN {column} END AS {column}"
        for column in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def cells(table: str, columns: tuple[str, ...], id_cols: str = "0 AS grp") -> str:
    """Build a query that unpivots columns into rows of name (``feature``), 0-based index (``place``) and value (``x``)."""
    return f"""
        SELECT {id_cols}, unnest({list(columns)}) AS feature, unnest(range({len(columns)})) AS place,
               unnest([{", ".join(columns)}]) AS x
        FROM {table}"""


def number(text_expr: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null if it is not one."""
    return rf"""
        CASE WHEN regexp_full_match({text_expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST({text_expr} AS DOUBLE)) THEN TRY_CAST({text_expr} AS DOUBLE) END"""


def non_blank_lines_sql(text_expr: str) -> str:
    """Build an expression that splits a string into its non-blank lines."""
    return rf"[line FOR line IN regexp_split_to_array({text_expr}, '\r?\n') IF regexp_matches(line, '[^ \t]')]"


def threshold_counts_sql(scores_table: str, group_cols: str) -> str:
    """Build a query for the confusion matrix counts per group, using each distinct score as a threshold."""
    return f"""
        SELECT *, positives - tp AS fn, negatives - fp AS tn FROM (
            SELECT *,
                   (sum(pos) OVER (PARTITION BY {group_cols} ORDER BY threshold DESC))::BIGINT AS tp,
                   (sum(neg) OVER (PARTITION BY {group_cols} ORDER BY threshold DESC))::BIGINT AS fp,
                   (sum(pos) OVER (PARTITION BY {group_cols}))::BIGINT AS positives,
                   (sum(neg) OVER (PARTITION BY {group_cols}))::BIGINT AS negatives
            FROM (SELECT {group_cols}, score AS threshold, count(*) FILTER (label = 1) AS pos,
                         count(*) FILTER (label = 0) AS neg
                  FROM {scores_table} WHERE label IN (0, 1) AND {is_present_sql("score")} GROUP BY ALL))"""


def ranking_metrics_sql(scores_table: str, group_cols: str) -> str:
    """Build a query for average precision and ROC AUC per group."""
    return f"""
        SELECT {group_cols}, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS n_fraud,
               sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) AS avg_precision,
               sum(pos * (tn + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
        FROM ({threshold_counts_sql(scores_table, group_cols)}) GROUP BY ALL"""


PAYMENTS_CTE = f"""
    payments AS ({nan_to_null_sql("transactions", ("time_s", *FEATURES))}),
    labelled AS (SELECT * FROM payments WHERE label IN (0, 1))"""


def tree_scoring_ctes(input_table: str) -> str:
    """Build the ``leaves`` and ``model_scores`` CTEs for a WITH RECURSIVE clause.

    ``input_table`` must have an ``id`` column and unscaled ``features``.
    """
    return f"""
        nodes AS (SELECT bundle_name, amount_center, amount_scale, unnest(nodes, recursive := true) FROM model_bundles),
        walk AS (
            SELECT id, bundle_name, tree_no, node_no FROM {input_table}, nodes WHERE node_no = 0
            UNION ALL
            SELECT id, bundle_name, tree_no,
                   IF(coalesce(IF(feature_no = 28, (features[29] - amount_center) / amount_scale,
                                  features[feature_no + 1]) < split_at, missing_left), left_no, right_no)
            FROM walk JOIN nodes USING (bundle_name, tree_no, node_no) JOIN {input_table} USING (id)
            WHERE feature_no >= 0),
        leaves AS (
            SELECT id, bundle_name, tree_no, leaf_value
            FROM walk JOIN nodes USING (bundle_name, tree_no, node_no) WHERE feature_no < 0),
        model_scores AS (
            SELECT id, bundle_name, score, coalesce(threshold, 0.5) AS cutoff, (score >= cutoff)::INT AS prediction
            FROM (SELECT id, bundle_name, 1 / (1 + exp(-sum(leaf_value))) AS score FROM leaves GROUP BY ALL)
            JOIN model_bundles USING (bundle_name))"""


SCORED_PAYMENTS_CTE = f"""
    {PAYMENTS_CTE},
    vectors AS (SELECT txn_id AS id, [{FEATURE_LIST}] AS features FROM payments),
    {tree_scoring_ctes("vectors")},
    scored AS (SELECT txn_id, portfolio_id, label, model_scores.* FROM model_scores JOIN payments ON txn_id = id)"""

REQUESTS_CTE = f"""
    bodies AS (
        SELECT *, IF(json_type(document) = 'OBJECT', document -> '$.instances', document) AS payload
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM scoring_requests)),
    texts AS (
        SELECT request_id, received_at, endpoint, content_type,
               CASE WHEN content_type = 'text/csv'
                    THEN [[trim(cell, ' ' || chr(9)) FOR cell IN string_split(entry, ',')]
                          FOR entry IN {non_blank_lines_sql("body")}]
                    WHEN json_type(payload) IS DISTINCT FROM 'ARRAY' THEN NULL
                    WHEN list_distinct(json_type(payload, '$[*]')) = ['ARRAY']
                    THEN [json_extract_string(entry, '$[*]') FOR entry IN json_extract(payload, '$[*]')]
                    ELSE [json_extract_string(payload, '$[*]')] END AS entries
        FROM bodies),
    requests AS (
        SELECT *, CASE WHEN coalesce(content_type, '') NOT IN ('text/csv', 'application/json') THEN 'content_type'
                       WHEN parsed IS NULL OR len([1 FOR x IN flatten(parsed) IF x IS NULL]) > 0 THEN 'malformed'
                       WHEN list_distinct([len(entry) FOR entry IN parsed]) != [29] THEN 'width'
                       ELSE 'ok' END AS verdict
        FROM (SELECT *, [[{number("cell")} FOR cell IN entry] FOR entry IN entries] AS parsed FROM texts)),
    instances AS (
        SELECT request_id, endpoint, content_type, generate_subscripts(parsed, 1)::INT AS instance_no,
               unnest(parsed) AS features
        FROM requests WHERE verdict = 'ok')"""


def csv_fields_sql(line_expr: str) -> str:
    """Build an expression that splits a CSV line into fields, stripping surrounding whitespace and quotes."""
    cleaned_field = (
        r"""regexp_replace(trim(cell, ' ' || chr(9)), '(?s)^"(.*)"$', '\1')"""
    )
    return f"[{cleaned_field} FOR cell IN string_split({line_expr}, ',')]"


UPLOADS_CTE = f"""
    files AS (
        SELECT *, coalesce({csv_fields_sql("lines[1]")}, []) AS header
        FROM (SELECT file_id, folder, {non_blank_lines_sql("regexp_replace(csv_text, '^' || chr(65279), '')")} AS lines,
                     row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name, file_id) AS file_rank
              FROM csv_files WHERE lower(file_name) LIKE '%.csv'))"""
