"""DuckDB SQL equivalents of the queries in ``riskframe.queries.intake``."""

from riskframe.queries.shared_sql import (
    DATA_COLUMN_LIST,
    PAYMENTS_CTE,
    REQUESTS_CTE,
    UPLOADS_CTE,
    csv_fields_sql,
    number,
)
from riskframe.schema import PCA_COMPONENTS, FEATURES, FILE_HEADER

_LINES_CTE = f"""
    {UPLOADS_CTE},
    split_lines AS (
        SELECT *, {csv_fields_sql("entry")} AS fields
        FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS entry FROM files)
        WHERE line_no > 0),
    bound AS (
        SELECT *, [{number("cell")} FOR cell IN named] AS parsed
        FROM (SELECT *, [fields[list_position(header, name)] FOR name IN {list(FILE_HEADER.values())}] AS named
              FROM split_lines))"""

INGESTED_LINES = f"""
    WITH {_LINES_CTE},
    judged AS (
        SELECT *, CASE WHEN len(fields) != len(header) THEN 'field_count'
                       WHEN len([i FOR i IN range(1, 32) IF parsed[i] IS NULL AND named[i] NOT IN ('', 'NaN')]) > 0
                       THEN 'not_numeric'
                       WHEN parsed[31] NOT IN (0, 1) THEN 'bad_label' END AS problem
        FROM bound)
    SELECT file_id, line_no, IF(problem IS NULL, parsed[1], NULL) AS time_s,
           IF(problem IS NULL, parsed[2:30], NULL) AS features, IF(problem IS NULL, parsed[31], NULL)::INT AS label,
           problem
    FROM judged"""

NEWEST_FILE_LINES = f"""
    WITH {_LINES_CTE}
    SELECT folder, file_id, file_rank::INT AS file_rank, line_no, parsed[2:30] AS features, parsed[31] AS class_value
    FROM bound WHERE file_rank <= 5 AND len(fields) = len(header)"""

INFERRED_COLUMNS = f"""
    WITH {_LINES_CTE},
    kept AS (SELECT * FROM split_lines WHERE len(fields) = len(header)),
    sizes AS (SELECT folder, count(*) AS n_kept FROM kept GROUP BY ALL),
    named AS (SELECT DISTINCT folder, unnest(header) AS column_name FROM files),
    cells AS (
        SELECT folder, column_name, fields[list_position(header, column_name)] AS cell
        FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM kept) WHERE cell NOT IN ('', 'NaN')),
    judged AS (
        SELECT *, {number("cell")} AS amount,
               regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL AS is_whole,
               strftime(try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = cell AS is_instant
        FROM cells)
    SELECT folder, column_name,
           CASE count(cell) WHEN 0 THEN 'double' WHEN count(*) FILTER (is_whole) THEN 'bigint'
                WHEN count(amount) THEN 'double' WHEN count(*) FILTER (is_instant) THEN 'timestamp'
                ELSE 'string' END AS data_type,
           coalesce(max(n_kept), 0) AS n_rows, n_rows - count(cell) AS n_missing,
           count(cell) - count(amount) AS n_not_numeric,
           IF(n_not_numeric = 0, min(amount), NULL) AS min_number,
           IF(n_not_numeric = 0, max(amount), NULL) AS max_number,
           IF(n_not_numeric > 0, min(cell), NULL) AS min_text, IF(n_not_numeric > 0, max(cell), NULL) AS max_text
    FROM named LEFT JOIN judged USING (folder, column_name) LEFT JOIN sizes USING (folder)
    GROUP BY folder, column_name"""

HEADER_CHECKS = f"""
    WITH {UPLOADS_CTE}
    SELECT file_id, len(header)::INT AS n_columns, greatest(len(lines) - 1, 0) AS n_lines,
           list_sort([name FOR name IN {list(FILE_HEADER.values())}
                      IF name != 'Time' AND NOT list_contains(header, name)]) AS missing_columns,
           IF(len(missing_columns) = 0, 'PASS', 'ERROR') AS status
    FROM files"""

_QUALITY_AGGREGATES = f"""
    count(*) AS n_rows,
    count(*) FILTER (label NOT IN (0, 1)) AS odd_labels,
    avg(label) AS fraud_rate,
    least(sum(label), count(*) FILTER (label = 0)) AS smaller_class,
    {" + ".join(f"count(*) - count({column})" for column in (*FEATURES, "label"))} AS missing_cells,
    greatest({", ".join(f"max(abs({column}))" for column in PCA_COMPONENTS)}) AS magnitude,
    count(*) FILTER (amount < 0) AS negative_amounts,
    (count(*) - count(DISTINCT row({DATA_COLUMN_LIST}))) / greatest(count(*), 1) AS duplicate_rate,
    {" + ".join(f"(count(DISTINCT {column}) < 2)::INT" for column in PCA_COMPONENTS)} AS constants"""

# Omits the free-text messages.
QUALITY_CHECKS = f"""
    WITH {PAYMENTS_CTE}, seen AS (SELECT {_QUALITY_AGGREGATES} FROM payments)
    SELECT check_name, IF(passes, 'PASS', severity) AS status, observed::DOUBLE AS observed
    FROM seen, LATERAL (VALUES
        ('required_columns', 'ERROR', 0, true),
        ('min_row_count', 'ERROR', n_rows, n_rows >= 10000),
        ('binary_target', 'ERROR', odd_labels, odd_labels = 0),
        ('fraud_rate_range', 'WARN', fraud_rate, fraud_rate BETWEEN 0.0005 AND 0.05),
        ('both_classes_present', 'ERROR', smaller_class, smaller_class > 0),
        ('no_feature_nulls', 'ERROR', missing_cells, missing_cells = 0),
        ('feature_range_v_columns', 'WARN', magnitude, magnitude <= 150),
        ('amount_non_negative', 'ERROR', negative_amounts, negative_amounts = 0),
        ('duplicate_rate', 'WARN', duplicate_rate, duplicate_rate <= 0.01),
        ('no_constant_features', 'ERROR', constants, constants = 0)
    ) AS checks (check_name, severity, observed, passes)"""

PORTFOLIO_FINDINGS = f"""
    WITH {PAYMENTS_CTE}, seen AS (SELECT portfolio_id, {_QUALITY_AGGREGATES} FROM payments GROUP BY portfolio_id)
    SELECT portfolio_id, n_rows, fraud_rate,
           [name FOR name IN [
               IF(n_rows < 10000, 'min_row_count', NULL), IF(odd_labels > 0, 'binary_target', NULL),
               IF(smaller_class > 0, NULL, 'both_classes_present'), IF(missing_cells > 0, 'no_feature_nulls', NULL),
               IF(negative_amounts > 0, 'amount_non_negative', NULL), IF(constants > 0, 'no_constant_features', NULL)
           ] IF name IS NOT NULL] AS errors,
           [name FOR name IN [
               IF(fraud_rate BETWEEN 0.0005 AND 0.05, NULL, 'fraud_rate_range'),
               IF(magnitude <= 150, NULL, 'feature_range_v_columns'), IF(duplicate_rate > 0.01, 'duplicate_rate', NULL)
           ] IF name IS NOT NULL] AS warnings,
           (len(errors) = 0)::INT AS validation_passed
    FROM seen"""

REQUEST_VERDICTS = f"""
    WITH {REQUESTS_CTE}
    SELECT request_id, endpoint, verdict, IF(verdict = 'ok', len(parsed), NULL) AS n_instances FROM requests"""

CSV_INSTANCES = f"""
    WITH {REQUESTS_CTE} SELECT request_id, instance_no, features FROM instances WHERE content_type = 'text/csv'"""

JSON_INSTANCES = f"""
    WITH {REQUESTS_CTE} SELECT request_id, instance_no, features FROM instances WHERE content_type = 'application/json'"""
