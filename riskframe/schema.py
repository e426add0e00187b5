"""Shared column names, constants and input table schemas."""

PCA_COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
FEATURES = (*PCA_COMPONENTS, "amount")

# Deduplication key: transactions that match on all of these columns are duplicates. ID columns are not compared.
DATA_COLUMNS = ("time_s", *FEATURES, "label")
ID_COLUMNS = (
    "txn_id",
    "capture_id",
    "portfolio_id",
    "request_id",
    "file_id",
    "line_no",
    "row_no",
    "instance_no",
)

# Maps each data column to its header name in uploaded files.
FILE_HEADER = {
    "time_s": "Time",
    **{name: name.upper() for name in PCA_COMPONENTS},
    "amount": "Amount",
    "label": "Class",
}

# Endpoint variants: the production model and the candidate under evaluation.
CHAMPION = "Champion"
CHALLENGER = "Challenger"

FEATURES_DDL = ", ".join(f"{name} DOUBLE" for name in FEATURES)

TABLE_SCHEMAS = {
    "transactions": f"txn_id BIGINT, portfolio_id BIGINT, time_s DOUBLE, {FEATURES_DDL}, label INT",
    "recent_transactions": (
        "capture_id BIGINT, portfolio_id BIGINT, variant_name STRING, captured_at TIMESTAMP, "
        f"file_name STRING, file_modified_at TIMESTAMP, {FEATURES_DDL}, label INT"
    ),
    "csv_files": "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP, csv_text STRING",
    "holdout_scores": "run_id BIGINT, group_id BIGINT, split STRING, fold INT, label INT, score DOUBLE",
    "model_bundles": (
        "bundle_name STRING, threshold DOUBLE, amount_center DOUBLE, amount_scale DOUBLE, "
        "nodes ARRAY<STRUCT<tree_no: INT, node_no: INT, feature_no: INT, split_at: DOUBLE, left_no: INT, "
        "right_no: INT, missing_left: BOOLEAN, leaf_value: DOUBLE, cover: DOUBLE>>"
    ),
    "model_versions": (
        "model_id BIGINT, group_id BIGINT, version_no BIGINT, created_at TIMESTAMP, status STRING, approval STRING, "
        "evaluation_json STRING, training_json STRING"
    ),
    "approval_decisions": (
        "decision_id BIGINT, model_id BIGINT, decided_at TIMESTAMP, command STRING, new_approval STRING, "
        "forced BOOLEAN, approver STRING, reason STRING"
    ),
    "deploy_requests": (
        "deploy_id BIGINT, requested_at TIMESTAMP, endpoint STRING, group_id BIGINT, pinned_model_id BIGINT, "
        "allow_pending BOOLEAN, canary_pct INT, serving_model_id BIGINT"
    ),
    "scoring_requests": "request_id BIGINT, received_at TIMESTAMP, endpoint STRING, content_type STRING, body STRING",
    "invocations": (
        "invocation_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, endpoint STRING, variant_name STRING, "
        "latency_us DOUBLE, errors_4xx INT, errors_5xx INT"
    ),
    "metric_points": (
        "project STRING, metric_namespace STRING, metric_name STRING, metric_value DOUBLE, "
        "ts TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "lifecycle_events": "event_id BIGINT, received_at TIMESTAMP, payload STRING",
}
