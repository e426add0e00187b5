"""Validate the training workflow's assumptions about its data and model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal
from riskframe.functions.numeric import pearson, present
from riskframe.operators.profile import compute_outlier_threshold
from riskframe.schema import PCA_COMPONENTS, DATA_COLUMNS

# SQL predicate that the observed value must satisfy, keyed by assumption name.
EXPECTATIONS = {
    "fraud_rate": "abs(observed - 0.0017D) < 0.001D",
    "class_ratio": "abs(observed - 578) < 50",
    "feature_range": "observed < 50",
    "no_nulls": "observed = 0",
    "row_count": "observed > 200000",
    "amount_outliers": "observed > 100",
    "time_signal": "observed < 0.05D",
    "model_auprc": "observed BETWEEN 0.75D AND 0.95D",
}


def validate_assumptions(
    payments: DataFrame,
    model_auprc: float | None,
    expectations: Mapping[str, str] = EXPECTATIONS,
) -> DataFrame:
    """Return one row per assumption with its observed value and whether it holds. Undefined values fail the check."""
    cleaned = payments.selectExpr(
        *(f"{present(column)} AS {column}" for column in DATA_COLUMNS)
    ).selectExpr(
        "*",
        "IF(label IN (0, 1), time_s, NULL) AS paired_time",
        "IF(label IN (0, 1) AND time_s IS NOT NULL, label, NULL) AS paired_label",
    )
    metric_exprs = {
        "fraud_rate": "try_divide(count_if(label = 1), count_if(label IN (0, 1)))",
        "class_ratio": "try_divide(count_if(label = 0), count_if(label = 1))",
        "feature_range": f"max(greatest({', '.join(f'abs({column})' for column in PCA_COMPONENTS)}))",
        "no_nulls": f"coalesce(sum({' + '.join(f'INT({column} IS NULL)' for column in DATA_COLUMNS)}), 0)",
        "row_count": "count(*)",
        "amount_outliers": f"count_if(amount > {double_literal(compute_outlier_threshold(payments))})",
        "time_signal": f"abs({pearson('paired_time', 'paired_label')})",
        "model_auprc": double_literal(model_auprc),
    }
    map_entries = ", ".join(
        f"'{name}', DOUBLE({metric_exprs[name]})" for name in expectations
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {predicate}" for name, predicate in expectations.items()
    )
    return (
        cleaned.selectExpr(f"map({map_entries}) AS observations", "count(*) AS n_rows")
        .selectExpr("explode(observations) AS (assumption, observed)")
        .selectExpr("*", f"CASE assumption {when_clauses} END IS TRUE AS holds")
    )
