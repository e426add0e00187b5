"""Descriptive statistics of the payments table: shape, class balance, time, amounts and feature ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR
from riskframe.functions.literals import double_literal, text
from riskframe.functions.numeric import COMPARISON_DECIMALS, round_for_ranking, present
from riskframe.operators.aggregates import aggregate, unpivot_columns, merge_by_group
from riskframe.operators.prepare import (
    count_classes,
    count_duplicates,
    data_columns,
    filter_labelled,
)
from riskframe.operators.quantiles import (
    compute_class_quantiles,
    compute_column_quantiles,
    compute_quantiles,
)
from riskframe.schema import PCA_COMPONENTS, FEATURES
from riskframe.sources.local import create_local_dataframe, collect_single_row

UPPER_PERCENTILES = (50, 75, 90, 95, 99, 99.9, 100)

# Percentiles used for scaling, clipping and drift bins.
WORKING_PERCENTILES = (1, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 99)

# Maps each bucket name to its exclusive lower bound. The next bucket's bound is its inclusive upper bound.
AMOUNT_BUCKETS = {
    "0-10": 0,
    "10-50": 10,
    "50-100": 50,
    "100-500": 100,
    "500-1k": 500,
    "1k+": 1000,
}

_QUARTILES = (0.25, 0.5, 0.75)


def table_profile(payments: DataFrame) -> DataFrame:
    """Return each data column's type and missing value count, along with the table's row and duplicate counts."""
    dtypes = dict(payments.dtypes)
    column_structs = ", ".join(
        f"struct({text(column)} AS column_name, {position} AS position_no, {text(dtypes[column])} AS data_type, "
        f"count(*) - count({present(column)}) AS n_missing)"
        for position, column in enumerate(data_columns(payments), start=1)
    )
    column_stats_df = payments.selectExpr(
        f"array({column_structs}) AS lines", "count(*) AS n_rows"
    )
    return merge_by_group(
        [column_stats_df, count_duplicates(payments)], by=()
    ).selectExpr(
        "inline(lines)",
        "n_rows",
        "n_duplicates",
        "n_duplicates / greatest(n_rows, 1) AS duplicate_share",
    )


def class_distribution(payments: DataFrame) -> DataFrame:
    """Return the row count and share of each label value, with the fraud rate and the legitimate-to-fraud ratio."""
    n_total, n_legitimate, n_fraud = collect_single_row(
        payments.selectExpr("count(*)", "count_if(label = 0)", "count_if(label = 1)")
    )
    return aggregate(
        payments.filter("label IS NOT NULL"), ["label"], "count(*) AS n_rows"
    ).selectExpr(
        "*",
        f"try_divide(n_rows, {n_total}) AS share",
        f"try_divide({n_fraud}, {n_legitimate + n_fraud}) AS fraud_rate",
        f"try_divide({n_legitimate}, {n_fraud}) AS class_ratio",
    )


def time_span(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the elapsed time range. The span is measured from the start of the extract, not from the first row."""
    time_expr = present("time_s")
    return aggregate(
        payments,
        by,
        f"count({time_expr}) AS n_timed",
        f"min({time_expr}) AS min_time_s",
        f"max({time_expr}) AS max_time_s",
        f"max({time_expr}) / {SECONDS_PER_HOUR} AS span_hours",
        f"max({time_expr}) / {SECONDS_PER_DAY} AS span_days",
    )


def fraud_rate_by_time(
    payments: DataFrame, seconds: int = SECONDS_PER_HOUR, name: str = "elapsed_hour"
) -> DataFrame:
    """Compute the fraud rate per tumbling window of elapsed time, along with the rate over all labelled payments."""
    n_legitimate, n_fraud = count_classes(payments)
    windowed_df = filter_labelled(payments).selectExpr(
        f"floor({present('time_s')} / {seconds}) AS {name}", "label"
    )
    return aggregate(
        windowed_df.filter(f"{name} IS NOT NULL"),
        [name],
        "count(*) AS n_rows",
        "count_if(label = 1) AS n_fraud",
        "count_if(label = 1) / count(*) AS fraud_rate",
        f"try_divide({n_fraud}, {n_legitimate + n_fraud}) AS overall_rate",
    )


def fraud_rate_by_bucket(
    payments: DataFrame,
    column: str = "amount",
    buckets: Mapping[str, float] = AMOUNT_BUCKETS,
) -> DataFrame:
    """Compute the fraud rate per right-closed bucket, including empty buckets.

    Values at or below the first edge are excluded.
    """
    edges = [*buckets.values(), float("inf")]
    bucket_structs = []
    for bucket_no, name in enumerate(buckets, start=1):
        in_bucket = f"value > {double_literal(edges[bucket_no - 1])} AND value <= {double_literal(edges[bucket_no])}"
        bucket_structs.append(
            f"struct({bucket_no} AS bucket_no, {text(name)} AS bucket_name, count_if({in_bucket}) AS n_rows, "
            f"count_if({in_bucket} AND label = 1) AS n_fraud)"
        )
    return (
        filter_labelled(payments)
        .selectExpr("label", f"{present(column)} AS value")
        .selectExpr(f"array({', '.join(bucket_structs)}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr("*", "try_divide(n_fraud, n_rows) AS fraud_rate")
    )


def _value_by_label_sql(legitimate_expr: str, fraud_expr: str) -> str:
    return f"IF(label = 0, {legitimate_expr}, {fraud_expr})"


def _get_class_values_and_quartiles(
    payments: DataFrame, column: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return a column's non-null labelled values, and each quartile as a (label 0, label 1) pair of SQL literals."""
    quartiles = compute_class_quantiles(payments, column, _QUARTILES)
    values_df = (
        filter_labelled(payments)
        .selectExpr("label", f"{present(column)} AS value")
        .filter("value IS NOT NULL")
    )
    return values_df, [
        (double_literal(legitimate), double_literal(fraud))
        for legitimate, fraud in zip(quartiles[0], quartiles[1])
    ]


def describe_by_class(payments: DataFrame, column: str = "amount") -> DataFrame:
    """Compute a column's count, mean, sample standard deviation, min, max and exact quartiles for each class."""
    values_df, quartiles = _get_class_values_and_quartiles(payments, column)
    return aggregate(
        values_df,
        ["label"],
        "count(*) AS n_values",
        f"avg(value) AS mean_{column}",
        f"stddev_samp(value) AS std_{column}",
        f"min(value) AS min_{column}",
        *(
            f"{_value_by_label_sql(*pair)} AS q{quartile_no}"
            for quartile_no, pair in enumerate(quartiles, start=1)
        ),
        f"max(value) AS max_{column}",
    )


def box_stats(
    payments: DataFrame, column: str = "amount", reach: float = 1.5
) -> DataFrame:
    """Compute box plot statistics for each class: quartiles, whiskers and outlier counts.

    Whiskers extend to the furthest values within ``reach`` times the interquartile range of the box.
    """
    values_df, (q1, q2, q3) = _get_class_values_and_quartiles(payments, column)
    lower_fence = _value_by_label_sql(
        *(
            round_for_ranking(f"{low} - {double_literal(reach)} * ({high} - {low})")
            for low, high in zip(q1, q3)
        )
    )
    upper_fence = _value_by_label_sql(
        *(
            round_for_ranking(f"{high} + {double_literal(reach)} * ({high} - {low})")
            for low, high in zip(q1, q3)
        )
    )
    return aggregate(
        values_df,
        ["label"],
        f"{_value_by_label_sql(*q1)} AS q1",
        f"{_value_by_label_sql(*q2)} AS q2",
        f"{_value_by_label_sql(*q3)} AS q3",
        f"least(min(IF(value >= {lower_fence}, value, NULL)), {_value_by_label_sql(*q1)}) AS whisker_low",
        f"greatest(max(IF(value <= {upper_fence}, value, NULL)), {_value_by_label_sql(*q3)}) AS whisker_high",
        f"count_if(value < {lower_fence}) AS n_below",
        f"count_if(value > {upper_fence}) AS n_above",
    )


def percentiles(
    payments: DataFrame,
    column: str = "amount",
    levels: Sequence[float] = UPPER_PERCENTILES,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of a column."""
    quantile_values = compute_quantiles(
        payments, column, [level / 100 for level in levels]
    )
    rows = [(f"p{level:g}", value) for level, value in zip(levels, quantile_values)]
    return create_local_dataframe(
        payments.sparkSession, rows, f"percentile_name STRING, {column} DOUBLE"
    )


def approx_percentiles(
    payments: DataFrame,
    features: Sequence[str] = FEATURES,
    levels: Sequence[int] = WORKING_PERCENTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per feature, with rank error at most ``relative_error`` times the value count."""
    summaries = compute_column_quantiles(
        payments, features, [level / 100 for level in levels], relative_error
    )
    rows = [
        (feature, level, summary.count, summary.quantile(level / 100))
        for feature, summary in summaries.items()
        for level in levels
    ]
    return create_local_dataframe(
        payments.sparkSession,
        rows,
        "feature STRING, pct INT, n_values BIGINT, estimate DOUBLE",
    )


def compute_outlier_threshold(
    payments: DataFrame, column: str = "amount", factor: float = 10.0
) -> float | None:
    """Return ``factor`` times the third quartile, above which a value is considered an outlier."""
    (q3,) = compute_quantiles(payments, column, [0.75])
    return None if q3 is None else round(factor * q3, COMPARISON_DECIMALS)


def outlier_rate(
    payments: DataFrame,
    by: Sequence[str] = (),
    column: str = "amount",
    factor: float = 10.0,
) -> DataFrame:
    """Compute each group's outlier count and rate, using the table-wide ``compute_outlier_threshold``."""
    threshold_expr = double_literal(compute_outlier_threshold(payments, column, factor))
    return aggregate(
        payments,
        by,
        f"{threshold_expr} AS outlier_limit",
        "count(*) AS n_rows",
        f"count_if({present(column)} > {threshold_expr}) AS n_outliers",
    ).selectExpr("*", "try_divide(n_outliers, n_rows) AS outlier_rate")


def feature_ranges(
    payments: DataFrame, features: Sequence[str] = PCA_COMPONENTS
) -> DataFrame:
    """Compute summary statistics for each feature, along with the global min and max across all features."""
    agg_exprs = {
        "n_values": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "abs_max": "greatest(abs(min(value)), abs(max(value)))",
    }
    stats_df = aggregate(
        unpivot_columns(payments, features),
        ["series"],
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )
    stats_by_series = {
        row.series: row.asDict() for row in stats_df.filter("n_values > 0").collect()
    }
    global_range = {
        "global_min": min(
            (row["min_value"] for row in stats_by_series.values()), default=None
        ),
        "global_max": max(
            (row["max_value"] for row in stats_by_series.values()), default=None
        ),
    }
    rows = [
        {
            "feature": feature,
            "n_values": 0,
            **stats_by_series.get(series, {}),
            **global_range,
        }
        for series, feature in enumerate(features)
    ]
    stats_schema = ", ".join(
        f"{name} DOUBLE" for name in [*agg_exprs, *global_range] if name != "n_values"
    )
    return create_local_dataframe(
        payments.sparkSession, rows, f"feature STRING, n_values BIGINT, {stats_schema}"
    )
