"""Drift detection for CSV feeds, each with its own schema and baseline.

Fields are unpivoted to long format: one row of ``folder``, ``column_name`` and value per field. Equal values are
pre-aggregated before the shuffle, and deciles are derived from partitioned running totals, so no folder or column has
to fit in a single task.
"""

from pyspark.sql import DataFrame

from riskframe.functions.csv_text import split_fields, is_unparseable, numbers
from riskframe.functions.documents import pushdown_barrier
from riskframe.functions.literals import double_literal, text
from riskframe.functions.numeric import round_for_ranking
from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.operators.drift import MIN_BIN_SHARE, severity_sql
from riskframe.operators.partitioning import lookup
from riskframe.operators.running import compute_running_totals
from riskframe.sources.storage import materialize

_COLUMN_KEYS = ["folder", "column_name"]


def count_values(lines_df: DataFrame) -> DataFrame:
    """Count baseline and recent occurrences per folder, column and value.

    Headers and non-numeric fields are counted under the null value.

    ``lines_df`` has ``folder``, ``is_recent``, the file's ``header`` and a ``line``, which is null once per file. Lines
    whose field count differs from the header's are skipped. For duplicate column names, only the first column is used.
    """
    deduplicated_header_expr = "transform(header, (name, place) -> IF(array_position(header, name) = place + 1, name, NULL))"
    fields_df = (
        lines_df.selectExpr(
            "folder",
            "is_recent",
            "header",
            f"{pushdown_barrier(split_fields('line'))} AS cells",
        )
        .filter("cells IS NULL OR size(cells) = size(header)")
        .selectExpr("*", f"{numbers('cells')} AS parsed")
        .selectExpr(
            "*", f"posexplode({deduplicated_header_expr}) AS (place, column_name)"
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(
            *_COLUMN_KEYS, "is_recent", "cells[place] AS cell", "parsed[place] AS value"
        )
    )
    return aggregate(
        fields_df,
        [*_COLUMN_KEYS, "value"],
        "count_if(NOT is_recent) AS n_baseline",
        "count_if(is_recent) AS n_recent",
        f"count_if(NOT is_recent AND {is_unparseable('cell', 'value')}) AS n_unreadable",
    )


def list_columns(value_counts_df: DataFrame, label_column: str) -> DataFrame:
    """List each folder's columns with a ``compared`` flag.

    A column is compared if it is in both the baseline and recent data, is numeric in the baseline and is not the label.
    """
    in_both_datasets = "sum(n_baseline) > 0 AND sum(n_recent) > 0"
    is_compared = f"{in_both_datasets} AND sum(n_unreadable) = 0 AND column_name != {text(label_column)}"
    return aggregate(value_counts_df, _COLUMN_KEYS, f"{is_compared} AS compared")


def _compute_bin_edges(numeric_df: DataFrame, n_bins: int) -> DataFrame:
    """Compute each column's bin edges as its distinct, linearly interpolated baseline quantiles."""
    cumulative_df = compute_running_totals(
        numeric_df.filter("n_baseline > 0"),
        _COLUMN_KEYS,
        "value",
        {"n_baseline": "so_far"},
    )
    neighbours_df = (
        cumulative_df.selectExpr("*", f"explode(sequence(1, {n_bins - 1})) AS step")
        .selectExpr("*", f"step / {n_bins} * (total_n_baseline - 1) AS position")
        .filter("floor(position) < so_far AND ceil(position) >= so_far - n_baseline")
    )
    edge_expr = round_for_ranking(
        "min(value) + (max(value) - min(value)) * (max(position) % 1)"
    )
    return aggregate(
        aggregate(neighbours_df, [*_COLUMN_KEYS, "step"], f"{edge_expr} AS edge"),
        _COLUMN_KEYS,
        "collect_set(edge) AS edges",
    )


def compute_column_psi(
    value_counts_df: DataFrame, compared_columns_df: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute ``n_baseline``, ``n_recent``, ``psi`` and ``severity`` per compared column from ``count_values`` output."""
    numeric_df = value_counts_df.filter("value IS NOT NULL").drop("n_unreadable")
    binned_df = lookup(
        numeric_df,
        materialize(_compute_bin_edges(numeric_df, n_bins)),
        _COLUMN_KEYS,
        salt_by=["value"],
    ).selectExpr(
        *_COLUMN_KEYS,
        "coalesce(array_size(filter(edges, edge -> edge < value)), 0) AS bin_no",
        "n_baseline",
        "n_recent",
    )
    # An empty baseline or recent sample is treated as falling entirely in the first bin, so that bin needs a row.
    # The same row flags the column as compared.
    first_bins_df = compared_columns_df.selectExpr(
        *_COLUMN_KEYS,
        "0 AS bin_no",
        "0L AS n_baseline",
        "0L AS n_recent",
        "true AS compared",
    )
    agg_exprs = (
        "sum(n_baseline) AS n_baseline",
        "sum(n_recent) AS n_recent",
        "bool_or(compared) AS compared",
    )
    bin_counts_df = aggregate(
        union_by_name([binned_df, first_bins_df]), [*_COLUMN_KEYS, "bin_no"], *agg_exprs
    )
    expected, actual = (
        f"greatest(coalesce(try_divide(bin.{count_column}, {count_column}), INT(bin.bin_no = 0)), {double_literal(MIN_BIN_SHARE)})"
        for count_column in ("n_baseline", "n_recent")
    )
    psi_expr = f"aggregate(bins, 0D, (total, bin) -> total + ({actual} - {expected}) * ln({actual} / {expected})) AS psi"
    return (
        aggregate(
            bin_counts_df,
            _COLUMN_KEYS,
            *agg_exprs,
            "sort_array(collect_list(struct(bin_no, n_baseline, n_recent))) AS bins",
        )
        .filter("compared")
        .selectExpr(*_COLUMN_KEYS, "n_baseline", "n_recent", psi_expr)
        .selectExpr("*", f"{severity_sql()} AS severity")
    )
