"""Pearson correlations with the label and between columns, computed over pairwise-complete rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.numeric import COMPARISON_DECIMALS, pearson, as_double_array
from riskframe.operators.aggregates import aggregate
from riskframe.operators.prepare import filter_labelled
from riskframe.schema import FEATURES
from riskframe.sources.local import create_local_dataframe

CANDIDATE_COLUMNS = (*FEATURES, "time_s")


class Correlation(NamedTuple):
    """A sample size and Pearson coefficient. ``value`` is None with fewer than two rows or a constant column."""

    n_pairs: int = 0
    value: float | None = None


def compute_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> list[Correlation]:
    """Compute the correlation of each column pair in a single scan."""
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    left_indices, right_indices = (
        ", ".join(str(columns.index(pair[side])) for pair in pairs) for side in (0, 1)
    )
    paired_values = (
        df.selectExpr(f"{as_double_array(columns)} AS cells")
        .selectExpr("cells", f"posexplode(array({left_indices})) AS (pair, place)")
        .selectExpr(
            "pair", "cells[place] AS x", f"cells[array({right_indices})[pair]] AS y"
        )
        .filter("x IS NOT NULL AND y IS NOT NULL AND NOT (isnan(x) OR isnan(y))")
    )
    rows = aggregate(paired_values, ["pair"], "count(*)", pearson("x", "y")).collect()
    correlations = {
        pair_index: Correlation(n_pairs, value) for pair_index, n_pairs, value in rows
    }
    return [
        correlations.get(pair_index, Correlation()) for pair_index in range(len(pairs))
    ]


def rank_by_label_correlation(
    payments: DataFrame, columns: Sequence[str] = CANDIDATE_COLUMNS
) -> dict[str, Correlation]:
    """Rank columns by descending absolute label correlation. Undefined values sort last and ties keep input order."""
    correlations = dict(
        zip(
            columns,
            compute_correlations(
                filter_labelled(payments), [(column, "label") for column in columns]
            ),
        )
    )

    def sort_key(column: str) -> float:
        value = correlations[column].value
        return -1.0 if value is None else round(abs(value), COMPARISON_DECIMALS)

    return {
        column: correlations[column]
        for column in sorted(columns, key=sort_key, reverse=True)
    }


def label_correlations(
    payments: DataFrame, columns: Sequence[str] = CANDIDATE_COLUMNS
) -> DataFrame:
    """Return the result of ``rank_by_label_correlation`` as a DataFrame."""
    ranked = rank_by_label_correlation(payments, columns)
    rows = [
        (column, *correlation, rank)
        for rank, (column, correlation) in enumerate(ranked.items(), start=1)
    ]
    return create_local_dataframe(
        payments.sparkSession,
        rows,
        "feature STRING, n_pairs BIGINT, correlation DOUBLE, rank_no INT",
    )


def correlation_matrix(
    payments: DataFrame, columns: Sequence[str] = CANDIDATE_COLUMNS, top: int = 10
) -> DataFrame:
    """Return the lower-triangular correlation matrix of the label and the ``top`` columns most correlated with it."""
    selected_columns = [
        *list(rank_by_label_correlation(payments, columns))[:top],
        "label",
    ]
    index_pairs = [
        (row, col) for row in range(len(selected_columns)) for col in range(row + 1)
    ]
    correlations = compute_correlations(
        filter_labelled(payments),
        [(selected_columns[row], selected_columns[col]) for row, col in index_pairs],
    )
    rows = [
        (
            row + 1,
            col + 1,
            selected_columns[row],
            selected_columns[col],
            1.0 if row == col and value is not None else value,
        )
        for (row, col), (_, value) in zip(index_pairs, correlations)
    ]
    return create_local_dataframe(
        payments.sparkSession,
        rows,
        "row_no INT, col_no INT, row_name STRING, col_name STRING, correlation DOUBLE",
    )
