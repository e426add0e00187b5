"""Helpers for grouped and global aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.literals import quoted
from riskframe.functions.numeric import present, as_double_array


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Compute SQL aggregates grouped by the ``by`` columns, or globally if ``by`` is empty."""
    return df.groupBy(*by).agg(*map(F.expr, expressions))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_group(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge DataFrames that each have at most one row per group. Unlike a join, this allows no key or null keys."""
    unioned = union_by_name(dfs)
    value_columns = [quoted(column) for column in unioned.columns if column not in by]
    return aggregate(
        unioned, by, *(f"first({column}, true) AS {column}" for column in value_columns)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with ``series`` (the index in ``columns``) and ``value`` (null if missing).

    Aggregating the result by ``series`` handles any number of columns in one scan with one small generated function.
    The equivalent wide aggregate would be too large for whole-stage code generation.
    """
    id_columns = [quoted(column) for column in keep]
    exploded = df.selectExpr(
        *id_columns, f"posexplode({as_double_array(columns)}) AS (series, cell)"
    )
    return exploded.selectExpr(*id_columns, "series", f"{present('cell')} AS value")
