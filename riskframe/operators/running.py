"""Running totals in key order, for groups of any size.

A window over a whole group runs in a single task. To avoid that, the key range is split into buckets of roughly equal
row count, the window runs within each bucket, and each bucket is offset by the total of the preceding buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskframe.functions.literals import names, quoted
from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.session import get_parallelism

# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 6
_MAX_BUCKETS = 16_384


def compute_range_boundaries(df: DataFrame, key: str) -> list[float]:
    """Return key boundaries that split the DataFrame into a few roughly equal-sized buckets per task.

    The boundaries ignore groups, since a group's row count within a bucket cannot exceed the bucket's size.
    """
    num_buckets = min(
        _BUCKETS_PER_TASK * get_parallelism(df.sparkSession), _MAX_BUCKETS
    )
    return df.approxQuantile(
        key, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )


def with_range_bucket(df: DataFrame, key: str, borders: Sequence[float]) -> DataFrame:
    """Add ``_slice``, a bucket index that increases with the key, using ``borders`` as the bucket boundaries."""
    splits = sorted({-math.inf, 0.0, *borders, math.inf})
    return Bucketizer(splits=splits, inputCol=key, outputCol="_slice").transform(df)


def compute_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    key: str,
    sum_columns: Mapping[str, str],
    descending: bool = False,
    borders: Sequence[float] | None = None,
) -> DataFrame:
    """Compute running totals ordered by a numeric ``key``, which must be unique and non-null within each group.

    ``sum_columns`` maps a column to the name of its running total, which includes the current row. Each such column
    also gets ``total_<column>``, its sum over the group, and ``next_<column>``, its value in the following row.
    """
    bucketed_df = with_range_bucket(
        df, key, compute_range_boundaries(df, key) if borders is None else borders
    )
    direction, first_value_fn = ("DESC", "max_by") if descending else ("ASC", "min_by")

    group_window = f"PARTITION BY {names(group_columns)}" if group_columns else ""
    bucket_window = f"{group_window} ORDER BY _slice {direction}"
    bucket_totals_df = aggregate(
        bucketed_df,
        [*group_columns, "_slice"],
        *(f"sum({column}) AS _sum_{column}" for column in sum_columns),
        *(
            f"{first_value_fn}({column}, {key}) AS _first_{column}"
            for column in sum_columns
        ),
    )
    # Give each bucket a null-key seed row with its offset, the group total and the next bucket's first value.
    seed_rows_df = bucket_totals_df.selectExpr(
        *map(quoted, group_columns),
        "_slice",
        *(
            f"sum(_sum_{column}) OVER ({bucket_window}) - _sum_{column} AS {column}"
            for column in sum_columns
        ),
        *(
            f"sum(_sum_{column}) OVER ({group_window}) AS _total_{column}"
            for column in sum_columns
        ),
        *(
            f"lead(_first_{column}) OVER ({bucket_window}) AS _after_{column}"
            for column in sum_columns
        ),
    )

    row_window = f"PARTITION BY {names([*group_columns, '_slice'])} ORDER BY {key} {direction} NULLS FIRST"
    over_cumulative = f"OVER ({row_window} ROWS UNBOUNDED PRECEDING)"
    running_totals_df = union_by_name([bucketed_df, seed_rows_df]).selectExpr(
        *map(quoted, df.columns),
        *(
            f"sum({column}) {over_cumulative} AS {alias}"
            for column, alias in sum_columns.items()
        ),
        *(
            f"first(_total_{column}) {over_cumulative} AS total_{column}"
            for column in sum_columns
        ),
        *(
            f"coalesce(lead({column}) OVER ({row_window}), first(_after_{column}) {over_cumulative}) AS next_{column}"
            for column in sum_columns
        ),
    )
    return running_totals_df.filter(f"{key} IS NOT NULL")
