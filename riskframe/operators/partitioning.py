"""Partition sizing and skew-tolerant joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.literals import names, quoted
from riskframe.operators.aggregates import aggregate
from riskframe.session import get_parallelism
from riskframe.sources.storage import materialize

# Minimum stored input size that justifies a separate task when per-row processing is expensive.
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_PARALLELISM_GAIN = 4

_MIN_ROWS_PER_SALT = 1000
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses for its own broadcast decisions."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use the available cores. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(n_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    if n_tasks < _MIN_PARALLELISM_GAIN * max(
        size_bytes // _get_sql_conf(df).filesMaxPartitionBytes(), 1
    ):
        return df
    # A file can have more splits than row groups, so count only the non-empty partitions.
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().collect()
    return (
        df
        if n_tasks < _MIN_PARALLELISM_GAIN * len(non_empty_partitions)
        else df.repartition(n_tasks)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def find_hot_keys(
    keys: DataFrame, min_rows_per_salt: int = _MIN_ROWS_PER_SALT
) -> DataFrame | None:
    """Return the skewed keys with the number of salts (``_salts``) each needs, or None if there are none.

    A key is hot if its rows make up a large fraction of an average task's input. There are at most a few such keys per
    task, regardless of the data, so the result can be broadcast without being truncated.
    """
    n_salts = _SALTS_PER_TASK * get_parallelism(keys.sparkSession)
    rows_per_salt = max(min_rows_per_salt, math.ceil(keys.count() / n_salts))
    hot_keys_df = aggregate(
        keys, keys.columns, f"ceil(count(*) / {rows_per_salt}) AS _salts"
    ).filter("_salts > 1")
    arrow_table = hot_keys_df.toArrow()
    return (
        keys.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def lookup(
    facts: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    min_rows_per_salt: int = _MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``facts`` (any number of rows per join key) with ``details`` (one row per key), handling skew.

    If ``details`` is within Spark's broadcast threshold, there is no shuffle and skew is harmless. Otherwise, the keys
    from ``find_hot_keys`` are salted with a hash of ``salt_by``, and only their ``details`` rows are replicated.
    Null join keys never match unless they are wrapped in a struct.
    """
    join_keys = list(on)
    if not can_broadcast(details):
        # Spark estimates an aggregate at roughly the size of its input. Materialize it to get the actual size.
        details = materialize(details)
    if (
        can_broadcast(details)
        or (
            hot_keys_df := find_hot_keys(
                facts.select(*map(quoted, join_keys)), min_rows_per_salt
            )
        )
        is None
    ):
        return facts.join(details, join_keys, "left")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), join_keys, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_salts")
        )

    salted_facts_df = add_salt(
        facts, f"pmod(xxhash64({names(salt_by)}), coalesce(_salts, 1))"
    )
    replicated_details_df = add_salt(
        details, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_facts_df.join(
        replicated_details_df, [*join_keys, "_salt"], "left"
    ).drop("_salt")
