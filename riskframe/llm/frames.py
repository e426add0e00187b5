"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.literals import quoted
from riskframe.llm.arrays import chunk_texts
from riskframe.operators.partitioning import can_broadcast
from riskframe.session import get_parallelism
from riskframe.sources.local import collect_single_row
from riskframe.sources.storage import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_TEXT_BYTES_PER_TASK = 64 << 20


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def select_docs_with_id(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null id since they cannot be referenced."""
    selected = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return selected.filter("doc_id IS NOT NULL")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame, *order_by: str | Column) -> DataFrame:
    """Keep the first row for each ``doc_id``, ordered by ``order_by``."""
    rank_col = unique_column_name(docs, "rank")
    ranked = docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def repartition_by_id(docs: DataFrame) -> DataFrame:
    """Repartition documents by ``doc_id``, scaling the partition count with the total text size."""
    n_bytes = collect_single_row(docs.agg(F.sum(F.octet_length("text"))))[0] or 0
    return docs.repartition(
        max(
            get_parallelism(docs.sparkSession),
            math.ceil(n_bytes / _TEXT_BYTES_PER_TASK),
        ),
        "doc_id",
    )


def repartition_for_join(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply ``repartition_by_id`` unless the materialized ``ids`` are small enough to broadcast."""
    return docs if can_broadcast(ids) else repartition_by_id(docs)


def exclude_ids(
    docs: DataFrame,
    excluded_ids: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_ids``, and apply ``deduplicate`` to remaining rows that share an id.

    Duplicate ids are detected from the id column alone. If the duplicate and excluded ids fit within the broadcast
    limit, no other text is shuffled; otherwise ``repartition_by_id`` is applied. Rows with a null id are always kept.
    """
    flag_col = unique_column_name(docs, "is_dropped")
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    flags = excluded_ids.selectExpr("doc_id", f"true AS {flag_col}").union(
        duplicate_ids.selectExpr("doc_id", "false")
    )
    flags = materialize(
        flags.groupBy("doc_id").agg(F.bool_or(flag_col).alias(flag_col))
    )
    partitioned = repartition_for_join(docs, flags)
    columns = list(map(quoted, docs.columns))
    unflagged = partitioned.join(flags.select("doc_id"), "doc_id", "left_anti").select(
        *columns
    )
    ids_to_dedup = flags.filter(f"NOT {flag_col}").select("doc_id")
    if ids_to_dedup.isEmpty():
        return unflagged
    return unflagged.union(
        deduplicate(partitioned.join(ids_to_dedup, "doc_id", "left_semi")).select(
            *columns
        )
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary labels and documents with conflicting labels."""
    valid = labels.select(
        "doc_id", F.col("label").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent.selectExpr("doc_id", "INT(label) AS label")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, portion_bytes: int = 1 << 20
) -> Callable[[str | Column], Column]:
    """Wrap ``func`` in an Arrow UDF that passes it binary chunks of about ``portion_bytes``, never splitting a text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_texts(texts, portion_bytes)]
        )

    return lambda column: apply_in_chunks(text_or_empty(column).cast("binary"))


def inlining_barrier(column: Column) -> Column:
    """Wrap the column in a one-row generator so Spark does not re-evaluate a Python UDF for each UDF that uses it."""
    return F.explode(F.array(column))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[str, str]],
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function, but without moving a whole group to one task.

    ``aggregates`` maps each output column to ``min``, ``max`` or ``sum`` and its SQL argument. Groups are salted with a
    hash of ``salt_by``, and only the partial aggregates are combined. Rows with a null key and groups that fail
    ``having`` are dropped.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_parallelism(df.sparkSession))).cast(
            "int"
        ),
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            F.expr(f"{func}({argument})").alias(name)
            for name, (func, argument) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: F.expr(f"{func}({name})").over(window)
            for name, (func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs.filter(having), [*keys, "_salt"]).drop("_salt")
