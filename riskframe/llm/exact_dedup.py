"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is reduced to a sorted run of digests with one entry per distinct text. Each round merges the runs
whose ids differ only in the last base-``fan_in`` digit, as in a binomial tree, until one run remains. Runs are always
partitioned by digest, so even the root is spread across tasks, and a text has at most ``fan_in`` entries in any merge
regardless of how many duplicates it has. The texts themselves are never shuffled to find duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import WHITESPACE_CHARS, select_docs_with_id, exclude_ids
from riskframe.sources.local import collect_single_row
from riskframe.sources.storage import materialize

# To guard against digest collisions, every merge also compares the length and a hash from a different family.
_DEDUP_KEY = ("digest", "n_bytes", "checksum")


def _digest_entries(docs: DataFrame) -> DataFrame:
    normalised_df = select_docs_with_id(docs).select(
        "doc_id",
        F.char_length("text").alias("n_chars"),
        F.regexp_replace("text", f"[{WHITESPACE_CHARS}]", "")
        .cast("binary")
        .alias("content"),
    )
    return normalised_df.selectExpr(
        "spark_partition_id() AS run",
        "unhex(sha2(content, 256)) AS digest",
        "octet_length(content) AS n_bytes",
        "xxhash64(content) AS checksum",
        "struct(-n_chars AS shortness, doc_id) AS claim",
        "1L AS group_size",
    )


def _merge_entries(entries_df: DataFrame) -> DataFrame:
    """Merge the entries of each run in digest order. ``min`` over a struct uses sort-based aggregation."""
    return entries_df.groupBy("run", *_DEDUP_KEY).agg(
        F.min("claim").alias("claim"), F.sum("group_size").alias("group_size")
    )


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and the hex ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form one
    group. The row with the most code points is kept, with ties broken by smallest id. Repeated rows each count towards
    ``group_size`` and get the same result. Rows with a null id are excluded, extra columns are ignored, texts are never
    truncated, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    entries_df = materialize(_digest_entries(docs))
    root_df = leaves_df = _merge_entries(entries_df)
    max_run_id = collect_single_row(entries_df.agg(F.max("run")))[0]
    while max_run_id:
        root_df = _merge_entries(root_df.withColumn("run", F.expr(f"run DIV {fan_in}")))
        max_run_id //= fan_in

    # Join the results back through the original runs so that large duplicate groups do not cause skew.
    survivors_df = root_df.select(
        *_DEDUP_KEY, F.col("claim.doc_id").alias("keep_id"), "group_size"
    )
    run_survivors_df = leaves_df.select("run", *_DEDUP_KEY).join(
        survivors_df, list(_DEDUP_KEY)
    )
    resolved_df = entries_df.select("run", *_DEDUP_KEY, "claim.doc_id").join(
        run_survivors_df, ["run", *_DEDUP_KEY]
    )
    return resolved_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the documents ``find_exact_duplicates`` keeps, collapsing repeated rows. Null-id rows pass through."""
    keep_flags_df = (
        find_exact_duplicates(docs, fan_in)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return exclude_ids(
        docs,
        keep_flags_df.filter("NOT kept"),
        lambda df: df.dropDuplicates(["doc_id", "text"]),
    )
