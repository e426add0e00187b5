"""Evaluate how well fingerprints separate edited copies from unrelated texts, using adjacent ids as negative pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.fingerprints import (
    Lexicon,
    fingerprint_similarity,
    fingerprint_term_count,
    with_fingerprint,
)
from riskframe.operators.running import compute_range_boundaries, with_range_bucket
from riskframe.session import get_parallelism
from riskframe.sources.local import create_local_dataframe


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next smaller id. The smallest id wraps around to the largest.

    Ids are range-partitioned into a bounded number of buckets, and each bucket's highest-id document is replicated to
    the next bucket. Ids and texts must not be null. Rows with the same id are ordered by text, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    # Cast the bucket to INT: a window normalises a DOUBLE partition key, which would shuffle the texts a second time.
    bucketed_df = with_range_bucket(
        docs, "doc_id", compute_range_boundaries(docs, "doc_id")
    ).withColumn("_slice", F.expr("INT(_slice)"))
    max_ids = sorted(bucketed_df.groupBy("_slice").agg(F.max("doc_id")).collect())
    replica_targets = [
        (max_id, next_bucket)
        for (_, max_id), (next_bucket, _) in zip(max_ids, max_ids[1:] + max_ids[:1])
    ]
    replicated_df = (
        bucketed_df.join(
            F.broadcast(
                create_local_dataframe(
                    spark, replica_targets, "doc_id long, borrower int"
                )
            ),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "text",
            "posexplode(array_compact(array(_slice, borrower))) AS (is_lent, place)",
        )
        .repartition(get_parallelism(spark), "place")
    )
    next_text = F.lead("text").over(
        Window.partitionBy("place").orderBy("is_lent", F.desc("doc_id"), "text")
    )
    return (
        replicated_df.withColumn("next_text", next_text)
        .filter("is_lent = 0")
        .select("doc_id", "text", "next_text")
    )


def compare_fingerprints(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and score the similarity of ``text`` to the edit and to ``next_text``.

    ``n_terms`` is the number of lexicon terms in the fingerprint of ``text``. Texts can be any length but must not be
    null. Rows are processed independently, so duplicates are preserved. Extra columns are ignored, and empty input
    produces empty output.
    """
    for prefix in ("", "edited_", "next_"):
        df = with_fingerprint(df, lexicon, f"{prefix}text", f"{prefix}fingerprint")
    return df.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        fingerprint_term_count("fingerprint").alias("n_terms"),
    )
