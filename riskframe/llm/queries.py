"""Predefined jobs over a directory containing the ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.exact_dedup import find_exact_duplicates
from riskframe.llm.jaccard import similarity_classes
from riskframe.llm.license_templates import FAMILY_NAMES
from riskframe.llm.licenses import evidence_score, scan_licenses
from riskframe.llm.mixing import MixPlan, cycling_weights, mix_sources
from riskframe.llm.packing import pack_documents
from riskframe.llm.piece_model import load_model
from riskframe.llm.pieces import decode_pieces, encode_pieces
from riskframe.llm.quality import QualityModel, document_statistics, fit_quality_model
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.toxicity import fit_toxicity_model
from riskframe.llm.warc import (
    index_records,
    read_records,
    reassemble_records,
    write_archives,
)
from riskframe.operators.partitioning import repartition_small_input
from riskframe.sources.storage import materialize, create_scratch_folder

MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5

# Predicates selecting the documents whose labels are held out of training to evaluate the classifiers.
_QUALITY_HOLDOUT = "crc32(STRING(doc_id)) % 4 = 2"
_TOXICITY_HOLDOUT = "crc32(STRING(doc_id)) % 5 = 0"


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across the cores even if it is a single small file."""
    return repartition_small_input(spark.read.parquet(f"{sf_dir}/{table}.parquet"))


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return labels.filter(f"NOT ({holdout_expr})").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _to_predictions(
    scored: DataFrame, holdout_expr: str, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id",
        F.expr(holdout_expr).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(statistics: DataFrame, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``sf_dir``, excluding the holdout set."""
    return fit_quality_model(
        statistics,
        _read_training_labels(
            statistics.sparkSession, sf_dir, "quality", _QUALITY_HOLDOUT
        ),
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix the size of the corpus, with source weights cycling through 1, 2 and 3."""
    return mix_sources(docs, cycling_weights(1, 2, 3))


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_documents(docs, _vocabulary_file("byte_bpe_50k.json", tokenizer_dir))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list each page's record with payload size and digest."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(read_corpus(spark, sf_dir, "pages"), archive_dir)
    return index_records(reassemble_records(read_records(spark, archive_dir)))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in the standard mix, along with its source's target."""
    usage = build_standard_mix(read_corpus(spark, sf_dir)).usage()
    return usage.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positions of licence family mentions, all licence labels and the evidence score per document."""

    def join_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    family_matches = F.filter(
        "matches", lambda match: match["template_no"] < len(FAMILY_NAMES)
    )
    return (
        scan_licenses(read_corpus(spark, sf_dir))
        .withColumn("base", family_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            join_labels("base").alias("base_labels"),
            join_labels("matches").alias("labels"),
            evidence_score("matches").alias("score"),
        )
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    return build_standard_packing(read_corpus(spark, sf_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether its label was held out."""
    statistics = materialize(document_statistics(read_corpus(spark, sf_dir)))
    scored = statistics.withColumn(
        "score", train_quality_model(statistics, sf_dir).score()
    )
    return _to_predictions(scored, _QUALITY_HOLDOUT, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out."""
    docs = read_corpus(spark, sf_dir)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, sf_dir, "toxic", _TOXICITY_HOLDOUT)
    )
    return _to_predictions(model.score(docs), _TOXICITY_HOLDOUT, MIN_TOXICITY)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, and the digest of the remainder."""
    return remove_repeats(read_corpus(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the count of documents sharing 80% of its 5-word shingles."""
    return similarity_classes(read_corpus(spark, sf_dir))


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the count and digest of each document's SentencePiece ids, and the digest of the decoded text."""
    model = load_model(_vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return decode_pieces(
        encode_pieces(read_corpus(spark, sf_dir), model), model
    ).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
