"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. When run as a script, the
pipeline checkpoints each stage's output and resumes after the last stage that completed on the same input.

All stages process texts of any length without truncation, treat null text as empty, and return empty output for empty
input. All but the last pass extra columns through unchanged, regardless of their names.
"""

import os
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import __version__
from riskframe.llm.exact_dedup import drop_exact_duplicates
from riskframe.llm.jaccard import drop_near_copies
from riskframe.llm.packing import padded_sequences
from riskframe.llm.quality import document_statistics
from riskframe.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    build_standard_mix,
    build_standard_packing,
)
from riskframe.llm.stages import run_stages
from riskframe.session import get_spark_session
from riskframe.sources.storage import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on ``docs`` and drop those it rejects. With no negative examples, keep them all."""
    return train_quality_model(document_statistics(docs), sf_dir).keep_good(
        docs, MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Documents with no words or no id are never sampled."""
    mixed_df = build_standard_mix(docs).documents(docs)
    # Recompute n_chars because the last sample of each source is truncated to meet the target.
    return (
        mixed_df.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position, packing every occurrence of a document."""
    return build_standard_packing(docs)


def pad_sequences(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per padded sequence with all its token ids, ready for training."""
    return padded_sequences(pieces)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    report_df = run_stages(spark, STAGES, sf_dir, create_scratch_folder(spark))
    return spark.read.parquet(report_df.tail(1)[0].path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the results to ``--output`` and print a per-stage report."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the results; name it again to resume",
    )
    parser.add_argument(
        "--padded",
        action="store_true",
        help="also put the packed pieces together as whole sequences",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session("corpus pipeline")
    stages = [*STAGES, ("padding", pad_sequences)] if args.padded else STAGES
    parameters = (__version__, MIN_QUALITY, os.environ.get("TOKENIZER_DIR"))
    run_stages(spark, stages, args.tables, args.output, parameters).show(truncate=False)


if __name__ == "__main__":
    main()
