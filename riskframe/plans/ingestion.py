"""Ingest raw input: load payment files into a typed table and validate scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.literals import names
from riskframe.operators.aggregates import union_by_name
from riskframe.operators.csv_lines import bind_columns
from riskframe.operators.partitioning import lookup
from riskframe.operators.requests import parse_requests
from riskframe.schema import FEATURES, FEATURES_DDL
from riskframe.sources.csv_files import (
    LANDED_FILE_ID,
    payment_lines,
    require_csv_files,
    steady_splits,
    stream_raw_lines,
    typed_payments,
)
from riskframe.sources.outputs import Table
from riskframe.sources.storage import materialize
from riskframe.streaming.runner import start_foreach_batch


def payments_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of ingested payments, each with its source file and line number."""
    schema = f"txn_id BIGINT, source_file STRING, line_no BIGINT, time_s DOUBLE, {FEATURES_DDL}, label INT"
    return Table(
        spark,
        output_dir,
        "payments",
        f"{schema}, batch_id BIGINT",
        ["batch_id"],
        regroup=False,
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of malformed lines, each with its raw text and original file name."""
    schema = "source_file STRING, file_name STRING, line_no BIGINT, line STRING, problem STRING, batch_id BIGINT"
    return Table(
        spark, output_dir, "quarantined_lines", schema, ["batch_id"], regroup=False
    )


def _with_file_name(lines: DataFrame, uploads: DataFrame | None) -> DataFrame:
    if uploads is None:
        return lines.selectExpr(
            "*", "url_decode(replace(source_file, '+', '%2B')) AS file_name"
        )
    original_names = uploads.selectExpr(
        "file_id", "concat(folder, '/', file_name) AS file_name"
    )
    return lookup(
        lines.selectExpr("*", f"{LANDED_FILE_ID} AS file_id"),
        original_names,
        ["file_id"],
        salt_by=["line_no"],
    )


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load new CSV files from ``input_dir``, quarantining malformed lines.

    Returns every line ingested so far, keyed by ``source_file`` and ``line_no``, with its values or its ``problem``.
    If the files were landed from ``uploads``, quarantined lines record the original file names.
    """
    require_csv_files(spark, input_dir)
    payments = payments_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_sql = f"{batch_id}L AS batch_id"
        payments.overwrite_partitions(
            typed_payments(batch_df).selectExpr("*", batch_id_sql)
        )
        malformed_df = _with_file_name(batch_df.filter("problem IS NOT NULL"), uploads)
        columns = ("source_file", "file_name", "line_no", "line", "problem")
        quarantine.overwrite_partitions(malformed_df.selectExpr(*columns, batch_id_sql))

    with steady_splits(spark):
        start_foreach_batch(
            stream_raw_lines(spark, input_dir),
            f"{output_dir}/ingestion.checkpoint",
            write_batch,
            prepare=lambda raw_lines: bind_columns(payment_lines(raw_lines)),
        ).awaitTermination()

    key_columns = ("source_file", "line_no")
    valid_df = payments.read().selectExpr(
        *key_columns, "time_s", f"array({names(FEATURES)}) AS features", "label"
    )
    return union_by_name([valid_df, quarantine.read().select(*key_columns, "problem")])


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Validate and deduplicate requests, writing the rejected ones with their bodies to ``refused_requests``."""
    validated_df = materialize(
        parse_requests(requests)
        .selectExpr(
            "* EXCEPT (body, instances)",
            "IF(verdict = 'ok', NULL, body) AS body",
            "BIGINT(array_size(instances)) AS n_instances",
        )
        .dropDuplicates(["request_id"])
    )
    rejected_df = (
        validated_df.filter("verdict != 'ok'")
        .drop("n_instances")
        .withColumnRenamed("verdict", "reason")
    )
    Table.write(rejected_df, output_dir, "refused_requests")
    return validated_df.select("request_id", "endpoint", "verdict", "n_instances")
