"""Ingestion and data quality queries: uploaded files, scoring requests, and pre-training validation."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import csv_lines, quality, requests
from riskframe.operators.partitioning import repartition_small_input
from riskframe.plans import csv_tables, ingestion, validation
from riskframe.sources.csv_files import LANDED_FILE_ID, land_uploads
from riskframe.sources.storage import generate_temp_path
from riskframe.sources.tables import read_table


def ingest_transaction_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the uploads and ingest the CSV files into a typed table, with parsed values or an error for each line."""
    work_dir = generate_temp_path(spark, "ingestion")
    uploads_df = read_table(spark, sf_dir, "csv_files")
    land_uploads(repartition_small_input(uploads_df), f"{work_dir}/landing")
    lines_df = ingestion.ingest_files(
        spark, f"{work_dir}/landing", work_dir, uploads_df
    )
    return lines_df.selectExpr(
        f"{LANDED_FILE_ID} AS file_id",
        "line_no",
        "time_s",
        "features",
        "label",
        "problem",
    )


def infer_csv_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each folder of CSV uploads as one table and return every column's inferred type and min/max values."""
    work_dir = generate_temp_path(spark, "csv-tables")
    uploads_df = read_table(spark, sf_dir, "csv_files")
    land_uploads(repartition_small_input(uploads_df), f"{work_dir}/landing")
    return csv_tables.load_csv_tables(
        spark, f"{work_dir}/landing", work_dir, uploads=uploads_df
    ).drop("position")


def read_newest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the five latest CSV uploads per folder by column name, dropping lines with the wrong field count."""
    uploads_df = csv_lines.csv_only(read_table(spark, sf_dir, "csv_files"))
    # Spark applies the limit before and after the shuffle, so each task shuffles at most five files per folder.
    latest_df = csv_lines.newest_files(uploads_df, by=["folder"], key="file_id")
    file_cols = ["folder", "file_id", "file_rank"]
    parsed_df = csv_lines.bind_columns(
        csv_lines.upload_lines(latest_df, keep=file_cols)
    )
    return parsed_df.filter("problem IS DISTINCT FROM 'field_count'").select(
        *file_cols, "line_no", "features", "class_value"
    )


def check_file_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the required training columns missing from each CSV upload."""
    return csv_lines.check_headers(read_table(spark, sf_dir, "csv_files"))


def validate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ten data quality checks on all transactions, write the validation report and return the results."""
    report = validation.validate(
        read_table(spark, sf_dir, "transactions"),
        generate_temp_path(spark, "validation"),
    )
    return quality.check_results(report)


def validate_by_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation errors and warnings per portfolio, showing which feeds are usable for training."""
    reports = quality.validation_reports(
        read_table(spark, sf_dir, "transactions"), ["portfolio_id"]
    )
    return quality.findings(reports, ["portfolio_id"])


def check_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scoring request's validation result. Rejected requests are quarantined with their bodies."""
    requests_df = repartition_small_input(read_table(spark, sf_dir, "scoring_requests"))
    return ingestion.validate_requests(
        requests_df, generate_temp_path(spark, "request-checks")
    )


def _load_instances(spark: SparkSession, sf_dir: str, content_type: str) -> DataFrame:
    requests_df = read_table(spark, sf_dir, "scoring_requests").filter(
        f"content_type = '{content_type}'"
    )
    return requests.explode_instances(
        requests.parse_requests(requests_df.dropDuplicates(["request_id"]))
    )


def explode_csv_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode valid CSV requests into one typed feature row per instance."""
    return _load_instances(spark, sf_dir, requests.CSV)


def explode_json_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode valid JSON requests into one typed feature row per instance.

    The payload may be an object with an ``instances`` key, a nested array or a flat array.
    """
    return _load_instances(spark, sf_dir, requests.JSON)
