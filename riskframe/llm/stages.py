"""Run corpus pipeline stages with durable checkpoints, so that a failed job resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession

from riskframe.functions.hashing import digest
from riskframe.llm.queries import read_corpus
from riskframe.sources.local import create_local_dataframe, collect_single_row
from riskframe.sources.storage import exists, scratch_scope, touch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")
_SUCCESS_MARKER = "_FINISHED"
_REPORT_SCHEMA = "stage_no INT, stage STRING, rows_in BIGINT, rows_out BIGINT, reused BOOLEAN, path STRING"


def _resolve_attempt_path(spark: SparkSession, stage_dir: str) -> str:
    """Return the completed attempt's path, or a new path. Output from failed attempts is neither read nor deleted."""
    paths = (f"{stage_dir}/attempt_{attempt}" for attempt in count(1))
    return next(
        path
        for path in paths
        if exists(spark, f"{path}/{_SUCCESS_MARKER}") or not exists(spark, path)
    )


def _input_checksum(spark: SparkSession, input_dir: str) -> Row:
    """Compute a checksum of the input files' paths, sizes and modification times without opening the files."""
    paths = [
        path
        for table in _INPUT_TABLES
        if exists(spark, path := f"{input_dir}/{table}.parquet")
    ]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return collect_single_row(
        files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime)) AS checksum"
        )
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
    parameters: object = None,
) -> DataFrame:
    """Run named stages on the ``documents`` table in ``input_dir`` and report each stage's row counts and output ``path``.

    A completed stage under ``output_dir`` is reused only if the input files, the ``parameters`` and the names of all
    stages up to and including it are unchanged. A stage's scratch tables are released before the next stage starts.
    """
    docs = read_corpus(spark, input_dir)
    report_rows = []
    rows_in = docs.count()
    cache_key = digest(_input_checksum(spark, input_dir), parameters)
    for stage_no, (name, stage) in enumerate(stages, start=1):
        cache_key = digest(cache_key, name)
        path = _resolve_attempt_path(
            spark, f"{output_dir}/{stage_no}_{name}/{cache_key}"
        )
        if not (reused := exists(spark, path)):
            with scratch_scope(spark):
                stage(spark, docs, input_dir).write.parquet(path)
            touch(spark, f"{path}/{_SUCCESS_MARKER}")
        docs = spark.read.parquet(path)
        rows_out = docs.count()
        report_rows.append((stage_no, name, rows_in, rows_out, reused, path))
        rows_in = rows_out
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)
