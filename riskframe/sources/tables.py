"""Readers for the service's input tables. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskframe.schema import TABLE_SCHEMAS
from riskframe.session import get_parallelism

_PAYMENT_TABLES = ("transactions", "recent_transactions")
BYTES_PER_TASK = 128 << 20
NO_AGE_LIMIT = "36500d"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Payment tables keep their actual schema so that it can be validated."""
    reader = (
        spark.read
        if name in _PAYMENT_TABLES
        else spark.read.schema(TABLE_SCHEMAS[name])
    )
    return reader.parquet(f"{input_dir}/{name}.parquet")


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader that processes a backlog in separately checkpointed micro-batches of about one split per task.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the newest one, which
    could include restored files.
    """
    batch_bytes = get_parallelism(spark) * BYTES_PER_TASK
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=NO_AGE_LIMIT
    )


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they are added."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return create_file_stream_reader(spark, TABLE_SCHEMAS[name]).parquet(
        f"{input_dir}/{name}[.]parquet"
    )
