"""Capture the inputs and outputs of an externally served model from separate request and response feeds.

The feeds are combined with a time-bounded stream-stream outer join. The global watermark follows the slower feed, so
no rows are dropped when the other runs ahead. A row stays in state only until it can no longer be matched, and is
written as unmatched if no match arrived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.calendar import to_utc_date
from riskframe.functions.paths import folder_name
from riskframe.operators.aggregates import union_by_name
from riskframe.schema import TABLE_SCHEMAS
from riskframe.session import get_parallelism
from riskframe.sources.outputs import Table
from riskframe.streaming.feeds import Feed, FeedSettings, watermark_and_deduplicate
from riskframe.streaming.runner import StreamSettings, start_foreach_batch

MAX_WAIT_SECONDS = 600

_REQUEST_FIELDS = TABLE_SCHEMAS["scoring_requests"]
_RESPONSE_FIELDS = (
    "answered_at TIMESTAMP, probabilities ARRAY<DOUBLE>, n_flagged BIGINT"
)
RESPONSE_SCHEMA = f"request_id BIGINT, {_RESPONSE_FIELDS}"

_CAPTURE_PARTITION_COLUMNS = ("date", "endpoint_key")

# Maps each join status to its output table name and schema.
_TABLES = {
    "paired": (
        "paired_captures",
        f"{_REQUEST_FIELDS}, {_RESPONSE_FIELDS}, date DATE, endpoint_key STRING",
    ),
    "unanswered": ("unanswered_requests", _REQUEST_FIELDS),
    "stray": ("stray_answers", RESPONSE_SCHEMA),
}


def create_request_feed(spark: SparkSession, directory: str) -> Feed:
    """Create a feed of scoring requests ordered by ``received_at``."""
    return Feed(spark, directory, _REQUEST_FIELDS, "received_at")


def create_response_feed(spark: SparkSession, directory: str) -> Feed:
    """Create a feed of responses ordered by ``answered_at``."""
    return Feed(spark, directory, RESPONSE_SCHEMA, "answered_at")


def get_pairing_table(spark: SparkSession, output_dir: str, status: str) -> Table:
    """Return the output table for a join status. Each micro-batch writes only to its own partitions."""
    name, schema = _TABLES[status]
    partition_cols = _CAPTURE_PARTITION_COLUMNS if status == "paired" else ()
    schema = f"{schema}, batch_id BIGINT"
    partition_by = [*partition_cols, "batch_id"]
    return Table(
        spark,
        output_dir,
        name,
        schema,
        partition_by,
        regroup=False,
        expects_new=bool(partition_cols),
    )


def join_requests_and_responses(
    requests_df: DataFrame,
    responses_df: DataFrame,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
) -> DataFrame:
    """Full outer join requests and responses, adding a ``status``. Inputs must be deduplicated, batch or streaming.

    A response is ``paired`` with its request if it arrives between 0 and ``max_wait_seconds`` seconds after it.
    Unmatched requests are ``unanswered``, and unmatched responses are ``stray``.
    """
    time_condition = f"answered_at >= received_at AND answered_at <= received_at + INTERVAL {int(max_wait_seconds)} SECONDS"
    renamed_df = responses_df.withColumnRenamed("request_id", "answered_id")
    return requests_df.join(
        renamed_df,
        F.expr(f"request_id = answered_id AND {time_condition}"),
        "full_outer",
    ).selectExpr(
        "coalesce(request_id, answered_id) AS request_id",
        "IF(request_id IS NULL, 'stray', IF(answered_id IS NULL, 'unanswered', 'paired')) AS status",
        "* EXCEPT (request_id, answered_id)",
    )


def start_pairing(
    requests_df: DataFrame,
    responses_df: DataFrame,
    output_dir: str,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
    pace: FeedSettings = FeedSettings(),
) -> StreamingQuery:
    """Append to ``paired_captures`` (partitioned by date and endpoint), ``unanswered_requests`` and ``stray_answers``.

    Redeliveries are deduplicated. Matched rows are written as soon as both sides arrive, and unmatched rows once the
    watermarks of both feeds pass their timeout. Rows with a null ``request_id`` are heartbeats.
    """
    join_inputs = (
        watermark_and_deduplicate(
            stream_df, time_col, "request_id IS NOT NULL", "request_id", pace
        )
        for stream_df, time_col in (
            (requests_df, "received_at"),
            (responses_df, "answered_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_exprs = (
            f"{to_utc_date('received_at')} AS date",
            f"{folder_name('endpoint')} AS endpoint_key",
        )
        output_df = batch_df.selectExpr(
            "*", *partition_exprs, f"{batch_id}L AS batch_id"
        )
        for (status,) in batch_df.select("status").distinct().collect():
            table = get_pairing_table(batch_df.sparkSession, output_dir, status)
            status_df = output_df.filter(F.col("status") == status).select(
                *table.columns
            )
            if status == "paired":
                # Range partitioning clusters rows by output partition while spreading a hot endpoint across tasks.
                status_df = status_df.repartitionByRange(
                    get_parallelism(batch_df.sparkSession),
                    *_CAPTURE_PARTITION_COLUMNS,
                    "request_id",
                )
            table.overwrite_partitions(status_df)

    joined_df = join_requests_and_responses(*join_inputs, max_wait_seconds)
    checkpoint_path = f"{output_dir}/pairing.checkpoint"
    return start_foreach_batch(
        joined_df,
        checkpoint_path,
        write_batch,
        StreamSettings(pace.interval),
        mode="append",
    )


def read_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all output written so far, with the schema returned by ``join_requests_and_responses``."""
    status_dfs = (
        get_pairing_table(spark, output_dir, status)
        .read()
        .selectExpr(f"'{status}' AS status", "*")
        for status in _TABLES
    )
    return (
        union_by_name(status_dfs)
        .drop(*_CAPTURE_PARTITION_COLUMNS, "batch_id")
        .selectExpr("request_id", "* EXCEPT (request_id)")
    )
