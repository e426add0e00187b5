"""Feeds: file streams ordered by an event-time column, so that jobs can use the watermark to detect timeouts.

A feed's current time is the maximum event time seen so far. A *heartbeat* is a row with only a timestamp, which
advances the watermark while the feed is idle. Rows may arrive out of order within a configured watermark delay. Spark
drops rows that are later than that, and ``await_feed_queries`` raises an error when it does.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.documents import pushdown_barrier
from riskframe.operators.partitioning import estimate_size_bytes
from riskframe.session import get_parallelism
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import publish_in_order
from riskframe.sources.tables import BYTES_PER_TASK, NO_AGE_LIMIT
from riskframe.streaming.runner import deduplicate_within_batches

END_OF_TIME = datetime(9000, 1, 1, tzinfo=timezone.utc)

_POLL_SECONDS = 5


class OutOfOrderError(Exception):
    """Raised when late rows were dropped by the watermark and are therefore missing from the output."""


@dataclass(frozen=True)
class FeedSettings:
    """A feed's trigger interval and watermark delay (``disorder_seconds``). The delay extends every timeout.

    Without an ``interval``, such as "1 minute", the query processes the available data and stops. Pending timeouts
    persist across restarts.
    """

    interval: str | None = None
    disorder_seconds: int = 60

    def __post_init__(self) -> None:
        if self.disorder_seconds < 1:
            raise ValueError(
                "Rows of one time may come in different batches, so the margin must be a second or more."
            )


@dataclass(frozen=True)
class Feed:
    """A directory of Parquet files with a declared schema, ordered across files by the event-time column ``clock``."""

    spark: SparkSession
    folder: str
    schema: str
    clock: str

    def deliver(self, df: DataFrame, name: str, least_batches: int = 2) -> None:
        """Publish a stored, possibly unsorted table to the feed in event-time order. Idempotent for each ``name``."""
        n_files = max(
            least_batches * get_parallelism(self.spark),
            math.ceil(estimate_size_bytes(df) / BYTES_PER_TASK),
        )
        # Salt with a row hash so that many rows with the same timestamp can be spread across several files.
        salted_df = df.selectExpr("*", "xxhash64(*) AS _lot")
        publish_in_order(
            salted_df.repartitionByRange(n_files, self.clock, "_lot").drop("_lot"),
            self.folder,
            name,
        )

    def tick(self, now: datetime) -> None:
        """Publish a heartbeat with the given timestamp."""
        heartbeat_df = create_local_dataframe(
            self.spark, [{self.clock: now}], self.schema
        )
        publish_in_order(heartbeat_df, self.folder, f"heartbeat-{now.timestamp()}")

    def replay_to_end(self, history_df: DataFrame) -> None:
        """Publish the full history, then a final heartbeat that expires all pending timeouts. Idempotent."""
        self.deliver(history_df, "history")
        self.tick(END_OF_TIME)

    def stream(self) -> DataFrame:
        """Stream the feed from the beginning, in micro-batches of one file per task."""
        source_options = {
            "maxFilesPerTrigger": get_parallelism(self.spark),
            "maxFileAge": NO_AGE_LIMIT,
        }
        reader = self.spark.readStream.schema(self.schema).options(**source_options)
        return reader.parquet(self.folder, recursiveFileLookup=True)


def watermark_and_deduplicate(
    stream_df: DataFrame,
    time_col: str,
    condition: str,
    id_col: str | None,
    settings: FeedSettings,
) -> DataFrame:
    """Apply a watermark, then filter by the SQL ``condition``. Filtered-out rows still advance the watermark.

    If ``id_col`` is given, deduplicate on it. Each ID is kept in state only until the watermark passes it.
    """
    deduplicated_df = (
        deduplicate_within_batches(stream_df, id_col, time_col) if id_col else stream_df
    )
    watermarked_df = deduplicated_df.withWatermark(
        time_col, f"{settings.disorder_seconds} seconds"
    )
    # Spark would push a plain filter below the watermark, dropping heartbeats before they could advance it.
    filtered_df = (
        watermarked_df.selectExpr("*", f"{pushdown_barrier(condition)} AS _wanted")
        .filter("_wanted")
        .drop("_wanted")
    )
    return (
        filtered_df.dropDuplicatesWithinWatermark([id_col]) if id_col else filtered_df
    )


def await_feed_queries(*queries: StreamingQuery) -> None:
    """Wait for feed queries to terminate. If any query fails or drops late rows, stop all of them and raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_queries.append(query)
            state_operators = (
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
            if any(operator.numRowsDroppedByWatermark for operator in state_operators):
                raise OutOfOrderError(
                    f"Stream {query.id} got rows whose time had passed. Replay it with a wider margin."
                )
    finally:
        for query in queries:
            query.stop()
