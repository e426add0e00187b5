"""Helpers for starting streaming queries, and their shared settings."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.session import overridden
from riskframe.sources.storage import scratch_scope

# State grows with the number of distinct ids, so store it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and watermark settings for a streaming query.

    Without an ``interval``, such as "1 minute", the query processes the available data and stops. Without a
    ``max_lateness``, late rows are always included, but state is never evicted. With one, such as "7 days", state
    is bounded, and rows later than that may be dropped.
    """

    interval: str | None = None
    max_lateness: str | None = None

    def watermarked(self, stream: DataFrame, event_time_column: str) -> DataFrame:
        """Apply a watermark to the stream if ``max_lateness`` is set."""
        return (
            stream.withWatermark(event_time_column, self.max_lateness)
            if self.max_lateness
            else stream
        )

    def writer(self, stream: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer with the trigger and checkpoint location configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )


def deduplicate_within_batches(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch, for use before ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no map-side step, so a burst of redeliveries would all be shuffled to one task.
    """

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings = StreamSettings(),
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    mode: str = "update",
) -> StreamingQuery:
    """Apply ``prepare`` once to each micro-batch's new or updated rows and pass the result to ``write_batch``.

    After a failure, the last batch is replayed with the same id and rows, so ``write_batch`` must be idempotent. State
    is kept in RocksDB unless the session configures its own state store. In append ``mode``, only final rows are emitted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            prepared_df = prepare(batch_df).persist()
            try:
                write_batch(prepared_df, batch_id)
            finally:
                prepared_df.unpersist()

    # A query copies the session config on startup, so the overrides are only needed until it has started.
    with _QUERY_START_LOCK, ExitStack() as overrides:
        for key, value in _STATE_STORE_CONFIG.items():
            if stream.sparkSession.conf.get(key, None) is None:
                overrides.enter_context(overridden(stream.sparkSession, key, value))
        return (
            settings.writer(stream, checkpoint_dir)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )
