"""Streaming jobs that route platform events and generate alerts for those that match the routing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.events import (
    MODES,
    SERVICE,
    read_events,
    route_events,
    word_alerts,
)
from riskframe.sources.outputs import Table
from riskframe.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    deduplicate_within_batches,
)

_ROUTED_SCHEMA = (
    "alert_mode STRING, event_id BIGINT, kind STRING, received_at TIMESTAMP"
)
_ROUTED_COLUMNS = ("alert_mode", "event_id", "kind", "received_at")


def _get_batch_partitioned_table(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> Table:
    return Table(
        spark,
        output_dir,
        name,
        f"{schema}, batch_id BIGINT",
        ["batch_id"],
        regroup=False,
    )


def get_routed_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the ``routed_events`` table, which has one row per event and matching alert mode."""
    return _get_batch_partitioned_table(
        spark, output_dir, "routed_events", _ROUTED_SCHEMA
    )


def get_outbox_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the ``alert_outbox`` table, which has one ready-to-send alert per matching event."""
    return _get_batch_partitioned_table(
        spark,
        output_dir,
        "alert_outbox",
        f"{_ROUTED_SCHEMA}, subject STRING, body STRING",
    )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for malformed events that might belong in ``table``, each with its error reason."""
    schema = "event_id BIGINT, received_at TIMESTAMP, payload STRING, problem STRING"
    return _get_batch_partitioned_table(
        table.spark, table.folder, f"{table.name}_quarantine", schema
    )


def _start_append_stream(
    routed_df: DataFrame, columns: Sequence[str], table: Table, settings: StreamSettings
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_expr = f"{batch_id}L AS batch_id"
        table.overwrite_partitions(
            batch_df.filter("problem IS NULL").selectExpr(*columns, batch_id_expr)
        )
        malformed_df = batch_df.filter("problem IS NOT NULL").select(
            "event_id", "received_at", "payload", "problem"
        )
        get_quarantine_table(table).overwrite_partitions(
            malformed_df.selectExpr("*", batch_id_expr)
        )

    # Deduplicate redeliveries last, so that only matching events go through Python and take up space in state.
    keys = ["alert_mode", "event_id", "received_at"]
    projected_df = deduplicate_within_batches(
        routed_df.selectExpr(
            *columns, "problem", "IF(readable, NULL, payload) AS payload"
        ),
        *keys,
    )
    deduplicated_df = settings.watermarked(projected_df, "received_at").dropDuplicates(
        keys
    )
    return start_foreach_batch(
        deduplicated_df, f"{table.path}.checkpoint", write_batch, settings
    )


def start_routing(
    events_df: DataFrame,
    output_dir: str,
    modes: Sequence[str] = MODES,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Append to ``routed_events`` with exactly-once semantics. Malformed events go to its quarantine table."""
    routed_df = route_events(read_events(events_df), modes)
    return _start_append_stream(
        routed_df,
        _ROUTED_COLUMNS,
        get_routed_table(events_df.sparkSession, output_dir),
        settings,
    )


def start_alerts(
    events_df: DataFrame,
    output_dir: str,
    service: str = SERVICE,
    mode: str = "failures",
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Append to ``alert_outbox`` with exactly-once semantics. Malformed events go to its quarantine table."""
    alerts_df = word_alerts(route_events(read_events(events_df), [mode]), service)
    outbox_table = get_outbox_table(events_df.sparkSession, output_dir)
    return _start_append_stream(
        alerts_df, [*_ROUTED_COLUMNS, "subject", "body"], outbox_table, settings
    )
