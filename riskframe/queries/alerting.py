"""Alarms and alerts from the streams of metric points, endpoint invocations and platform events."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.aggregates import union_by_name
from riskframe.operators.alarms import DriftAlarmConfig
from riskframe.operators.events import read_events, word_alerts
from riskframe.operators.partitioning import repartition_small_input
from riskframe.operators.settling import build_drift_monitor, build_health_monitor
from riskframe.sources.storage import generate_temp_path
from riskframe.sources.tables import read_table, read_table_stream
from riskframe.streaming import alarms, lifecycle, settling
from riskframe.streaming.feeds import await_feed_queries


def drift_alarm_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each period in which a project's drift alarm was raised or cleared."""
    output_dir = generate_temp_path(spark, "drift-alarms")
    alarms.start_drift_alarms(
        read_table_stream(spark, sf_dir, "metric_points"), output_dir
    ).awaitTermination()
    return alarms.read_current(spark, output_dir, "drift_notifications")


def drift_alarm_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the drift alarm over a sliding window of three periods."""
    output_dir = generate_temp_path(spark, "drift-windows")
    metric_points = read_table_stream(spark, sf_dir, "metric_points")
    alarms.start_drift_windows(
        metric_points, output_dir, DriftAlarmConfig(periods=3)
    ).awaitTermination()
    return alarms.read_current(spark, output_dir, "drift_windows")


def health_alarm_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each period in which an endpoint's challenger started breaching a latency or error threshold."""
    output_dir = generate_temp_path(spark, "health-alarms")
    alarms.start_health_alarms(
        read_table_stream(spark, sf_dir, "invocations"), output_dir
    ).awaitTermination()
    return alarms.read_current(spark, output_dir, "health_notifications")


def health_windows_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute latency and error metrics per endpoint, variant and five-minute window."""
    output_dir = generate_temp_path(spark, "health-windows")
    alarms.start_health_windows(
        read_table_stream(spark, sf_dir, "invocations"), output_dir
    ).awaitTermination()
    return alarms.read_current(spark, output_dir, "health_windows")


def settle_alarm_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each finalized drift and health period, with its late row count and whether it sent a notification."""
    output_dir = generate_temp_path(spark, "settling")
    monitors = {
        "metric_points": build_drift_monitor(),
        "invocations": build_health_monitor(),
    }
    queries = [
        settling.backfill_finalized_periods(
            read_table(spark, sf_dir, table), f"{output_dir}/{table}", monitor
        )
        for table, monitor in monitors.items()
    ]
    await_feed_queries(*queries)
    return union_by_name(
        settling.read_finalized_periods(spark, f"{output_dir}/{table}", monitor)
        for table, monitor in monitors.items()
    )


def route_lifecycle_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the platform events that match the routing rules of each alert mode, ``failures`` and ``all``."""
    output_dir = generate_temp_path(spark, "event-routing")
    lifecycle.start_routing(
        read_table_stream(spark, sf_dir, "lifecycle_events"), output_dir
    ).awaitTermination()
    return lifecycle.get_routed_table(spark, output_dir).read().drop("batch_id")


def lifecycle_alert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a formatted alert for each failed run, failed step and model version state change."""
    output_dir = generate_temp_path(spark, "lifecycle-alerts")
    lifecycle.start_alerts(
        read_table_stream(spark, sf_dir, "lifecycle_events"), output_dir
    ).awaitTermination()
    return (
        lifecycle.get_outbox_table(spark, output_dir)
        .read()
        .select("event_id", "kind", "subject", "body")
    )


def _load_archived_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return word_alerts(
        read_events(
            repartition_small_input(read_table(spark, sf_dir, "lifecycle_events"))
        )
    )


def format_alert_subjects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the kind, status and subject of each parseable archived event, regardless of source or field naming."""
    return (
        _load_archived_alerts(spark, sf_dir)
        .filter("readable")
        .select("event_id", "kind", "status", "subject")
        .distinct()
    )


def format_alert_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full alert for each archived event. Unknown or malformed events show up to 3,000 payload characters."""
    return (
        _load_archived_alerts(spark, sf_dir)
        .select("event_id", "kind", "subject", "body")
        .distinct()
    )
