"""Streaming jobs that maintain per-period metrics and alarm notifications from metric points and endpoint calls.

Late data can update a period long after it ended, which can also change the alarm state of later periods. These jobs
therefore maintain a table of per-period metrics and recompute notifications only for the dates affected by each
micro-batch. Notifications that no longer apply are soft-deleted (marked ``withdrawn``), so that their recipients can
be sent a retraction.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.calendar import SECONDS_PER_DAY, to_utc_date
from riskframe.operators import alarms
from riskframe.operators.alarms import DriftAlarmConfig, HealthThresholds
from riskframe.sources.outputs import Table
from riskframe.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    deduplicate_within_batches,
)

_HEALTH_METRICS_SCHEMA = (
    "endpoint STRING, variant_name STRING, period_start TIMESTAMP, "
    "n_calls BIGINT, mean_latency_us DOUBLE, sum_4xx BIGINT, sum_5xx BIGINT, breaching BOOLEAN"
)

_SCHEMAS = {
    "drift_periods": "project STRING, period_start TIMESTAMP, max_value DOUBLE",
    "drift_windows": "project STRING, window_end TIMESTAMP, max_value DOUBLE, n_breaching INT, in_alarm BOOLEAN",
    "drift_notifications": (
        "project STRING, period_start TIMESTAMP, alarm_state STRING, max_value DOUBLE, withdrawn BOOLEAN"
    ),
    "health_windows": _HEALTH_METRICS_SCHEMA,
    "health_periods": _HEALTH_METRICS_SCHEMA,
    "health_notifications": (
        "endpoint STRING, alarm_name STRING, period_start TIMESTAMP, observed DOUBLE, withdrawn BOOLEAN"
    ),
}


def _get_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    return Table(spark, output_dir, name, f"{_SCHEMAS[name]}, date DATE", ["date"])


def read_current(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of this module's output tables, excluding withdrawn rows."""
    df = _get_table(spark, output_dir, name).read().drop("date")
    return (
        df.filter("NOT withdrawn").drop("withdrawn")
        if "withdrawn" in df.columns
        else df
    )


def _add_date_column(df: DataFrame, time_col: str = "period_start") -> DataFrame:
    return df.selectExpr("*", f"{to_utc_date(time_col)} AS date")


def _update_notifications(
    changed: DataFrame,
    periods: Table,
    notifications: Table,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    look_back_seconds: int,
) -> None:
    day_offsets = [
        timedelta(days)
        for days in range(math.ceil(look_back_seconds / SECONDS_PER_DAY) + 1)
    ]
    affected_dates = {
        row.date + offset
        for row in changed.select("date").distinct().collect()
        for offset in day_offsets
    }
    if not affected_dates:
        return
    is_affected = F.col("date").isin(affected_dates)
    is_in_look_back = F.col("date").isin(
        {date - offset for date in affected_dates for offset in day_offsets}
    )

    notifications.recover()
    current_df = _add_date_column(
        derive(periods.require().filter(is_in_look_back))
    ).filter(is_affected)
    stale_df = (
        notifications.read()
        .filter(is_affected)
        .join(current_df, list(keys), "left_anti")
    )
    notifications.rewrite(
        current_df.withColumn("withdrawn", F.lit(False)).unionByName(
            stale_df.withColumn("withdrawn", F.lit(True))
        )
    )


def _start_metrics_stream(
    metrics_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    settings: StreamSettings,
    after_upsert: Callable[[DataFrame, Table], None] = lambda changed, table: None,
) -> StreamingQuery:
    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        table.upsert(changed, keys)
        after_upsert(changed, table)

    return start_foreach_batch(
        metrics_df, f"{table.path}.checkpoint", upsert_batch, settings
    )


def start_drift_alarms(
    points_df: DataFrame,
    output_dir: str,
    alarm: DriftAlarmConfig = DriftAlarmConfig(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain ``drift_notifications``: a row whenever a project's drift alarm is raised or cleared."""
    spark = points_df.sparkSession
    keys = ["project", "period_start"]
    update_notifications = partial(
        _update_notifications,
        notifications=_get_table(spark, output_dir, "drift_notifications"),
        keys=keys,
        derive=partial(alarms.drift_transitions, alarm=alarm),
        look_back_seconds=alarm.periods * alarm.period_seconds,
    )
    periods_df = _add_date_column(
        alarms.drift_periods(settings.watermarked(points_df, "ts"), alarm)
    )
    return _start_metrics_stream(
        periods_df,
        _get_table(spark, output_dir, "drift_periods"),
        keys,
        settings,
        update_notifications,
    )


def start_drift_windows(
    points_df: DataFrame,
    output_dir: str,
    alarm: DriftAlarmConfig,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain ``drift_windows``, with the alarm's metrics for each non-empty sliding look-back window."""
    windows_df = _add_date_column(
        alarms.drift_windows(settings.watermarked(points_df, "ts"), alarm), "window_end"
    )
    table = _get_table(points_df.sparkSession, output_dir, "drift_windows")
    return _start_metrics_stream(windows_df, table, ["project", "window_end"], settings)


def _aggregate_health_periods(
    calls_df: DataFrame, limits: HealthThresholds, settings: StreamSettings
) -> DataFrame:
    deduplicated_df = deduplicate_within_batches(
        calls_df.drop("arrived_at"), "invocation_id"
    )
    return _add_date_column(
        alarms.health_periods(settings.watermarked(deduplicated_df, "ts"), limits)
    )


def start_health_windows(
    calls_df: DataFrame,
    output_dir: str,
    limits: HealthThresholds = HealthThresholds(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain ``health_windows``, with latency and error counts per endpoint, variant and period."""
    periods_df = _aggregate_health_periods(calls_df, limits, settings)
    table = _get_table(calls_df.sparkSession, output_dir, "health_windows")
    return _start_metrics_stream(
        periods_df, table, ["endpoint", "variant_name", "period_start"], settings
    )


def start_health_alarms(
    calls_df: DataFrame,
    output_dir: str,
    limits: HealthThresholds = HealthThresholds(),
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain ``health_notifications``, with one row each time an endpoint's monitored variant starts breaching."""
    spark = calls_df.sparkSession
    update_notifications = partial(
        _update_notifications,
        notifications=_get_table(spark, output_dir, "health_notifications"),
        keys=["endpoint", "alarm_name", "period_start"],
        derive=partial(alarms.health_alarms, limits=limits),
        look_back_seconds=limits.period_seconds,
    )
    periods_df = _aggregate_health_periods(
        calls_df.filter(F.col("variant_name") == limits.variant), limits, settings
    )
    table = _get_table(spark, output_dir, "health_periods")
    return _start_metrics_stream(
        periods_df, table, ["endpoint", "period_start"], settings, update_notifications
    )
