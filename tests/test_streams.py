"""Check that streaming matches batch despite late data, redeliveries, restarts and failures. Payloads are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from riskframe.operators import alarms as rules
from riskframe.operators.alarms import DriftAlarmConfig
from riskframe.operators.drift import BaselineProfile
from riskframe.queries.alerting import format_alert_bodies
from riskframe.schema import TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.outputs import Table
from riskframe.sources.tables import read_table, read_table_stream
from riskframe.streaming import alarms
from riskframe.streaming.drift import start_window_psi, get_window_psi_table
from riskframe.streaming.runner import StreamSettings, deduplicate_within_batches
from tests.helpers import (
    NAN,
    assert_rows_equal,
    at,
    collect_sorted_rows,
    read_parquet_rows,
)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that appends rows to an input table and reads the table as a stream."""
    configure("spark.sql.shuffle.partitions", "2")

    def append_rows(table_name, *rows):
        create_local_dataframe(spark, rows, TABLE_SCHEMAS[table_name]).coalesce(
            1
        ).write.parquet(f"{tmp_path}/{table_name}.parquet", "append")
        return read_table_stream(spark, str(tmp_path), table_name)

    return append_rows


def make_metric_point(seconds, value):
    return "cards", "Risk/Drift", "OverallPSI_Max", value, at(seconds), at(seconds)


def make_invocation(
    invocation_id,
    seconds,
    latency_us=1.0,
    errors_4xx=0,
    errors_5xx=0,
    variant="Challenger",
):
    return (
        invocation_id,
        at(seconds),
        at(seconds),
        "shop",
        variant,
        latency_us,
        errors_4xx,
        errors_5xx,
    )


def test_late_metric_point_updates_notifications_across_midnight(
    spark, deliver, output
):
    initial_stream = deliver(
        "metric_points",
        make_metric_point(0, 0.25),
        make_metric_point(299, 0.1),
        make_metric_point(900, NAN),
        make_metric_point(1200, 0.2499),
    )
    alarms.start_drift_alarms(initial_stream, output).awaitTermination()
    notifications_df = alarms.read_current(spark, output, "drift_notifications").drop(
        "project"
    )
    assert_rows_equal(notifications_df, [(at(0), "ALARM", 0.25), (at(300), "OK", None)])

    alarms.start_drift_alarms(
        deliver(
            "metric_points", make_metric_point(-1, 0.9), make_metric_point(300, 0.1)
        ),
        output,
    ).awaitTermination()
    notifications_df = alarms.read_current(spark, output, "drift_notifications").drop(
        "project"
    )
    assert_rows_equal(
        notifications_df, [(at(-300), "ALARM", 0.9), (at(300), "OK", 0.1)]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/drift_notifications").filter("withdrawn"),
        "period_start",
    ) == [(at(0),)]


def test_longer_lookback_keeps_alarm_active_across_gaps(spark):
    config = DriftAlarmConfig(limit=0.5, period_seconds=60, periods=3)
    points = [
        make_metric_point(0, 0.5),
        make_metric_point(70, 0.4),
        make_metric_point(180, 0.7),
        make_metric_point(600, 0.6),
    ]
    periods_df = rules.drift_periods(
        create_local_dataframe(spark, points, TABLE_SCHEMAS["metric_points"]), config
    )
    assert collect_sorted_rows(
        rules.drift_transitions(periods_df, config), "period_start", "alarm_state"
    ) == [
        (at(0), "ALARM"),
        (at(360), "OK"),
        (at(600), "ALARM"),
        (at(780), "OK"),
    ]


def test_health_alarms_use_exclusive_thresholds_and_recover_from_failed_batch(
    spark, deliver, output, monkeypatch
):
    boundary_invocation = make_invocation(1, 0, 500_000.0, 10, 1)
    other_invocations = [
        make_invocation(2, 1, NAN, None, None),
        make_invocation(3, 300, 600_000.0),
        make_invocation(4, 0, 9e9, 99, 99, variant="Champion"),
    ]
    alarms.start_health_alarms(
        deliver("invocations", boundary_invocation, *other_invocations), output
    ).awaitTermination()

    def raise_storage_error(*args, **kwargs):
        raise OSError("storage went away")

    late_stream = deliver(
        "invocations",
        boundary_invocation,
        make_invocation(5, 2, None, errors_5xx=1),
        make_invocation(6, 600, 700_000.0),
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(rules, "health_alarms", raise_storage_error)
        alarms.start_health_alarms(late_stream, output).awaitTermination()
    alarms.start_health_alarms(late_stream, output).awaitTermination()

    assert_rows_equal(
        alarms.read_current(spark, output, "health_notifications"),
        [
            ("shop", "invocation_5xx", at(0), 2.0),
            ("shop", "latency_high", at(300), 600_000.0),
        ],
    )


def test_redeliveries_are_deduplicated_locally_before_shuffle(spark):
    skewed_df = spark.range(0, 3000, 1, 2).selectExpr(
        "IF(id % 3 = 0, -1, id) AS call_id"
    )
    assert collect_sorted_rows(deduplicate_within_batches(skewed_df, "call_id")) == [
        (-1,),
        (-1,),
        *((i,) for i in range(3000) if i % 3),
    ]


def test_watermark_bounds_state_size(spark, deliver, output):
    settings = StreamSettings(max_lateness="1 hour")
    for invocations in (
        [make_invocation(1, 0), make_invocation(2, 36_000)],
        [make_invocation(3, 1), make_invocation(4, 35_000)],
    ):
        query = alarms.start_health_windows(
            deliver("invocations", *invocations), output, settings=settings
        )
        query.awaitTermination()

    windows_df = alarms.read_current(spark, output, "health_windows")
    assert collect_sorted_rows(windows_df, "period_start", "n_calls") == [
        (at(0), 1),
        (at(34_800), 1),
        (at(36_000), 1),
    ]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2, 2]


def test_rows_arriving_days_late_update_drift_window(spark, deliver, output):
    profile = BaselineProfile({"v1": [0.0]}, {"v1": [1, 1]})
    for rows in ([(0, 1.0), (5 * 86_400, None)], [(21_599, -1.0)]):
        transaction_stream = deliver(
            "recent_transactions",
            *({"captured_at": at(seconds), "v1": v1} for seconds, v1 in rows),
        )
        start_window_psi(transaction_stream, profile, output).awaitTermination()
    psi_df = get_window_psi_table(spark, output).read()
    assert collect_sorted_rows(psi_df, "window_start", "n_values", "severity") == [
        (at(0), 2, "OK"),
        (at(5 * 86_400), 0, "HIGH"),
    ]


def test_every_archived_event_has_one_message(spark, tables):
    payloads = {
        row["event_id"]: row["payload"] or ""
        for row in read_parquet_rows(tables, "lifecycle_events")
    }
    messages = format_alert_bodies(spark, tables).collect()
    assert sorted(message.event_id for message in messages) == sorted(payloads)
    for message in messages:
        assert message.body.startswith("Service: card-risk\nEvent: ")
        assert (
            message.kind != "other" or payloads[message.event_id][:3000] in message.body
        )
