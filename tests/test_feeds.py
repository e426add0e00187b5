"""Tests for streaming jobs on ordered feeds: period finalization and request-response joins. All data is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from riskframe.operators.alarms import DriftAlarmConfig
from riskframe.operators.settling import build_drift_monitor, finalize_alarm_periods
from riskframe.schema import TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.outputs import Table
from riskframe.streaming import pairing, settling
from riskframe.streaming.feeds import (
    END_OF_TIME,
    Feed,
    FeedSettings,
    OutOfOrderError,
    await_feed_queries,
)
from tests.helpers import NAN, assert_rows_equal, at, collect_sorted_rows

FEED_SETTINGS = FeedSettings(disorder_seconds=1)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


def add(feed, *rows):
    create_local_dataframe(feed.spark, rows, feed.schema).coalesce(1).write.parquet(
        feed.folder, "append"
    )


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def make_metric_point(seconds, value, delay=0, project="cards"):
    return (
        project,
        "Risk/Drift",
        "OverallPSI_Max",
        value,
        at(seconds),
        at(seconds + delay),
    )


def make_invocation(
    invocation_id, seconds, delay=0, latency_us=1.0, errors_5xx=0, variant="Challenger"
):
    return (
        invocation_id,
        at(seconds),
        at(seconds + delay),
        "shop",
        variant,
        latency_us,
        None,
        errors_5xx,
    )


@pytest.fixture
def points(spark, tmp_path):
    return Feed(
        spark, f"{tmp_path}/points", TABLE_SCHEMAS["metric_points"], "arrived_at"
    )


def test_timer_clears_idle_alarm_exactly_once_despite_failure(
    spark, points, output, monkeypatch
):
    def run_stream():
        await_feed_queries(
            query := settling.start_period_finalization(
                points.stream(), output, build_drift_monitor(), FEED_SETTINGS
            )
        )
        notifications_df = settling.get_finalized_table(
            spark, output, "notifications"
        ).read()
        return collect_sorted_rows(
            notifications_df, "period_start", "alarm_state", "observed"
        ), count_state_rows(query)

    def fail_after_notifying(table, df, original_overwrite=Table.overwrite_partitions):
        original_overwrite(table, df)
        if table.name == "notifications" and not df.isEmpty():
            raise OSError("stopped on purpose")

    input_rows = [
        make_metric_point(10, 0.1),
        make_metric_point(299, 0.25, delay=600.999),
        make_metric_point(299, 0.9, delay=601),
        make_metric_point(950, NAN),
    ]
    add(points, *input_rows)
    assert run_stream() == ([(at(0), "ALARM", 0.25)], 1)
    file_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(output, "closed_periods").rglob("*.parquet")
    }

    points.tick(at(1202))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "overwrite_partitions", fail_after_notifying)
        run_stream()
    assert run_stream() == ([(at(0), "ALARM", 0.25), (at(300), "OK", None)], 0)
    assert file_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in file_mtimes.items()
    )

    periods = [(at(0), 2, 1, 0.25, "ALARM", True), (at(300), 0, 0, None, "OK", True)]
    expected = [("drift", "cards", *period) for period in periods]
    assert_rows_equal(
        settling.read_finalized_periods(spark, output, build_drift_monitor()), expected
    )
    assert_rows_equal(
        finalize_alarm_periods(
            create_local_dataframe(spark, input_rows, points.schema),
            build_drift_monitor(),
        ),
        expected,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/late_rows"), "metric_value", "arrived_at"
    ) == [(0.9, at(900))]

    add(points, make_metric_point(20, 0.7))
    with pytest.raises(OutOfOrderError):
        run_stream()


def test_multi_period_lookback_matches_batch_result_across_micro_batches(
    spark, points, output
):
    rng = random.Random(3)
    monitor = build_drift_monitor(
        DriftAlarmConfig(limit=0.9, period_seconds=60, periods=3), grace_seconds=30
    )
    delays = (-200, 0, 10, 30, 89, 400)
    input_rows = [
        make_metric_point(
            rng.randrange(6000), rng.random(), rng.choice(delays), rng.choice("aaab")
        )
        for _ in range(300)
    ]
    points_df = create_local_dataframe(
        spark, input_rows + input_rows[:20], points.schema
    ).coalesce(2)
    points.deliver(points_df, "history", least_batches=3)
    points.replay_to_end(points_df)
    await_feed_queries(
        query := settling.start_period_finalization(
            points.stream(), output, monitor, FEED_SETTINGS
        )
    )

    expected = finalize_alarm_periods(points_df, monitor).collect()
    assert {
        (row.alarm_state, row.n_on_time == 0) for row in expected if row.n_late
    } >= {("ALARM", True), ("OK", True)}
    assert sum(row.n_on_time + row.n_late for row in expected) == 320
    assert_rows_equal(settling.read_finalized_periods(spark, output, monitor), expected)
    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert (
        len(state_row_counts) > 3
        and max(state_row_counts) <= 2
        and state_row_counts[-1] == 0
    )


def test_hot_key_is_pre_aggregated_before_shuffle(spark):
    columns = (
        "'hot' AS project",
        "id / 1e6 AS metric_value",
        "timestamp_millis(id) AS ts",
        "ts AS arrived_at",
    )
    partial_aggregates = settling._compute_partial_aggregates(
        spark.range(0, 200_000, 1, 2).selectExpr(*columns), build_drift_monitor()
    ).collect()
    assert (
        len(partial_aggregates) <= 20
        and sum(row.n_rows for row in partial_aggregates) == 200_000
    )


def test_joins_requests_and_responses_across_batches_in_any_arrival_order(
    spark, tmp_path, output
):
    request_feed = pairing.create_request_feed(spark, f"{tmp_path}/in")
    response_feed = pairing.create_response_feed(spark, f"{tmp_path}/out")
    requests = {
        n: (n, at(seconds), "shop/eu", "text/csv", f"body {n}")
        for n, seconds in enumerate((0, 0, 0, 2000, 2000))
    }
    responses = {
        n: (n, at(seconds), [n / 10], n)
        for n, seconds in {0: 600, 1: 600.001, 3: 1999, 4: 2000, 9: 9000}.items()
    }

    def run_stream():
        await_feed_queries(
            query := pairing.start_pairing(
                request_feed.stream(),
                response_feed.stream(),
                output,
                pace=FEED_SETTINGS,
            )
        )
        return collect_sorted_rows(
            pairing.read_pairs(spark, output), "request_id", "status"
        ), count_state_rows(query)

    add(request_feed, requests[0], requests[1], requests[2], requests[2])
    add(response_feed, *responses.values(), responses[0])
    output_rows, n_state_rows_before = run_stream()
    assert output_rows == [(0, "paired")]

    add(request_feed, requests[0], requests[3], requests[4], {"received_at": at(2500)})
    add(response_feed, responses[9])
    output_rows, n_state_rows_after = run_stream()
    assert output_rows == [
        (0, "paired"),
        (1, "stray"),
        (1, "unanswered"),
        (2, "unanswered"),
        (3, "stray"),
        (4, "paired"),
    ]
    assert 0 < n_state_rows_after < n_state_rows_before

    for feed in (request_feed, response_feed):
        feed.tick(END_OF_TIME)
    assert run_stream() == (sorted([*output_rows, (3, "unanswered"), (9, "stray")]), 0)
    batch_dfs = create_local_dataframe(
        spark, requests.values(), request_feed.schema
    ), create_local_dataframe(spark, responses.values(), response_feed.schema)
    assert_rows_equal(
        pairing.read_pairs(spark, output),
        pairing.join_requests_and_responses(*batch_dfs).collect(),
    )
    assert collect_sorted_rows(
        pairing.join_requests_and_responses(*batch_dfs, 601).filter("request_id = 1"),
        "status",
        "body",
    ) == [("paired", "body 1")]
    assert list(
        Path(output, "paired_captures").glob("date=2025-03-01/endpoint_key=shop-eu*")
    )


def test_writes_new_pairs_without_dynamic_partition_overwrite(
    spark, output, monkeypatch
):
    option_values = []
    table = pairing.get_pairing_table(spark, output, "paired")

    def record_option(writer, key, value, original_option=DataFrameWriter.option):
        option_values.append(value)
        return original_option(writer, key, value)

    monkeypatch.setattr(DataFrameWriter, "option", record_option)
    pairs = [
        {
            "request_id": n,
            "date": at(0).date(),
            "endpoint_key": f"shop{n}",
            "batch_id": 0,
        }
        for n in range(2)
    ]
    table.overwrite_partitions(create_local_dataframe(spark, pairs, table.schema))
    assert (
        collect_sorted_rows(table.read(), "request_id") == [(0,), (1,)]
        and "dynamic" not in option_values
    )
