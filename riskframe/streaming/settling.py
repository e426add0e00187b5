"""Streaming finalization of alarm periods, following the rules in ``riskframe.operators.settling``.

The state for each alarm and target is small: the aggregates of its open periods and its last breached period. An
event-time timeout is set for the next period close, so periods close and alarms clear even if no more rows arrive for
that key. Closed periods are never revised, and state is removed as soon as no period is open. Rows are pre-aggregated
before the shuffle, so a hot target costs no more to shuffle than a low-volume one.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from riskframe.functions.literals import text, texts
from riskframe.functions.numeric import present
from riskframe.operators.aggregates import aggregate, merge_by_group, union_by_name
from riskframe.operators.settling import PERIOD_KEY, MonitorSpec
from riskframe.sources.outputs import Table
from riskframe.streaming.feeds import Feed, FeedSettings, watermark_and_deduplicate
from riskframe.streaming.runner import StreamSettings, start_foreach_batch

ARRIVAL_TIME_COLUMN = "arrived_at"

_AGGREGATE_KEYS = ("alarm_name", "target", "period_no")
_AGGREGATE_FIELDS = (
    "period_no BIGINT, n_rows BIGINT, n_values BIGINT, total DOUBLE, greatest DOUBLE"
)
_STATE_SCHEMA = f"open_periods ARRAY<STRUCT<{_AGGREGATE_FIELDS}>>, last_breach BIGINT"
_EVALUATION_FIELDS = (
    "n_on_time BIGINT, observed DOUBLE, alarm_state STRING, notified BOOLEAN"
)

_SCHEMAS = {
    "closed_periods": f"alarm_name STRING, target STRING, period_start TIMESTAMP, {_EVALUATION_FIELDS}",
    "notifications": "alarm_name STRING, target STRING, period_start TIMESTAMP, observed DOUBLE, alarm_state STRING",
    # Late rows also keep all of their source columns.
    "late_rows": "target STRING, period_start TIMESTAMP",
}


class _Tally(NamedTuple):
    n_rows: int = 0
    n_values: int = 0
    total: float = 0.0
    greatest: float = -math.inf

    def plus(
        self, n_rows: int, n_values: int, total: float, greatest: float
    ) -> "_Tally":
        if not n_values:
            return self._replace(n_rows=self.n_rows + n_rows)
        return _Tally(
            self.n_rows + n_rows,
            self.n_values + n_values,
            self.total + total,
            max(self.greatest, greatest),
        )

    def observed(self, statistic: str) -> float | None:
        if not self.n_values:
            return None
        return {
            "max": self.greatest,
            "sum": self.total,
            "avg": self.total / self.n_values,
        }[statistic]


def get_finalized_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Return the ``closed_periods``, ``notifications`` or ``late_rows`` table. Each batch only adds its own partition."""
    return Table(
        spark,
        output_dir,
        name,
        f"{_SCHEMAS[name]}, batch_id BIGINT",
        ["batch_id"],
        regroup=False,
    )


def _aggregate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregations = [
        ([], "count_all"),
        ("value", "count"),
        ("value", "sum"),
        ("value", "max"),
        (ARRIVAL_TIME_COLUMN, "max"),
    ]
    for batch in batches:
        aggregated = (
            pa.table(batch)
            .group_by(_AGGREGATE_KEYS, use_threads=False)
            .aggregate(aggregations)
        )
        yield from aggregated.rename_columns(
            [*_AGGREGATE_KEYS, *_Tally._fields, ARRIVAL_TIME_COLUMN]
        ).to_batches()


def _compute_partial_aggregates(on_time_df: DataFrame, watch: MonitorSpec) -> DataFrame:
    stack_args = ", ".join(
        f"{text(rule.name)}, {present(rule.column)}" for rule in watch.rules
    )
    metrics_df = on_time_df.selectExpr(
        f"stack({len(watch.rules)}, {stack_args}) AS (alarm_name, value)",
        f"{watch.target} AS target",
        f"{watch.period_no} AS period_no",
        ARRIVAL_TIME_COLUMN,
    )
    # Reuse the original arrival time field: its watermark metadata is how Spark identifies the event-time column.
    schema = StructType.fromDDL(
        f"alarm_name STRING, target STRING, {_AGGREGATE_FIELDS}"
    ).add(metrics_df.schema[ARRIVAL_TIME_COLUMN])
    return metrics_df.mapInArrow(_aggregate_arrow_batches, schema)


def _close_periods(
    watch: MonitorSpec,
    key: tuple[str, str],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge any new partial aggregates, close the periods due at the watermark in order, and set the next timeout."""
    (rule,) = (rule for rule in watch.rules if rule.name == key[0])
    stored_periods, last_breach = state.getOption or ((), None)
    open_periods = defaultdict(
        _Tally, {period: _Tally(*stats) for period, *stats in stored_periods}
    )
    for batch in arrivals:
        for period, *stats in zip(
            *(batch[column].tolist() for column in ("period_no", *_Tally._fields))
        ):
            open_periods[period] = open_periods[period].plus(*stats)

    def get_close_time_ms(period: int) -> int:
        return 1000 * (period * watch.period_seconds + watch.seconds_open)

    def is_in_alarm(period: int) -> bool:
        return last_breach is not None and period - last_breach < rule.periods

    period_heap = sorted(open_periods)
    closed_rows = []
    while (
        period_heap
        and get_close_time_ms(period_heap[0]) <= state.getCurrentWatermarkMs()
    ):
        period = heapq.heappop(period_heap)
        period_agg, was_in_alarm = open_periods.pop(period), is_in_alarm(period - 1)
        if rule.is_breached_by(observed := period_agg.observed(rule.statistic)):
            last_breach = period
        if (in_alarm := is_in_alarm(period)) and period + 1 not in open_periods:
            # The next period must close even if it receives no rows, otherwise the alarm would not clear.
            open_periods[period + 1] = _Tally()
            heapq.heappush(period_heap, period + 1)
        notified = in_alarm != was_in_alarm and (in_alarm or rule.reports_recovery)
        closed_rows.append(
            (
                *key,
                period,
                period_agg.n_rows,
                observed,
                "ALARM" if in_alarm else "OK",
                notified,
            )
        )

    if period_heap:
        state.update(
            (
                [(period, *period_agg) for period, period_agg in open_periods.items()],
                last_breach,
            )
        )
        state.setTimeoutTimestamp(get_close_time_ms(period_heap[0]))
    else:
        state.remove()
    if closed_rows:
        yield pd.DataFrame(
            closed_rows,
            columns=[
                *_AGGREGATE_KEYS,
                "n_on_time",
                "observed",
                "alarm_state",
                "notified",
            ],
        )


def closed_periods(
    stream: DataFrame, watch: MonitorSpec, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return an append-mode stream that emits each period as it closes, using ``arrived_at`` as the event time."""
    on_time_df = watermark_and_deduplicate(
        stream,
        ARRIVAL_TIME_COLUMN,
        f"{watch.used} AND NOT {watch.is_late}",
        watch.identifier,
        settings,
    )
    by_alarm = _compute_partial_aggregates(on_time_df, watch).groupBy(
        "alarm_name", "target"
    )
    closed_df = by_alarm.applyInPandasWithState(
        partial(_close_periods, watch),
        f"alarm_name STRING, target STRING, period_no BIGINT, {_EVALUATION_FIELDS}",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return closed_df.selectExpr(
        "* EXCEPT (period_no)", f"{watch.start_of('period_no')} AS period_start"
    )


def start_period_finalization(
    stream: DataFrame,
    output_dir: str,
    watch: MonitorSpec,
    settings: FeedSettings = FeedSettings(),
) -> StreamingQuery:
    """Start a query that appends to ``closed_periods``, ``notifications`` and ``late_rows``.

    Every row matching ``watch.used`` is eventually accounted for in these tables.
    """
    late_df = watermark_and_deduplicate(
        stream,
        ARRIVAL_TIME_COLUMN,
        f"{watch.used} AND {watch.is_late}",
        watch.identifier,
        settings,
    )
    late_with_period_df = late_df.selectExpr(
        "*",
        f"{watch.target} AS target",
        f"{watch.start_of(watch.period_no)} AS period_start",
    )
    streams_by_kind = {
        "closed": closed_periods(stream, watch, settings),
        "late": late_with_period_df,
    }
    combined_df = union_by_name(
        df.selectExpr(f"struct(*) AS {kind}") for kind, df in streams_by_kind.items()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        closed_df, late_df = (
            batch_df.where(f"{kind} IS NOT NULL").select(f"{kind}.*")
            for kind in streams_by_kind
        )
        for name, output_df in zip(
            _SCHEMAS, (closed_df, closed_df.where("notified").drop("notified"), late_df)
        ):
            table = get_finalized_table(batch_df.sparkSession, output_dir, name)
            table.overwrite_partitions(
                output_df.selectExpr("*", f"{batch_id}L AS batch_id")
            )

    checkpoint_dir = f"{output_dir}/settling.checkpoint"
    return start_foreach_batch(
        combined_df,
        checkpoint_dir,
        write_batch,
        StreamSettings(settings.interval),
        mode="append",
    )


def backfill_finalized_periods(
    history_df: DataFrame, output_dir: str, watch: MonitorSpec
) -> StreamingQuery:
    """Replay a stored table, which need not be sorted, as a bounded feed and run ``start_period_finalization`` on it."""
    feed = Feed(
        history_df.sparkSession,
        f"{output_dir}/feed",
        history_df.schema.toNullable().toDDL(),
        ARRIVAL_TIME_COLUMN,
    )
    feed.replay_to_end(history_df)
    return start_period_finalization(feed.stream(), output_dir, watch)


def read_finalized_periods(
    spark: SparkSession, output_dir: str, watch: MonitorSpec
) -> DataFrame:
    """Return the closed periods with their current late row counts, in the schema of ``finalize_alarm_periods``."""
    closed_df, late_df = (
        get_finalized_table(spark, output_dir, name).read()
        for name in ("closed_periods", "late_rows")
    )
    alarm_name_expr = (
        f"explode({texts(rule.name for rule in watch.rules)}) AS alarm_name"
    )
    late_counts_df = aggregate(
        late_df, ["target", "period_start"], "count(*) AS n_late"
    ).selectExpr("*", alarm_name_expr)
    return merge_by_group([closed_df, late_counts_df], PERIOD_KEY).selectExpr(
        *PERIOD_KEY,
        *(f"coalesce({column}, 0) AS {column}" for column in ("n_on_time", "n_late")),
        "observed",
        "coalesce(alarm_state, 'OK') AS alarm_state",
        "notified IS TRUE AS notified",
    )
