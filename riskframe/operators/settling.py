"""Alarm periods that are finalized after a grace period, so reported results are never revised.

Rows are assigned to periods by event time (``ts``). A row is late if its ``arrived_at`` is at or after its period's
close; late rows are counted but not evaluated. Lateness depends only on the row itself, so batch and streaming results
match regardless of micro-batch boundaries. This module defines the rules and the batch implementation; see
``riskframe.streaming.settling`` for the streaming one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.literals import double_literal, text
from riskframe.functions.numeric import present
from riskframe.operators.aggregates import aggregate
from riskframe.operators.alarms import DriftAlarmConfig, HealthThresholds

GRACE_SECONDS = 600
PERIOD_KEY = ("alarm_name", "target", "period_start")


@dataclass(frozen=True)
class AlarmRule:
    """An alarm on the ``max``, ``avg`` or ``sum`` of a column. A breach keeps it active for ``periods`` periods."""

    name: str
    statistic: str
    column: str
    limit: float
    breaches_at_limit: bool = False
    reports_recovery: bool = False
    periods: int = 1

    def is_breached_by(self, observed: float | None) -> bool:
        """Return whether the observed value breaches the limit. A missing value never does."""
        return observed is not None and (
            observed > self.limit or self.breaches_at_limit and observed == self.limit
        )


@dataclass(frozen=True)
class MonitorSpec:
    """Alarm rules evaluated per ``target`` on the rows that match the SQL predicate ``used``.

    If ``identifier`` is set, rows are deduplicated on that column.
    """

    used: str
    target: str
    rules: tuple[AlarmRule, ...]
    period_seconds: int
    grace_seconds: int = GRACE_SECONDS
    identifier: str | None = None

    def __post_init__(self) -> None:
        if (
            self.period_seconds < 1
            or self.grace_seconds < 0
            or min(rule.periods for rule in self.rules) < 1
        ):
            raise ValueError(
                f"Periods must be positive, and the grace time must not be negative: {self}"
            )

    @property
    def period_no(self) -> str:
        """SQL expression for a row's period number, counted from the Unix epoch."""
        period_micros = f"{self.period_seconds * 1_000_000}L"
        return f"((unix_micros(ts) - pmod(unix_micros(ts), {period_micros})) DIV {period_micros})"

    def start_of(self, period_no: str) -> str:
        """Return SQL for a period's start timestamp."""
        return f"timestamp_seconds({period_no} * {self.period_seconds})"

    @property
    def seconds_open(self) -> int:
        """Seconds from a period's start to its close, including the grace period."""
        return self.period_seconds + self.grace_seconds

    @property
    def is_late(self) -> str:
        """SQL predicate for whether a row arrived at or after its period's close."""
        return f"(arrived_at >= timestamp_seconds({self.period_no} * {self.period_seconds} + {self.seconds_open}))"


def build_drift_monitor(
    alarm: DriftAlarmConfig = DriftAlarmConfig(), grace_seconds: int = GRACE_SECONDS
) -> MonitorSpec:
    """Build the monitor for the ``drift`` alarm on each project's metric points, with recovery notifications."""
    rule = AlarmRule(
        "drift", "max", "metric_value", alarm.limit, True, True, alarm.periods
    )
    return MonitorSpec(
        alarm.is_watched, "project", (rule,), alarm.period_seconds, grace_seconds
    )


def build_health_monitor(
    limits: HealthThresholds = HealthThresholds(), grace_seconds: int = GRACE_SECONDS
) -> MonitorSpec:
    """Build the monitor for latency and error alarms on invocations of each endpoint's monitored variant."""
    rules = (
        AlarmRule("latency_high", "avg", "latency_us", limits.max_latency_us),
        AlarmRule("invocation_4xx", "sum", "errors_4xx", limits.max_4xx),
        AlarmRule("invocation_5xx", "sum", "errors_5xx", limits.max_5xx),
    )
    variant_filter = f"variant_name = {text(limits.variant)}"
    return MonitorSpec(
        variant_filter,
        "endpoint",
        rules,
        limits.period_seconds,
        grace_seconds,
        "invocation_id",
    )


def _rule_evaluation_sql(rule: AlarmRule) -> str:
    observed_sql = f"{rule.statistic}(IF(is_late, NULL, {present(rule.column)}))"
    is_breached = f"({observed_sql} {'>=' if rule.breaches_at_limit else '>'} {double_literal(rule.limit)}) IS TRUE"
    return f"""struct({text(rule.name)} AS alarm_name, {observed_sql} AS observed,
                      IF({is_breached}, {rule.periods}, 0) AS holds_for, {rule.reports_recovery} AS reports_recovery)"""


def finalize_alarm_periods(df: DataFrame, monitor: MonitorSpec) -> DataFrame:
    """Return one row per alarm, target and period that has data or follows a period in alarm.

    All periods are treated as closed. Each row has ``n_on_time``, ``n_late``, the ``observed`` value of the on-time
    rows, the ``alarm_state``, and whether a state change is ``notified``. Each breach is exploded into the periods it
    affects, which avoids sorting the history.
    """
    filtered_df = df.filter(monitor.used)
    deduplicated_df = (
        filtered_df.dropDuplicates([monitor.identifier])
        if monitor.identifier
        else filtered_df
    )
    derived_columns = (
        f"{monitor.target} AS target",
        f"{monitor.period_no} AS period_no",
        f"{monitor.is_late} AS is_late",
    )
    evaluations_df = aggregate(
        deduplicated_df.selectExpr("*", *derived_columns),
        ["target", "period_no"],
        "count_if(NOT is_late) AS n_on_time",
        "count_if(is_late) AS n_late",
        f"array({', '.join(map(_rule_evaluation_sql, monitor.rules))}) AS readings",
    ).selectExpr("*", "inline(readings)")
    affected_periods_df = evaluations_df.selectExpr(
        "*", "explode(sequence(0, holds_for)) AS age"
    )
    states_df = aggregate(
        affected_periods_df.selectExpr(
            "*", f"{monitor.start_of('(period_no + age)')} AS period_start"
        ),
        PERIOD_KEY,
        *(
            f"sum(IF(age = 0, {count_column}, 0)) AS {count_column}"
            for count_column in ("n_on_time", "n_late")
        ),
        "max(IF(age = 0, observed, NULL)) AS observed",
        "bool_or(age < holds_for) AS in_alarm",
        "bool_or(age > 0) AS was_in_alarm",
        "bool_or(reports_recovery) AS reports_recovery",
    )
    return states_df.selectExpr(
        *PERIOD_KEY,
        *("n_on_time", "n_late", "observed"),
        "IF(in_alarm, 'ALARM', 'OK') AS alarm_state",
        "in_alarm != was_in_alarm AND (in_alarm OR reports_recovery) AS notified",
    )
