"""Alarm rules over fixed event-time periods, for drift metrics and endpoint health.

The window aggregations accept batch and streaming DataFrames. State transition detection requires a batch DataFrame
of aggregated periods. A period with no data never counts as a breach.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.literals import double_literal, text
from riskframe.functions.numeric import present
from riskframe.operators.aggregates import aggregate
from riskframe.operators.drift import HIGH_PSI
from riskframe.operators.drift_reports import DRIFT_NAMESPACE, MAX_PSI_METRIC
from riskframe.schema import CHALLENGER

PERIOD_SECONDS = 300


@dataclass(frozen=True)
class DriftAlarmConfig:
    """Drift alarm settings. A project is in alarm while any of its last ``periods`` periods reaches ``limit``."""

    limit: float = HIGH_PSI
    period_seconds: int = PERIOD_SECONDS
    periods: int = 1
    namespace: str = DRIFT_NAMESPACE
    metric: str = MAX_PSI_METRIC

    @property
    def is_watched(self) -> str:
        """SQL predicate matching data points of the monitored metric whose value is neither null nor NaN."""
        return (
            f"metric_namespace = {text(self.namespace)} AND metric_name = {text(self.metric)} "
            "AND metric_value IS NOT NULL AND NOT isnan(metric_value)"
        )


@dataclass(frozen=True)
class HealthThresholds:
    """Endpoint health limits. A period breaches when its mean latency or an error count strictly exceeds its limit."""

    max_latency_us: float = 500_000.0
    max_4xx: int = 10
    max_5xx: int = 1
    period_seconds: int = PERIOD_SECONDS
    variant: str = CHALLENGER

    @property
    def alarms(self) -> dict[str, tuple[str, float]]:
        """Mapping from alarm name to the monitored ``health_periods`` column and its limit."""
        return {
            "latency_high": ("mean_latency_us", self.max_latency_us),
            "invocation_4xx": ("sum_4xx", self.max_4xx),
            "invocation_5xx": ("sum_5xx", self.max_5xx),
        }


def _aggregate_by_window(
    df: DataFrame, keys: Sequence[str], length: int, slide: int, *agg_exprs: str
) -> DataFrame:
    window = F.window("ts", f"{length} seconds", f"{slide} seconds")
    return df.groupBy(*keys, window).agg(*map(F.expr, agg_exprs))


def drift_periods(
    metrics: DataFrame, alarm: DriftAlarmConfig = DriftAlarmConfig()
) -> DataFrame:
    """Return the maximum value of the monitored metric per project and period."""
    period = alarm.period_seconds
    max_values = _aggregate_by_window(
        metrics.filter(alarm.is_watched),
        ["project"],
        period,
        period,
        "max(metric_value) AS max_value",
    )
    return max_values.selectExpr("project", "window.start AS period_start", "max_value")


def drift_windows(metrics: DataFrame, alarm: DriftAlarmConfig) -> DataFrame:
    """Return the maximum value and the number of breaching periods per project and sliding lookback window."""
    period = alarm.period_seconds
    # The period index modulo the lookback length uniquely identifies each period within a window.
    slot_sql = f"pmod(floor(unix_seconds(ts) / {period}), {alarm.periods})"
    breach_count_sql = " + ".join(
        f"max(INT(metric_value >= {double_literal(alarm.limit)} AND {slot_sql} = {slot}))"
        for slot in range(alarm.periods)
    )
    windows = _aggregate_by_window(
        metrics.filter(alarm.is_watched),
        ["project"],
        alarm.periods * period,
        period,
        "max(metric_value) AS max_value",
        f"{breach_count_sql} AS n_breaching",
    )
    return windows.selectExpr(
        "project",
        "window.end AS window_end",
        "max_value",
        "n_breaching",
        "n_breaching >= 1 AS in_alarm",
    )


def health_periods(
    invocations: DataFrame, limits: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Aggregate latency and errors per endpoint, variant and period, deduplicating redelivered invocations."""
    periods = _aggregate_by_window(
        # Duplicates share a timestamp. Including it in the key lets a watermark, if set, evict old deduplication state.
        invocations.dropDuplicates(["invocation_id", "ts"]),
        ["endpoint", "variant_name"],
        limits.period_seconds,
        limits.period_seconds,
        "count(*) AS n_calls",
        f"avg({present('latency_us')}) AS mean_latency_us",
        "sum(coalesce(errors_4xx, 0)) AS sum_4xx",
        "sum(coalesce(errors_5xx, 0)) AS sum_5xx",
    )
    breach_condition = " OR ".join(
        f"{column} > {double_literal(limit)}"
        for column, limit in limits.alarms.values()
    )
    return periods.selectExpr(
        "endpoint",
        "variant_name",
        "window.start AS period_start",
        "n_calls",
        "mean_latency_us",
        "sum_4xx",
        "sum_5xx",
        f"({breach_condition}) IS TRUE AS breaching",
    )


def _find_state_transitions(
    periods: DataFrame, keys: Sequence[str], period_seconds: int, look_back: int
) -> DataFrame:
    """Return the periods whose ``in_alarm`` differs from the previous period's, including periods with no data.

    Each breach is exploded into the few later periods it affects. Grouping by period then avoids an ordered scan of
    each key's history, so hot keys do not cause partition skew.
    """
    exploded = periods.selectExpr(
        "*", f"explode(sequence(0, IF(breaches, {look_back}, 0))) AS age"
    ).withColumn(
        "period_start",
        F.expr(
            f"timestamp_seconds(unix_seconds(period_start) + age * {period_seconds})"
        ),
    )
    states = aggregate(
        exploded,
        [*keys, "period_start"],
        f"bool_or(breaches AND age < {look_back}) AS in_alarm",
        "bool_or(breaches AND age > 0) AS was_in_alarm",
        "max(IF(age = 0, observed, NULL)) AS observed",
    )
    return states.filter("in_alarm != was_in_alarm")


def drift_transitions(
    periods: DataFrame, alarm: DriftAlarmConfig = DriftAlarmConfig()
) -> DataFrame:
    """Return the periods in which a project's alarm is raised or cleared, given ``drift_periods``. Projects start OK."""
    evaluated = periods.selectExpr(
        "*",
        "max_value AS observed",
        f"max_value >= {double_literal(alarm.limit)} AS breaches",
    )
    return _find_state_transitions(
        evaluated, ["project"], alarm.period_seconds, alarm.periods
    ).selectExpr(
        "project",
        "period_start",
        "IF(in_alarm, 'ALARM', 'OK') AS alarm_state",
        "observed AS max_value",
    )


def health_alarms(
    periods: DataFrame, limits: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Return the periods in which the monitored variant starts breaching a limit, given ``health_periods``."""
    alarm_structs = ", ".join(
        f"struct('{name}' AS alarm_name, DOUBLE({column}) AS observed, {column} > {double_literal(limit)} AS breaches)"
        for name, (column, limit) in limits.alarms.items()
    )
    breaches = (
        periods.filter(f"variant_name = {text(limits.variant)}")
        .selectExpr("endpoint", "period_start", f"inline(array({alarm_structs}))")
        .filter("breaches")
    )
    transitions = _find_state_transitions(
        breaches, ["endpoint", "alarm_name"], limits.period_seconds, look_back=1
    )
    return transitions.filter("in_alarm").select(
        "endpoint", "alarm_name", "period_start", "observed"
    )
