"""Evaluate canary deployments from the error counts of the invocations they served."""

from pyspark.sql import DataFrame

from riskframe.functions.literals import text
from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.operators.alarms import HealthThresholds
from riskframe.operators.running import compute_running_totals
from riskframe.sources.storage import materialize

_PERIOD_AGGREGATES = (
    "max(deploy_id) AS deploy_id",
    *(f"sum({name}) AS {name}" for name in ("n_calls", "errors_4xx", "errors_5xx")),
)


def _aggregate_deployment_periods(
    deployments: DataFrame, invocations: DataFrame, limits: HealthThresholds
) -> DataFrame:
    """Count invocations and errors per endpoint, ``span_no`` and period. A span's first period has its ``deploy_id``.

    Implements an as-of join as a union: deployments and invocations are merged into one timeline, and a running count
    of deployments numbers the spans. The count is partitioned by time range, which spreads a hot endpoint across tasks.
    """
    variant_invocations = invocations.filter(
        f"variant_name = {text(limits.variant)}"
    ).dropDuplicates(["invocation_id"])
    events = [
        deployments.selectExpr(
            "endpoint", "unix_micros(requested_at) AS instant", "deploy_id"
        ),
        variant_invocations.selectExpr(
            "endpoint",
            "unix_micros(ts) AS instant",
            "1L AS n_calls",
            "errors_4xx",
            "errors_5xx",
        ),
    ]
    timeline = materialize(
        aggregate(
            union_by_name(events),
            ["endpoint", "instant"],
            *_PERIOD_AGGREGATES,
            "count(deploy_id) AS n_starts",
        )
    )
    period_start_sql = f"timestamp_micros(instant - pmod(instant, {limits.period_seconds * 1_000_000})) AS period_start"
    spans = compute_running_totals(
        timeline, ["endpoint"], "instant", {"n_starts": "span_no"}
    ).selectExpr("*", period_start_sql)
    return aggregate(
        spans.filter("span_no > 0"),
        ["endpoint", "span_no", "period_start"],
        *_PERIOD_AGGREGATES,
    )


def evaluate_canaries(
    resolved_requests: DataFrame,
    invocations: DataFrame,
    limits: HealthThresholds = HealthThresholds(),
) -> DataFrame:
    """Return the invocation count, first error spike and ``outcome`` of each canary in the resolved requests.

    A canary serves traffic from its request time until the endpoint's next deployment. It is ``rolled_back`` to its
    champion if 4xx or 5xx errors exceed their limit in any period. Otherwise the outcome is ``kept``, or ``no_traffic``
    if it served no invocations.
    """
    deployments = resolved_requests.filter("outcome = 'deployed'")
    spike_condition = f"errors_4xx > {limits.max_4xx} OR errors_5xx > {limits.max_5xx}"
    error_fields = (
        "coalesce(errors_4xx, 0) AS errors_4xx, coalesce(errors_5xx, 0) AS errors_5xx"
    )
    traffic = aggregate(
        _aggregate_deployment_periods(deployments, invocations, limits),
        ["endpoint", "span_no"],
        "max(deploy_id) AS deploy_id",
        "sum(n_calls) AS n_calls",
        f"min(IF({spike_condition}, struct(period_start AS spike_start, {error_fields}), NULL)) AS spike",
    )
    canaries = deployments.filter("champion_model_id IS NOT NULL").join(
        traffic.drop("endpoint"), "deploy_id", "left"
    )
    return canaries.selectExpr(
        "deploy_id",
        "endpoint",
        "model_id",
        "coalesce(n_calls, 0) AS n_calls",
        "spike.*",
        "CASE WHEN spike IS NOT NULL THEN 'rolled_back' WHEN n_calls > 0 THEN 'kept' ELSE 'no_traffic' END AS outcome",
        "IF(spike IS NULL, model_id, champion_model_id) AS final_model_id",
    )
