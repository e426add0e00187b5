"""Registry of the built-in jobs in ``riskframe.queries``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import (
    alerting,
    drift,
    exploration,
    governance,
    holdouts,
    intake,
    preparation,
    scoring,
    training,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        intake,
        preparation,
        exploration,
        training,
        scoring,
        holdouts,
        drift,
        alerting,
        governance,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_jobs() -> str:
    """Return one line per job with its name and docstring."""
    return "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
