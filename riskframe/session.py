"""Helpers for SparkSession creation, parallelism and concurrent jobs. The library itself works with any session."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LISTING_LOCK = RLock()


def get_spark_session(
    app_name: str = "riskframe", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings come from ``spark-submit`` or ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_task_count(
    spark: SparkSession,
    n_rows: int,
    min_task_rows: int,
    max_task_rows: int,
    min_tasks: int = 2,
) -> int:
    """Return the task count for an iterative workload: one task per core, subject to the rows-per-task bounds."""
    preferred_tasks = min(
        spark.sparkContext.defaultParallelism, n_rows // min_task_rows
    )
    return max(preferred_tasks, math.ceil(n_rows / max_task_rows), min_tasks)


@contextmanager
def overridden(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def bulk_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism so that each task lists many directories.

    By default, Spark launches one task per directory, up to 10,000 per parent directory.
    """
    with _LISTING_LOCK, overridden(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_parallelism(spark),
    ):
        yield


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark jobs in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
