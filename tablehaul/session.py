"""Per-job Spark session configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Resolve date literals in filters to the same instant on every cluster.
    "spark.sql.session.timeZone": "UTC",
    # A malformed literal fails the job instead of producing an empty export.
    "spark.sql.ansi.enabled": "true",
    # A corrupt or missing source file fails the job instead of producing an incomplete export.
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
    # Unlike the default INT96, this type has statistics, so date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Handle data skew: filters may join views on hot keys, and one slice may contain much of a table.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys, so try_parse_json in a filter must not reject them.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These do not affect results, so the cluster's configuration takes precedence.
TUNING_DEFAULTS = {
    # Split a skewed join partition at twice the median size instead of the default five times.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Wide tables generate methods too large for the JVM to JIT-compile; skip whole-stage codegen for those.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let a task write valid and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Kill an unresponsive Python worker so that its task is retried instead of hanging indefinitely.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "900",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

_MAX_CONCURRENT_STEPS = 8

Item, Result = TypeVar("Item"), TypeVar("Result")


def create_job_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return an isolated session with the configuration of ``spark``, the job settings and no temporary views.

    The session shares the SparkContext, so it is cheap to create, but a job's time zone, credentials and
    view names never leak into the caller's session or into a concurrent job.
    """
    session = spark.newSession()
    for key, value in {
        **TUNING_DEFAULTS,
        **spark.conf.getAll,
        **JOB_SETTINGS,
        **(overrides or {}),
    }.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    at_once: int = _MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Apply ``func`` to each item in up to ``at_once`` threads, so straggler tasks do not leave the cluster idle."""
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
