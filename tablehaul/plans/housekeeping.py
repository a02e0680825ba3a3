"""Maintenance for file-based targets: table creation, compaction and listing obsolete paths."""

from pyspark.sql import SparkSession

from tablehaul.plans.context import JobContext
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.session import run_concurrently
from tablehaul.sources.stores import KEYED_PARQUET


def create_targets(spark: SparkSession, job: JobSpec) -> list[str]:
    """Create the job's missing keyed-parquet targets, empty and with the source's columns; return their folders."""
    context = JobContext(spark, job)

    def create_target(spec: TableSpec) -> str:
        return (
            context.keyed_target(spec)
            .create(context.source(spec).schema, spec.key or spec.source_key)
            .folder.uri
        )

    missing = [
        spec
        for spec in _distinct_table_specs(job)
        if not context.keyed_target(spec).exists()
    ]
    return run_concurrently(context.spark, create_target, missing)


def compact_targets(spark: SparkSession, job: JobSpec) -> list[str]:
    """Fold the loads of the job's keyed-parquet targets into plain Parquet; return the folders that hold it."""
    context = JobContext(spark, job)
    return [
        context.keyed_target(spec).compact().uri for spec in _distinct_table_specs(job)
    ]


def list_superseded_paths(spark: SparkSession, job: JobSpec) -> list[str]:
    """List the paths in the job's file-based targets that were superseded or left by incomplete writes.

    The library does not delete them because readers may still be using them. Delete them only while no job is running.
    """
    context, paths = JobContext(spark, job), []
    for spec in _distinct_table_specs(job):
        if (
            job.target
            and job.target.format == KEYED_PARQUET
            and (target := context.keyed_target(spec)).exists()
        ):
            paths += target.superseded()
    return sorted(paths)


def _distinct_table_specs(job: JobSpec) -> list[TableSpec]:
    """Deduplicate table specs by name. On a volume, a job may list a table several times with different filters."""
    return list({spec.name: spec for spec in job.tables}.values())
