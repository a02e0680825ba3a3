"""Workflows built on export and import: full and sliced migration, incremental catch-up, sync and rollback."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablehaul.errors import TransferError
from tablehaul.functions.rows import quote_columns
from tablehaul.operators.catch_up import (
    WATERMARK,
    get_high_watermarks,
    filter_after_watermarks,
)
from tablehaul.operators.digests import filter_mismatched_partitions, has_same_rows
from tablehaul.operators.merge import compute_change_set, conform
from tablehaul.plans.context import JobContext, TableResult
from tablehaul.plans.exporting import TableExport, read_selected_rows, write_full_export
from tablehaul.plans.importing import UNDO_LOG, TableImport
from tablehaul.plans.intake import count_rejected
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.sources.exports import Export
from tablehaul.sources.runs import get_finished_run
from tablehaul.storage.scratch import materialize_with_stats


def migrate(
    spark: SparkSession,
    job: JobSpec,
    resume: bool = False,
    slices: Sequence[str] | None = None,
) -> list[TableResult]:
    """Export the job's tables and then import them. Returns the results of the import."""
    return _Migration(spark, job, resume).move(slices)


def migrate_slice_by_slice(
    spark: SparkSession, job: JobSpec, slices: Sequence[str], resume: bool = False
) -> list[TableResult]:
    """Export and import one slice at a time, so an interruption loses at most one slice of progress.

    The target is populated incrementally. Returns the results of all the imports, in order.
    """
    migration = _Migration(spark, job, resume)
    return [result for slice_name in slices for result in migration.move([slice_name])]


class _Migration:
    """A single attempt to run a job's export and import."""

    def __init__(self, spark: SparkSession, job: JobSpec, resume: bool):
        self._context = JobContext(spark, job)
        self._context.register_views()
        self._exported = self._context.progress("export", resume)
        self._imported = self._context.progress("import", resume)

    def move(self, slices: Sequence[str] | None) -> list[TableResult]:
        context = self._context
        context.run_in_order(
            lambda spec: TableExport(context, spec, self._exported, slices).run()
        )
        return context.run_in_order(
            lambda spec: TableImport(context, spec, slices).run(self._imported)
        )


def catch_up(
    spark: SparkSession,
    job: JobSpec,
    spec: TableSpec,
    partition_key: Sequence[str],
    time_column: str,
) -> str:
    """Incrementally load the rows that are newer than the target's high watermark for their store partition.

    Returns the work folder where the rows were staged, each annotated with the ``WATERMARK`` used to select it.
    The table's regular export is not modified.
    """
    if not partition_key:
        raise TransferError(f"a catch-up needs the partition key of {spec.name}")
    context = JobContext(spark, job)
    context.register_views(before=spec)
    importer = TableImport(context, spec)
    watermarks = materialize_with_stats(
        get_high_watermarks(importer.target.read(), partition_key, time_column)
    )

    source_df = read_selected_rows(context, spec)
    new_df = filter_after_watermarks(
        source_df,
        watermarks,
        partition_key,
        time_column,
        spread_by=importer.key or [time_column],
    )
    export = Export(context.new_work_folder(spec, "catch-up"))
    write_full_export(
        context,
        spec,
        new_df.select(*quote_columns(source_df.columns), WATERMARK),
        export,
        annotations=[WATERMARK],
    )
    work_folder = importer.load([get_finished_run(export.folder)])
    if (rejected_count := count_rejected(work_folder)) and not job.allow_partial:
        raise TransferError(
            f"{rejected_count} rows of {spec.name} were not loaded; they are in {work_folder}"
        )
    return export.folder.uri


def sync(
    spark: SparkSession,
    job: JobSpec,
    spec: TableSpec,
    partition_key: Sequence[str] = (),
) -> str:
    """Sync the target with the source by staging and applying only the changes, including deletes.

    If ``partition_key`` is given, store partitions with matching digests are excluded from the diff; when few
    differ, this avoids shuffling both full tables at the cost of an extra scan. Afterwards the source and target
    digests are compared, and the job fails on a mismatch. Returns the folder of the staged change set.
    """
    if spec.filter or spec.columns or spec.query:
        raise TransferError(
            f"{spec.name} is moved in part; a sync would delete the rest of the target"
        )
    context = JobContext(spark, job)
    importer = TableImport(context, spec)
    target = context.keyed_target(spec)
    if set(spec.source_key) != set(importer.key) or set(partition_key) - set(
        importer.key
    ):
        raise TransferError(
            f"a sync needs the sourceKey {importer.key}, and a partition key that is part of it"
        )
    source_df = conform(
        context.source(spec).read(), importer.schema, importer.schema.names
    )

    diff_inputs = [source_df, target.read()]
    if partition_key:
        diff_inputs = filter_mismatched_partitions(
            *diff_inputs, partition_key, spread_by=importer.key
        )
    changes = Export(context.new_work_folder(spec, "changes"))
    changes.create(compute_change_set(*diff_inputs, importer.key), job.files)
    target.apply(changes.read(), context.tuning(spec), label=changes.folder.name)
    if not has_same_rows(source_df, target.read()):
        raise TransferError(
            f"{spec.name} still differs after the sync; one side is being written to"
        )
    return changes.folder.uri


def undo_load(
    spark: SparkSession, job: JobSpec, spec: TableSpec, work_folder: str
) -> None:
    """Roll back a load by applying the undo log in its work folder. Only that log is read."""
    context = JobContext(spark, job)
    undo_log_df = context.spark.read.parquet(f"{work_folder}/{UNDO_LOG}")
    context.keyed_target(spec).apply(undo_log_df, context.tuning(spec), label="undo")
