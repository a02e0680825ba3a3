"""Import job: load each configured table from its staging folders into the target.

A load reads one or more runs, quarantines invalid rows, deduplicates by key and writes within the
table's write limits. A single export with the same key as the target skips the intermediate steps and
is written as read. If any staged data is not loaded, the import is marked partial.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from itertools import chain, dropwhile, filterfalse, groupby

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tablehaul.errors import SchemaError, StorageError
from tablehaul.functions.csv_text import ANY_ZONE
from tablehaul.operators.merge import OUTDATED, flag_outdated, undo_log
from tablehaul.operators.slicing import validate_slice_names
from tablehaul.plans.context import (
    DONE,
    PARTIAL,
    SKIPPED,
    JobContext,
    StepResult,
    JobCheckpoint,
    SkippedInputs,
    TableResult,
)
from tablehaul.plans.converting import convert_with_inferred_types
from tablehaul.plans.intake import (
    CSV_RECORDS,
    StagedRunLoader,
    count_rejected,
    list_rejected_folders,
)
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.sources.exports import Export
from tablehaul.sources.formats import CSV
from tablehaul.sources.raw_csv import read_records
from tablehaul.sources.runs import (
    StagedRun,
    get_finished_run,
    shared_folder,
    find_runs,
    unreadable_files,
    exclude_files,
)
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import materialize, quarantine_rows, quarantine_folder

logger = logging.getLogger(__name__)

# Subfolders of a load's work folder.
CANDIDATES = "candidates"
UNDO_LOG = "undo_log"
INFERRED = "inferred"


def import_tables(
    spark: SparkSession,
    job: JobSpec,
    resume: bool = False,
    slices: Sequence[str] | None = None,
) -> list[TableResult]:
    """Import the job's tables in order, raising ``JobFailed`` on the first failure.

    ``resume`` skips loads checkpointed by previous attempts. A load that was written but not checkpointed is
    rerun, which is idempotent for a keyed target. ``slices`` imports only the given slices.
    """
    context = JobContext(spark, job)
    checkpoint = context.progress("import", resume)

    def import_table(spec: TableSpec) -> StepResult:
        if spec.infer_types:
            return _import_inferred(context, spec, checkpoint)
        return TableImport(context, spec, slices).run(checkpoint)

    return context.run_in_order(import_table)


def list_staged_runs(
    context: JobContext, spec: TableSpec, slices: Sequence[str] | None = None
) -> list[StagedRun]:
    """List a table's completed exports, oldest first, optionally restricted to the given slices."""
    return inspect_staging(context, spec, slices)[0]


def inspect_staging(
    context: JobContext, spec: TableSpec, slices: Sequence[str] | None = None
) -> tuple[list[StagedRun], SkippedInputs]:
    """Return a table's staged runs (see ``list_staged_runs``) and the folders and files that must be skipped.

    On shared storage, slices can be imported before the remaining ones have been exported.
    """
    job = context.job
    folder = shared_folder(context.staging, spec.keyspace, spec.table)
    incomplete = []
    unreadable = []
    if not job.shared_storage:
        runs, incomplete = find_runs(
            context.staging, spec.export_id, job.admit_unmarked
        )
    elif slices is not None:
        runs = [StagedRun(folder, state=Export(folder).state())]
    elif run := get_finished_run(folder, admit_unmarked=job.admit_unmarked):
        runs = [run]
    else:
        raise StorageError(
            f"{folder} holds no finished export; if only some slices are staged, name them"
        )
    if job.skip_unreadable and job.files.name != CSV:
        runs = exclude_files(runs, unreadable := unreadable_files(runs))
    skipped_inputs = SkippedInputs(0, tuple(map(str, incomplete)), tuple(unreadable))
    return (
        runs if slices is None else _select_slices(runs, spec, slices)
    ), skipped_inputs


def _select_slices(
    runs: Sequence[StagedRun], spec: TableSpec, slices: Sequence[str]
) -> list[StagedRun]:
    if spec.slicing:
        validate_slice_names(spec.slicing, slices)
    for run in runs:
        if run.state is None or run.state.slicing is None:
            raise StorageError(f"{run.folder} was not exported in slices")
    return [replace(run, slices=tuple(sorted(slices))) for run in runs]


def _build_step_result(
    folders: Sequence[str], skipped_inputs: SkippedInputs
) -> StepResult:
    return StepResult(
        PARTIAL if any(skipped_inputs) else DONE if folders else SKIPPED,
        folders,
        skipped_inputs,
    )


def _import_inferred(
    context: JobContext, spec: TableSpec, checkpoint: JobCheckpoint
) -> StepResult:
    """Load raw CSV into a new table with an inferred schema.

    With ``run_by_run``, each run is loaded into its own table, ``<table>_<run_ms>``.
    """
    runs, skipped_inputs = inspect_staging(context, spec)
    if typed_folders := [str(run.folder) for run in runs if run.state]:
        raise SchemaError(
            f"{typed_folders} have their types on record; import them without inferTypes"
        )
    folders, rejected_count = [], 0
    for name, group in groupby(
        runs,
        lambda run: f"{spec.table}_{run.run_ms}" if spec.run_by_run else spec.table,
    ):
        table_spec, table_runs = replace(spec, table=name), list(group)
        step_id = JobCheckpoint.step(
            table_spec,
            [run.folder.name for run in table_runs],
            context.route(context.job.target),
        )
        if not checkpoint.get(step_id).get("folder"):
            work_folder = _load_inferred(
                context, table_spec, table_runs, checkpoint, step_id
            )
            checkpoint.record(
                step_id,
                folder=work_folder.uri,
                rejected_rows=count_rejected(work_folder),
            )
            folders.append(work_folder.uri)
        rejected_count += checkpoint.get(step_id)["rejected_rows"]
    return _build_step_result(
        folders, skipped_inputs._replace(rejected_rows=rejected_count)
    )


def _load_inferred(
    context: JobContext,
    spec: TableSpec,
    runs: Sequence[StagedRun],
    checkpoint: JobCheckpoint,
    step_id: str,
) -> Folder:
    """Convert the runs, create the table unless a previous attempt did, and load it.

    No table is created if the inferred schema has no columns.
    """
    work_folder = context.new_work_folder(spec, "load")
    records_df = read_records(runs, context.job.max_record_lines).withColumn(
        ANY_ZONE, lit(True)
    )
    rejected_folder = quarantine_folder(work_folder / CSV_RECORDS)
    typed_run = get_finished_run(
        convert_with_inferred_types(
            records_df, work_folder / INFERRED, rejected_folder, keep_empty_text=False
        ).folder
    )
    if schema := typed_run.read().schema:
        if not checkpoint.get(step_id):
            context.target(spec).create(schema, spec.key)
            checkpoint.record(step_id)
        importer = TableImport(context, spec)
        importer.target.write(
            importer.intake.rows([typed_run], work_folder),
            context.tuning(spec),
            work_folder.name,
        )
    return work_folder


class TableImport:
    """Imports one table. The constructor raises if the target is missing or its key does not match the spec."""

    def __init__(
        self, context: JobContext, spec: TableSpec, slices: Sequence[str] | None = None
    ):
        self._context = context
        self._spec = spec
        self._slices = slices
        self.target = context.target(spec)
        self.schema = self.target.schema
        self.key = self._target_key()
        job = context.job
        self.intake = StagedRunLoader(
            self.target,
            self.schema,
            self.key,
            job.files.name,
            spec.newest_by,
            job.max_record_lines,
        )

    def _target_key(self) -> list[str]:
        spec, target = self._spec, self.target
        key = list(target.key or spec.key or spec.source_key) if target.upserts else []
        if spec.key and set(spec.key) != set(key):
            raise SchemaError(
                f"the job gives {spec.name} the key {list(spec.key)}, but the target's is {key}"
            )
        if not key and (spec.newest_by or spec.keep_newer_by or spec.undo_log):
            raise SchemaError(
                f"newestBy, keepNewerBy and undoLog need a key for {spec.name}"
            )
        return key

    @cached_property
    def _staged(self) -> tuple[list[StagedRun], SkippedInputs]:
        return inspect_staging(self._context, self._spec, self._slices)

    @cached_property
    def _loads(self) -> list[list[StagedRun]]:
        return [load for run in self._staged[0] for load in self._loads_of(run)]

    def run(self, checkpoint: JobCheckpoint) -> StepResult:
        """Run the pending loads. Rows rejected by a previous attempt still make the import partial."""
        folders = [
            self.load_and_record(runs, checkpoint).uri
            for runs in self.outstanding_loads(checkpoint)
        ]
        entries = (
            checkpoint.get(self._step(run)) for load in self._loads for run in load
        )
        rejected_count = sum(
            {entry["folder"]: entry["rejected_rows"] for entry in entries}.values()
        )
        return _build_step_result(
            folders, self._staged[1]._replace(rejected_rows=rejected_count)
        )

    def outstanding_loads(self, checkpoint: JobCheckpoint) -> list[list[StagedRun]]:
        """Return the runs that have not been checkpointed, grouped into loads.

        For an upsert target, all newer runs are reloaded too, so that a late-arriving run cannot override them.
        If the target's key is unknown, runs are loaded one at a time for the same reason.
        """
        runs = self._staged[0]
        skip = dropwhile if self.target.upserts else filterfalse
        loads = list(
            skip(
                lambda load: all(checkpoint.get(self._step(run)) for run in load),
                self._loads,
            )
        )
        load_separately = (
            self._spec.run_by_run
            or self._spec.files_per_load
            or (self.target.upserts and not self.key)
        )
        return (
            loads
            if load_separately or len(runs) == 1 or not loads
            else [list(chain.from_iterable(loads))]
        )

    def _loads_of(self, run: StagedRun) -> list[list[StagedRun]]:
        """Check the integrity of a run's files and split the run into loads.

        Writes that need no validation or deduplication can be loaded oldest first without a shuffle, and can be
        split into batches. Otherwise duplicate keys may span files, so the whole run is a single load.
        """
        if run.state:
            Export(run.folder).refuse_damaged(run.slices)
        writes = run.by_write()
        batch_size = self._spec.files_per_load
        if not all(self.intake.is_ready([write]) for write in writes):
            return [writes]
        return [
            [batch]
            for write in writes
            for batch in (write.in_portions(batch_size) if batch_size else [write])
        ]

    def _step(self, run: StagedRun) -> str:
        """Build a run's step ID from its input files. Excludes write limits so they can be lowered between attempts."""
        files = (run.folder.name, run.slices, run.parts, run.portion)
        return JobCheckpoint.step(
            self._spec, files, self._context.route(self._context.job.target)
        )

    def load_and_record(
        self, runs: Sequence[StagedRun], checkpoint: JobCheckpoint
    ) -> Folder:
        """Load the runs and checkpoint them only after the load succeeds."""
        step_ids = [self._step(run) for run in runs]
        work_folder = self.load(runs)
        checkpoint.record(
            *step_ids, folder=work_folder.uri, rejected_rows=count_rejected(work_folder)
        )
        return work_folder

    def load(self, runs: Sequence[StagedRun]) -> Folder:
        """Write the runs to the target as one load and return its work folder."""
        spec = self._spec
        work_folder = self._context.new_work_folder(self._spec, "load")
        logger.info(
            "%s: loading %d of its runs, with the work folder %s",
            spec.name,
            len(runs),
            work_folder,
        )
        df = self.intake.rows(runs, work_folder)
        rescan = self.intake.rescan(runs)
        if spec.keep_newer_by:
            flagged_df = flag_outdated(
                df, self.target.read(), self.key, spec.keep_newer_by
            )
            df = quarantine_rows(
                flagged_df, col(OUTDATED), work_folder / CANDIDATES
            ).drop(OUTDATED)
            rescan = None
        if spec.undo_log:
            df = df if rescan or spec.keep_newer_by else materialize(df)
            undo_log(df, self.target.read(), self.key).write.parquet(
                (work_folder / UNDO_LOG).uri
            )
        self.target.write(df, self._context.tuning(spec), work_folder.name, rescan)
        for folder in list_rejected_folders(work_folder):
            logger.warning("%s: rows that were not loaded are in %s", spec.name, folder)
        return work_folder
