"""Export job: write each configured source table to a staging folder.

Unless a filter joins views or several slices are written at once, an export is a scan, a filter and
a write, with no shuffle.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablehaul.errors import SchemaError, TransferError
from tablehaul.operators.selection import get_plan_warning, run_statement, select_rows
from tablehaul.operators.slicing import in_slices
from tablehaul.plans.context import (
    DONE,
    SKIPPED,
    JobContext,
    StepResult,
    JobCheckpoint,
    TableResult,
)
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.sources.exports import SLICE_COLUMN, Export
from tablehaul.sources.runs import run_folder, shared_folder
from tablehaul.storage.folders import Folder

logger = logging.getLogger(__name__)


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def export_tables(
    spark: SparkSession,
    job: JobSpec,
    resume: bool = False,
    slices: Sequence[str] | None = None,
    clock: Callable[[], int] = now_ms,
) -> list[TableResult]:
    """Export the job's tables in order, raising ``JobFailed`` on the first failure.

    ``resume`` skips the tables and slices completed by previous attempts. ``slices`` re-exports only
    the given slices and leaves the others unchanged. ``clock`` timestamps the run folders on a volume.
    """
    context = JobContext(spark, job)
    context.register_views()
    checkpoint = context.progress("export", resume)
    return context.run_in_order(
        lambda spec: TableExport(context, spec, checkpoint, slices).run(clock)
    )


def open_export(
    context: JobContext, spec: TableSpec, clock: Callable[[], int] = now_ms
) -> Export:
    """Return the table's export on shared storage, or a new export on the volume."""
    if context.job.shared_storage:
        return Export(shared_folder(context.staging, spec.keyspace, spec.table))
    export = Export(run_folder(context.staging, spec.export_id, clock()))
    export.refuse_existing()
    return export


def read_selected_rows(context: JobContext, spec: TableSpec) -> DataFrame:
    """Register the table's temp view and return the rows selected by its spec."""
    source_df = context.view(spec)
    return (
        run_statement(context.spark, spec.query)
        if spec.query
        else select_rows(source_df, spec.filter, spec.columns)
    )


def write_full_export(
    context: JobContext,
    spec: TableSpec,
    df: DataFrame,
    export: Export,
    annotations: Sequence[str] = (),
) -> None:
    """Overwrite the export with ``df``. ``annotations`` are metadata columns that are excluded on import."""
    export.replace(df, context.job.files, _source_key(spec, df), annotations)


def _source_key(spec: TableSpec, df: DataFrame) -> Sequence[str]:
    """Return the source key if still valid. Filters preserve it; SQL queries and dropping key columns do not."""
    return (
        spec.source_key
        if not spec.query and set(spec.source_key) <= set(df.columns)
        else ()
    )


class TableExport:
    """Exports one table within a single job attempt."""

    def __init__(
        self,
        context: JobContext,
        spec: TableSpec,
        checkpoint: JobCheckpoint,
        slices: Sequence[str] | None = None,
    ):
        if slices is not None and spec.slicing is None:
            raise TransferError(f"{spec.name} is not exported in slices")
        self._context = context
        self._spec = spec
        self._progress = checkpoint
        self._slices = None if slices is None else sorted(slices)
        # Register the view even if the table is already exported, as later tables' filters may reference it.
        self.rows = read_selected_rows(context, replace(spec, columns=()))
        if spec.slicing and SLICE_COLUMN in map(str.lower, self.rows.columns):
            raise SchemaError(
                f"{spec.name} cannot be sliced, because it has a column named {SLICE_COLUMN}"
            )
        if (spec.filter or spec.query) and (warning := get_plan_warning(self.rows)):
            logger.warning("%s: %s", spec.name, warning)
        selection = (
            spec.view,
            spec.filter,
            spec.columns,
            spec.query,
            spec.slicing,
            self._slices,
        )
        destination = (
            context.route(context.job.source),
            spec.export_id,
            context.job.files,
        )
        self._step = JobCheckpoint.step(spec, selection, destination)

    def run(self, clock: Callable[[], int] = now_ms) -> StepResult:
        """Export any data not written by previous attempts and return the status and export folder."""
        if (checkpoint_entry := self._progress.get(self._step)).get("done"):
            return StepResult(SKIPPED, [checkpoint_entry["folder"]])
        if self._spec.slicing is None:
            export = open_export(self._context, self._spec, clock)
            write_full_export(
                self._context,
                self._spec,
                select_rows(self.rows, columns=self._spec.columns),
                export,
            )
        elif self._slices is not None:
            export = open_export(self._context, self._spec, clock)
            self._write(
                export,
                self._slices,
                adds=True,
                complete=self._completes(export, self._slices),
            )
        else:
            export = self.begin(clock)
            self._write_remaining(export)
        self._progress.record(self._step, folder=export.folder.uri, done=True)
        return StepResult(DONE, [export.folder.uri])

    def begin(self, clock: Callable[[], int] = now_ms) -> Export:
        """Reopen the sliced export from a previous attempt, or start one and checkpoint its folder and version."""
        if checkpoint_entry := self._progress.get(self._step):
            return Export(Folder(self._context.spark, checkpoint_entry["folder"]))
        export = open_export(self._context, self._spec, clock)
        self._progress.record(
            self._step, folder=export.folder.uri, replaced_version=export.version()
        )
        return export

    def slice_names(self) -> list[str]:
        """Return the names of non-empty slices. Reads only the slicing columns and caches the result per job."""
        cache = self._context.slice_names
        view = self._spec.view
        if view not in cache:
            names_df = self.rows.select(self._spec.slicing.name_of_row()).distinct()
            cache[view] = sorted(name for (name,) in names_df.collect())
        return cache[view]

    def write_pass(
        self, export: Export, names: Sequence[str], is_last: bool = False
    ) -> None:
        """Write and commit a batch of slices. The first pass overwrites the previous export."""
        self._write(
            export, names, adds=bool(self._finished_slices(export)), complete=is_last
        )

    def _completes(self, export: Export, names: Sequence[str]) -> bool:
        """Return whether these slices complete the export. Always true on a volume, where they form a separate run."""
        state = export.state()
        if not self._context.job.shared_storage or (state and state.complete):
            return True
        return set(self.slice_names()) <= {*names, *(state.slices if state else ())}

    def _finished_slices(self, export: Export) -> set[str]:
        has_new_version = (
            export.version() > self._progress.get(self._step)["replaced_version"]
        )
        return set(export.state().slices) if has_new_version else set()

    def _write_remaining(self, export: Export) -> None:
        completed = self._finished_slices(export)
        batch_size = self._spec.slices_per_pass
        if not completed and not batch_size:
            self._write(export, names=None, adds=False, complete=True)
            return
        remaining = [name for name in self.slice_names() if name not in completed]
        while batch_size and len(remaining) > batch_size:
            self.write_pass(export, remaining[:batch_size])
            remaining = remaining[batch_size:]
        self.write_pass(export, remaining, is_last=True)

    def _write(
        self, export: Export, names: Sequence[str] | None, adds: bool, complete: bool
    ) -> None:
        sliced_df = self._sliced_rows(names)
        export.write_slices(
            sliced_df,
            self._context.job.files,
            slicing=repr(self._spec.slicing),
            names=names,
            adds=adds,
            complete=complete,
            attempt=self._progress.attempt,
            source_key=_source_key(self._spec, sliced_df),
        )

    def _sliced_rows(self, names: Sequence[str] | None) -> DataFrame:
        """Select the exported columns plus ``SLICE_COLUMN`` for the given slices, or for all if ``names`` is None."""
        slicing = self._spec.slicing
        columns = self._spec.columns and (*self._spec.columns, SLICE_COLUMN)
        df = self.rows if names is None else self.rows.filter(in_slices(slicing, names))
        if names is not None and len(names) == 1:
            return select_rows(
                df.withColumn(SLICE_COLUMN, lit(names[0])), columns=columns
            )
        # Rebalance to avoid small files while still splitting a skewed slice across many tasks.
        return select_rows(
            df.withColumn(SLICE_COLUMN, slicing.name_of_row()), columns=columns
        ).hint("rebalance", SLICE_COLUMN)
