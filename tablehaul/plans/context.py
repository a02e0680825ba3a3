"""Shared export and import components: job session, storage locations, checkpoints and per-table results."""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import JobFileError, TransferError
from tablehaul.functions.rows import quote_column
from tablehaul.plans.spec import JobSpec, TableSpec, ViewSpec, is_secret
from tablehaul.session import create_job_session
from tablehaul.sources.file_listing import require_shared_storage
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.sources.pacing import WriteTuning
from tablehaul.sources.stores import KEYED_PARQUET, Store
from tablehaul.sources.tables import Table
from tablehaul.storage.folders import Folder, Journal, unique_name

logger = logging.getLogger(__name__)

# Folder for job artifacts under the staging root, used when no work root is configured.
WORK_FOLDER = "_jobs"

DONE = "done"
PARTIAL = "partial"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"


class SkippedInputs(NamedTuple):
    """Staged data that an import did not load."""

    rejected_rows: int = 0
    skipped_folders: tuple[str, ...] = ()
    unreadable_files: tuple[str, ...] = ()

    def __str__(self) -> str:
        return ", ".join(
            f"{name.replace('_', ' ')}: {value}"
            for name, value in self._asdict().items()
            if value
        )


class StepResult(NamedTuple):
    """The result of running one step on one table."""

    status: str
    folders: Sequence[str] = ()
    shortfall: SkippedInputs = SkippedInputs()


@dataclass(frozen=True)
class TableResult:
    """The result of processing one table in a job.

    After an export, ``folders`` holds the export's folder. After an import it holds one work folder
    per load, containing the rejected rows and the undo log. An import with any skipped inputs
    (``shortfall``) is ``partial``, never ``done``.
    """

    spec_no: int
    spec: TableSpec
    status: str
    folders: tuple[str, ...] = ()
    shortfall: SkippedInputs = SkippedInputs()
    error: str | None = None


class JobFailed(TransferError):
    """Raised when a table failure or partial load aborts the job. ``results`` covers every table in the job."""

    def __init__(self, failed_result: TableResult, results: list[TableResult]):
        super().__init__(f"{failed_result.spec.name} failed: {failed_result.error}")
        self.results = results


class JobCheckpoint:
    """Persists a job's completed steps so that a later attempt can resume."""

    def __init__(self, folder: Folder, resume: bool):
        self._journal = Journal(folder, self._after)
        self._version, previous_state = self._journal.latest()
        self.attempt: int = (
            previous_state["attempt"] + 1 if resume and previous_state else 1
        )
        self._save({}, resumes=resume)

    @staticmethod
    def step(spec: TableSpec, *definition: object) -> str:
        """Build a step key from the table name and definition hash, so an edited step is not skipped on resume."""
        return (
            f"{spec.name}:{hashlib.sha256(repr(definition).encode()).hexdigest()[:16]}"
        )

    def get(self, step_key: str) -> dict:
        """Return a step's metadata, including the ``attempt`` that recorded it, or an empty dict if there is none."""
        return self._journal.latest()[1]["steps"].get(step_key, {})

    def record(self, *steps: str, **metadata: object) -> None:
        self._save(dict.fromkeys(steps, {"attempt": self.attempt, **metadata}))

    def _save(self, steps: dict[str, dict], resumes: bool = True) -> None:
        self._version += 1
        self._journal.record(
            self._version, {"attempt": self.attempt, "resumes": resumes, "steps": steps}
        )

    @staticmethod
    def _after(before: dict | None, record: dict) -> dict:
        steps = before["steps"] if before and record["resumes"] else {}
        steps.update(record["steps"])
        return record | {"steps": steps}


class JobContext:
    """A job spec and its dedicated Spark session."""

    def __init__(self, spark: SparkSession, job: JobSpec):
        self.job = job
        self.spark = create_job_session(spark, job.session_settings)
        self.staging = Folder(self.spark, job.staging_root)
        self.work = (
            Folder(self.spark, job.work_root)
            if job.work_root
            else self.staging / WORK_FOLDER
        ) / job.name
        self.slice_names: dict[str, list[str]] = {}
        self._views: set[str] = set()

    def source(self, spec: TableSpec | ViewSpec) -> Table:
        return self._table(self.job.source, "source", spec)

    def target(self, spec: TableSpec | ViewSpec) -> Table:
        return self._table(self.job.target, "target", spec)

    def keyed_target(self, spec: TableSpec) -> KeyedTable:
        """Return the keyed target for steps that create tables or delete rows, which Spark data sources cannot do."""
        if not isinstance(target := self.target(spec), KeyedTable):
            raise TransferError(
                f"this step needs a target of the format {KEYED_PARQUET}"
            )
        return target

    def _table(
        self, store: Store | None, store_role: str, spec: TableSpec | ViewSpec
    ) -> Table:
        if store is None:
            raise JobFileError([f"job: this step needs a {store_role} or a host"])
        return store.table(self.spark, spec.keyspace, spec.table)

    def tuning(self, spec: TableSpec) -> WriteTuning | None:
        """Return the table's write limits, or None if the target is not throttled."""
        return spec.tuning if self.job.target.throttled else None

    def view(self, spec: TableSpec | ViewSpec) -> DataFrame:
        """Register the full table as a temp view, if not already registered, and return it as a DataFrame."""
        if spec.view not in self._views:
            table = (
                self.target(spec)
                if isinstance(spec, ViewSpec) and spec.in_target
                else self.source(spec)
            )
            table.read().createOrReplaceTempView(quote_column(spec.view))
            self._views.add(spec.view)
        return self.spark.table(quote_column(spec.view))

    def register_views(self, before: TableSpec | None = None) -> None:
        """Register temp views for the job's view-only tables and for the tables preceding ``before``, if given."""
        preceding_tables = (
            self.job.tables[: self.job.tables.index(before)] if before else ()
        )
        for spec in (*self.job.views, *preceding_tables):
            self.view(spec)

    def progress(self, phase: str, resume: bool) -> JobCheckpoint:
        """Start a fresh or resumed export or import attempt and return its checkpoint."""
        checkpoint = JobCheckpoint(self.work / "_progress" / phase, resume)
        require_shared_storage(self.work)
        return checkpoint

    def route(self, store: Store) -> str:
        """Identify a store and staging location, so checkpoints recorded for other locations are not reused.

        Secrets are excluded because they may change between attempts.
        """
        options = {
            name: value for name, value in store.options.items() if not is_secret(name)
        }
        return repr(
            (
                store.format,
                store.path,
                sorted(options.items()),
                self.staging.uri,
                self.job.shared_storage,
            )
        )

    def new_work_folder(self, spec: TableSpec, purpose: str) -> Folder:
        """Return a unique folder path for the artifacts of one step on one table."""
        return self.work / spec.keyspace / spec.table / unique_name(purpose)

    def run_in_order(
        self, step_fn: Callable[[TableSpec], StepResult]
    ) -> list[TableResult]:
        """Run a step on each table in order, aborting on the first failure or disallowed partial load."""
        results = [
            TableResult(spec_no, spec, NOT_RUN)
            for spec_no, spec in enumerate(self.job.tables, 1)
        ]
        for index, spec in enumerate(self.job.tables):
            start_time = time.monotonic()
            try:
                status, folders, skipped_inputs = step_fn(spec)
            except Exception as error:
                message = self.job.redact(str(error))
                results[index] = TableResult(index + 1, spec, FAILED, error=message)
                # Tracebacks print chained exceptions, so suppress the cause if it contains a secret.
                raise JobFailed(results[index], results) from (
                    error if message == str(error) else None
                )
            results[index] = TableResult(
                index + 1, spec, status, tuple(folders), skipped_inputs
            )
            if status == PARTIAL and not self.job.allow_partial:
                message = f"it was loaded only in part ({skipped_inputs}); set allowPartial to accept that"
                results[index] = replace(results[index], error=message)
                raise JobFailed(results[index], results)
            logger.info(
                "%s: %s %s in %.1f s",
                self.job.name,
                spec.name,
                status,
                time.monotonic() - start_time,
            )
        return results
