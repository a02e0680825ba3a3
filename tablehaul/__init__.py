"""Migrate large tables between data stores through staged files on Spark, and validate the result."""

from tablehaul.errors import JobFileError, SchemaError, StorageError, TransferError
from tablehaul.plans.checks import check_arrival, check_exports, check_selection
from tablehaul.plans.context import JobFailed, TableResult
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.importing import import_tables
from tablehaul.plans.job_file import load_job, parse_job
from tablehaul.plans.migrating import (
    catch_up,
    migrate,
    migrate_slice_by_slice,
    sync,
    undo_load,
)
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.sources.exports import read_export

__all__ = [
    "JobFailed",
    "JobFileError",
    "JobSpec",
    "SchemaError",
    "StorageError",
    "TableResult",
    "TableSpec",
    "TransferError",
    "catch_up",
    "check_arrival",
    "check_exports",
    "check_selection",
    "export_tables",
    "import_tables",
    "load_job",
    "migrate",
    "migrate_slice_by_slice",
    "parse_job",
    "read_export",
    "sync",
    "undo_load",
]
