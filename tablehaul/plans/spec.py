"""Job, table and view specifications."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from tablehaul.errors import TransferError
from tablehaul.operators.slicing import SlicingStrategy
from tablehaul.sources.formats import FileFormat
from tablehaul.sources.pacing import WriteTuning
from tablehaul.sources.raw_csv import MAX_RECORD_LINES
from tablehaul.sources.stores import Store

_SECRET_NAME_PATTERN = re.compile(
    r"password|secret|token|(access|account).?key", re.IGNORECASE
)


def is_secret(setting_name: str) -> bool:
    """Return whether the name of a setting or option indicates a credential."""
    return bool(_SECRET_NAME_PATTERN.search(setting_name))


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one table in a job. The README documents each field under its job file key."""

    keyspace: str
    table: str
    view: str
    export_id: str | None = None

    filter: str | None = None
    columns: tuple[str, ...] = ()
    query: str | None = None
    slicing: SlicingStrategy | None = None
    slices_per_pass: int | None = None
    source_key: tuple[str, ...] = ()

    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    keep_newer_by: str | None = None
    undo_log: bool = False
    run_by_run: bool = False
    files_per_load: int | None = None
    infer_types: bool = False
    tuning: WriteTuning = field(default_factory=WriteTuning)

    @property
    def name(self) -> str:
        return f"{self.keyspace}.{self.table}"


@dataclass(frozen=True)
class ViewSpec:
    """A source or target table that filters can reference but that is not migrated."""

    keyspace: str
    table: str
    view: str
    in_target: bool = False


@dataclass(frozen=True)
class JobSpec:
    """Configuration for a job: its tables, source, target and staging location. The repr omits credentials."""

    name: str
    tables: tuple[TableSpec, ...]
    staging_root: str
    shared_storage: bool
    source: Store | None = None
    target: Store | None = None
    files: FileFormat = field(default_factory=FileFormat)
    views: tuple[ViewSpec, ...] = ()
    work_root: str | None = None
    allow_partial: bool = False
    admit_unmarked: bool = False
    skip_unreadable: bool = False
    max_record_lines: int = MAX_RECORD_LINES
    session_settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    secrets: tuple[str, ...] = field(default=(), repr=False)

    def table(self, name: str | None = None) -> TableSpec:
        """Return the table spec with this view or table name, or the job's only table if no name is given."""
        matches = [
            spec
            for spec in self.tables
            if name in (None, spec.view, spec.table, spec.name)
        ]
        if len(matches) != 1:
            raise TransferError(
                f"name one of the views {[spec.view for spec in self.tables]} of the job {self.name}"
            )
        return matches[0]

    def redact(self, text: str) -> str:
        """Mask the job's credentials in a message."""
        for secret in sorted(self.secrets, key=len, reverse=True):
            text = text.replace(secret, "***")
        return text
