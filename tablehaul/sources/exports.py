"""A staged export of a single table, stored as a plain folder that any reader can open.

::

    <export>/part-….parquet                  an unsliced export, or
    <export>/export_slice=2023-08/part-…     one partitioned into individually replaceable slices
    <export>/_journal/00000002.json          one record per write: format, schema and sizes

Journal records use relative paths, so the folder can be copied to another cluster as is, and a bad copy is detected.

An overwrite writes the new files before deleting the old ones, so a failed write leaves the previous export intact.
The library only deletes files that it wrote in the same run. If the destination contains files from an earlier run
or another tool, nothing is written and the error lists them, so readers never silently get stale rows.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablehaul.errors import SchemaError, StorageError
from tablehaul.frames import create_empty_df
from tablehaul.sources.formats import SOURCE_FILE_COLUMN, FileFormat
from tablehaul.storage.folders import Folder, Journal, is_hidden
from tablehaul.storage.own_files import OWN_FILES

SLICE_COLUMN = "export_slice"

_SLICE_FIELD = StructField(SLICE_COLUMN, StringType())
_FILE_FIELD = StructField(
    SOURCE_FILE_COLUMN, StructType().add("file_path", "string").add("file_size", "long")
)


@dataclass(frozen=True)
class ExportPart:
    """A folder of data files: its ``path`` relative to the export, its size in bytes, and the version that wrote it."""

    path: str
    size: int
    version: int
    attempt: int = 1


@dataclass(frozen=True)
class ExportState:
    """The contents of an export: either one ``whole`` part, or the finished ``slices`` defined by the ``slicing`` rule.

    ``source_key`` is the primary key, if known (non-null and unique within a write). ``annotations`` are metadata
    columns that are not part of the table. Until the export is ``complete``, ``empty_slices`` distinguishes slices
    with no rows from those that are still pending.
    """

    file_format: str
    columns: dict
    source_key: Sequence[str] = ()
    annotations: Sequence[str] = ()
    complete: bool = False
    whole: ExportPart | None = None
    slicing: str | None = None
    slices: dict[str, ExportPart] = field(default_factory=dict)
    empty_slices: Sequence[str] = ()

    @classmethod
    def after(cls, before: ExportState | None, record: dict) -> ExportState:
        """Return the state after applying a journal record. With ``adds``, slices it does not list are preserved."""
        written = record["written"]
        slices = {name: ExportPart(**part) for name, part in written["slices"].items()}
        state = cls(
            **written
            | {
                "whole": written["whole"] and ExportPart(**written["whole"]),
                "slices": slices,
            }
        )
        if not record["adds"]:
            return state
        return dataclasses.replace(
            state,
            complete=state.complete or before.complete,
            slices={
                name: part
                for name, part in before.slices.items()
                if name not in state.empty_slices
            }
            | slices,
            empty_slices=sorted(
                {*before.empty_slices, *state.empty_slices}.difference(slices)
            ),
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def parts(self, slices: Collection[str] | None = None) -> list[ExportPart]:
        """Return the parts for the given slices, or all parts. A part changes if and only if it is re-exported."""
        if self.whole:
            return [self.whole]
        return [
            self.slices[name]
            for name in sorted(self.slices)
            if slices is None or name in slices
        ]


class Export:
    """A staged export, optionally partitioned into slices."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._journal = Journal(folder / "_journal", ExportState.after)

    def state(self) -> ExportState | None:
        """Return the current state, or None if the folder has no journal records."""
        return self._journal.latest()[1]

    def version(self) -> int:
        """Return the journal version, which increases whenever the export changes."""
        return self._journal.latest()[0]

    def create(
        self,
        df: DataFrame,
        file_format: FileFormat,
        source_key: Sequence[str] = (),
        annotations: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as a new export. The folder must not already exist."""
        self.refuse_existing()
        self.replace(df, file_format, source_key, annotations)

    def replace(
        self,
        df: DataFrame,
        file_format: FileFormat,
        source_key: Sequence[str] = (),
        annotations: Sequence[str] = (),
    ) -> None:
        """Overwrite the entire export with ``df``, replacing any data written there earlier in this run."""
        state = ExportState(
            file_format.name, df.schema.jsonValue(), source_key, annotations
        )
        version = self._overwrite(df, file_format, state, [self.folder])
        self._record(
            version,
            dataclasses.replace(state, complete=True, whole=self._part("", version)),
        )

    def write_slices(
        self,
        df: DataFrame,
        file_format: FileFormat,
        slicing: str,
        names: Collection[str] | None = None,
        adds: bool = False,
        complete: bool = False,
        attempt: int = 1,
        source_key: Sequence[str] = (),
    ) -> None:
        """Write ``df`` partitioned by ``SLICE_COLUMN``, one folder per slice.

        ``df`` covers the slices in ``names``, or all slices by default. With ``adds``, only those slices are
        overwritten, even if they have no new rows; otherwise all existing slices are removed. ``complete`` declares
        that no slices are pending after this write.
        """
        state = ExportState(
            file_format.name,
            df.drop(SLICE_COLUMN).schema.jsonValue(),
            source_key,
            slicing=slicing,
        )
        if adds := adds and (before := self.state()) is not None:
            self._refuse_mixing(before, state)
        target_folders = (
            [self.folder / f"{SLICE_COLUMN}={name}" for name in names]
            if adds
            else [self.folder]
        )
        version = self._overwrite(df, file_format, state, target_folders)

        paths = (
            [folder.name for folder in target_folders if folder.exists()]
            if adds
            else self.folder.folders()
        )
        parts = [
            self._part(path, version, attempt) for path in paths if not is_hidden(path)
        ]
        slices = {
            part.path.removeprefix(f"{SLICE_COLUMN}="): part
            for part in parts
            if part.size
        }
        empty = sorted(set(names or ()).difference(slices))
        self._record(
            version,
            dataclasses.replace(
                state, complete=complete, slices=slices, empty_slices=empty
            ),
            adds,
        )

    def read(
        self,
        slices: Collection[str] | None = None,
        with_slice: bool = False,
        with_file: bool = False,
    ) -> DataFrame:
        """Read the finished export or the given finished slices, optionally adding slice and source file columns."""
        state = self._finished_state(slices, needs_slices=with_slice)
        spark = self.folder.spark
        folders = [self.folder / part.path for part in state.parts(slices)]
        schema = (
            StructType([*state.schema, _SLICE_FIELD]) if with_slice else state.schema
        )
        if not folders:
            return create_empty_df(
                spark, StructType([*schema, _FILE_FIELD]) if with_file else schema
            )
        options = {"basePath": self.folder.uri} if with_slice else {}
        return FileFormat(state.file_format).read(
            spark, folders, schema, with_file, **options
        )

    def refuse_existing(self) -> None:
        """Raise ``StorageError`` if the export path already exists."""
        if self.folder.exists():
            raise StorageError(f"{self.folder} exists already")

    def refuse_damaged(self, slices: Collection[str] | None = None) -> None:
        """Raise ``StorageError`` if the data size shows missing, extra or truncated files, e.g. from a partial copy."""
        for part in self._finished_state(slices).parts(slices):
            if (size := (self.folder / part.path).data_size()) != part.size:
                raise StorageError(
                    f"{self.folder / part.path} holds {size} bytes of data, not the {part.size} written"
                )

    def _overwrite(
        self,
        df: DataFrame,
        file_format: FileFormat,
        state: ExportState,
        target_folders: Sequence[Folder],
    ) -> int:
        """Overwrite the data in ``target_folders`` with ``df`` and return the journal version for the commit."""
        old_files = [
            file for folder in target_folders for file in OWN_FILES.only_own(folder)
        ]
        if not (version := self.version()):
            # Start the journal first so that Spark's success marker alone cannot mark the export as finished.
            self._record(version := 1, state)
        file_format.write(
            df, self.folder, partition_by=[SLICE_COLUMN] if state.slicing else ()
        )
        OWN_FILES.remove(old_files)
        for folder in target_folders:
            OWN_FILES.claim(folder)
        return version + 1

    def _record(self, version: int, state: ExportState, adds: bool = False) -> None:
        self._journal.record(version, {"adds": adds, "written": asdict(state)})

    def _part(self, path: str, version: int, attempt: int = 1) -> ExportPart:
        return ExportPart(path, (self.folder / path).data_size(), version, attempt)

    def _finished_state(
        self, slices: Collection[str] | None, needs_slices: bool = False
    ) -> ExportState:
        """Return the state after checking that the given slices, or the entire table, have been exported."""
        state = self.state()
        if state is None or (slices is None and not state.complete):
            raise StorageError(f"{self.folder} holds no finished export")
        if state.slicing is None and (slices is not None or needs_slices):
            raise StorageError(f"{self.folder} was not exported in slices")
        if not state.complete and (
            pending_slices := set(slices).difference(state.slices, state.empty_slices)
        ):
            raise StorageError(
                f"the slices {sorted(pending_slices)} have not been exported to {self.folder}"
            )
        return state

    def _refuse_mixing(self, before: ExportState, after: ExportState) -> None:
        def get_layout(state: ExportState) -> tuple:
            return state.file_format, state.slicing, state.schema.simpleString()

        if get_layout(before) != get_layout(after):
            raise SchemaError(
                f"{self.folder} holds {get_layout(before)}; slices of {get_layout(after)} cannot be mixed in"
            )


def read_export(
    spark: SparkSession, path: str, slices: Collection[str] | None = None
) -> DataFrame:
    """Read the export at ``path``, or the given slices of it, with its original schema."""
    return Export(Folder(spark, path)).read(slices)
