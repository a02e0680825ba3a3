"""Discover export runs under a staging root and read them as a single table.

Shared storage has one folder per table, ``<root>/<keyspace>/<table>``. A volume has one folder
per run, ``<root>/<id>_<epoch ms>``, and transferred runs are stored under ``<root>/<id>/``.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from tablehaul.errors import SchemaError, StorageError
from tablehaul.frames import union_all
from tablehaul.input_size import list_input_files
from tablehaul.session import run_concurrently
from tablehaul.sources.exports import Export, ExportState, ExportPart
from tablehaul.sources.formats import PARQUET, SOURCE_FILE_COLUMN, FileFormat
from tablehaul.storage.folders import (
    SUCCESS_MARKER,
    Folder,
    is_hidden,
    normalize_local_uri,
    unique_name,
)

logger = logging.getLogger(__name__)

_RUN_TIME_PATTERN = re.compile(r".+_(-?[0-9]+)")


@dataclass(frozen=True)
class RunLayout:
    """A run's file format, its schema, and the annotation columns to drop on read."""

    files: FileFormat
    schema: StructType
    annotations: tuple[str, ...] = ()

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        with_file: bool = False,
        **options: str,
    ) -> DataFrame:
        return self.files.read(spark, paths, self.schema, with_file, **options).drop(
            *self.annotations
        )


@dataclass(frozen=True)
class StagedRun:
    """A completed export folder, optionally restricted to some ``slices`` or a subset of files (``portion``).

    ``state`` is None for exports written by an external tool.
    """

    folder: Folder
    run_ms: int = 0
    state: ExportState | None = None
    slices: tuple[str, ...] | None = None
    portion: tuple[str, ...] = ()

    @property
    def parts(self) -> list[ExportPart]:
        """The committed data folders included in this run."""
        return self.state.parts(self.slices) if self.state else []

    @property
    def version(self) -> int:
        """The write version within the export folder. Higher versions are more recent."""
        return max((part.version for part in self.parts), default=0)

    @property
    def key(self) -> Sequence[str]:
        """The unique key columns, if known. Empty if the run spans writes, since rows can move between slices."""
        is_single_write = (
            self.state is not None and len({part.version for part in self.parts}) <= 1
        )
        return self.state.source_key if is_single_write else ()

    @cached_property
    def layout(self) -> RunLayout:
        """The layout from the export state, or inferred from the Parquet files if there is no state."""
        if self.state is None:
            reader = self.folder.spark.read.option("basePath", self.folder.uri)
            return RunLayout(
                FileFormat(PARQUET),
                reader.parquet(*self.portion or [self.folder.uri]).schema,
            )
        return RunLayout(
            FileFormat(self.state.file_format),
            self.state.schema,
            tuple(self.state.annotations),
        )

    def holds(self, file: str) -> bool:
        return file.startswith(f"{self.folder}/")

    def read(self) -> DataFrame:
        """Read the run with its own schema."""
        if self.portion or self.state is None:
            return self.read_files(self.portion or [self.folder.uri])
        return Export(self.folder).read(self.slices).drop(*self.state.annotations)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the run's files, with partition discovery for external exports."""
        return self.layout.read(
            self.folder.spark,
            paths,
            **({} if self.state else {"basePath": self.folder.uri}),
        )

    def by_write(self) -> list[StagedRun]:
        """Split the run into groups of slices that share a write version, oldest first."""
        slices_by_version = defaultdict(list)
        for name, part in sorted(self.state.slices.items()) if self.state else ():
            if self.slices is None or name in self.slices:
                slices_by_version[part.version].append(name)
        return [
            replace(self, slices=tuple(slices_by_version[version]))
            for version in sorted(slices_by_version)
        ] or [self]

    def in_portions(self, max_files: int) -> list[StagedRun]:
        """Split the run deterministically into chunks of at most ``max_files`` files."""
        files = list_input_files(self.read())
        offsets = range(0, len(files), max_files)
        return [
            replace(self, portion=tuple(files[offset : offset + max_files]))
            for offset in offsets
        ] or [self]

    def is_dated_by_path(self) -> bool:
        """Return whether every data file is directly in a folder whose name ends with the run timestamp."""
        is_flat = (
            [part.path for part in self.parts] == [""]
            if self.state
            else not self.folder.count("*=*")
        )
        return (
            is_flat
            and not self.portion
            and self.folder.name.endswith(f"_{self.run_ms}")
        )


def shared_folder(root: Folder, keyspace: str, table: str) -> Folder:
    """Return a table's folder on shared storage."""
    return root / keyspace / table


def run_folder(root: Folder, export_id: str, run_ms: int) -> Folder:
    """Return a run's folder on a volume."""
    return root / f"{export_id}_{run_ms}"


def get_finished_run(
    folder: Folder, run_ms: int = 0, admit_unmarked: bool = False
) -> StagedRun | None:
    """Return the run if its state or success marker shows it is complete, or if unmarked data is allowed."""
    if state := Export(folder).state():
        is_finished = state.complete
    else:
        is_finished = (folder / SUCCESS_MARKER).exists() or (
            admit_unmarked and folder.count("[^_.]*") > 0
        )
    return StagedRun(folder, run_ms, state) if is_finished else None


def list_local_runs(root: Folder, export_id: str) -> list[StagedRun]:
    """List the completed runs for an export ID on a volume, oldest first."""
    return find_runs(root, export_id)[0]


def find_runs(
    root: Folder, export_id: str, admit_unmarked: bool = False
) -> tuple[list[StagedRun], list[Folder]]:
    """Return an export ID's completed runs on a volume, oldest first, and the folders skipped as incomplete.

    Files directly in ``<root>/<id>`` and its subfolders without a timestamp are treated as oldest.
    """
    export_folder = root / export_id
    run_name_pattern = re.compile(rf"{re.escape(export_id)}_([0-9]{{13}})")
    candidates = [
        (int(match[1]), root / name)
        for name in root.folders()
        if (match := run_name_pattern.fullmatch(name))
    ]
    if not candidates and not export_folder.exists():
        raise StorageError(f"nothing is staged for the id {export_id} in {root}")

    is_single_export = Export(export_folder).state() is not None
    if is_single_export or any(not is_hidden(name) for name in export_folder.files()):
        candidates.append((0, export_folder))
    if not is_single_export:
        for name in export_folder.folders():
            if not is_hidden(name):
                match = _RUN_TIME_PATTERN.fullmatch(name)
                candidates.append((int(match[1]) if match else 0, export_folder / name))

    # Deduplicate runs that were copied to <root>/<id>/ but still exist in their original location.
    runs, unfinished = {}, []
    for run_ms, folder in sorted(
        candidates, key=lambda entry: (entry[0], entry[1].name)
    ):
        if run := get_finished_run(folder, run_ms, admit_unmarked):
            runs.setdefault(folder.name, run)
        else:
            logger.warning("%s is not a finished export and is left out", folder)
            unfinished.append(folder)
    if candidates and not runs:
        raise StorageError(f"no export of the id {export_id} in {root} is finished")
    return list(runs.values()), [
        folder for folder in unfinished if folder.name not in runs
    ]


def unreadable_files(runs: Sequence[StagedRun]) -> list[str]:
    """List unreadable files in external Parquet runs. Runs with an export state are validated against it instead.

    A single scan that reads no data columns finds the files that yield rows. Only the few remaining files are
    opened individually, to distinguish empty files from corrupt ones.
    """
    if not (
        folders := [
            run.folder.uri
            for run in runs
            if run.state is None and not run.folder.count("*.csv")
        ]
    ):
        return []
    spark = runs[0].folder.spark
    lenient_reader = spark.read.option("ignoreCorruptFiles", True)
    scan_df = lenient_reader.schema("no_column int").parquet(
        *folders, recursiveFileLookup=True
    )
    files_with_rows = {
        normalize_local_uri(unquote(path))
        for (path,) in scan_df.select("_metadata.file_path").distinct().collect()
    }
    suspect_files = [
        file
        for file in map(normalize_local_uri, list_input_files(scan_df))
        if file not in files_with_rows
    ]
    return [file for file in suspect_files if not _has_footer(spark, file)]


def exclude_files(runs: Sequence[StagedRun], files: Collection[str]) -> list[StagedRun]:
    """Exclude the given files from the runs, dropping any run left with no files."""
    remaining = []
    for run in runs:
        if not any(map(run.holds, files)):
            remaining.append(run)
        elif included_files := tuple(
            sorted({file.uri for file in run.folder.data_files()}.difference(files))
        ):
            remaining.append(replace(run, portion=included_files))
    return remaining


def _has_footer(spark: SparkSession, file: str) -> bool:
    try:
        return bool(spark.read.option("ignoreCorruptFiles", True).parquet(file).schema)
    except AnalysisException:
        return False


def group_runs(
    runs: Sequence[StagedRun], key_fn: Callable[[StagedRun], Hashable]
) -> list[list[StagedRun]]:
    """Group runs that can share a scan: same ``key_fn`` value, and file paths that identify the run."""

    def get_scan_key(run: StagedRun) -> Hashable:
        return key_fn(run) if run.is_dated_by_path() else id(run)

    groups = defaultdict(list)
    for run, scan_key in zip(
        runs, run_concurrently(runs[0].folder.spark, get_scan_key, runs), strict=True
    ):
        groups[scan_key].append(run)
    return list(groups.values())


def run_time_column(group: Sequence[StagedRun], path_column: str) -> Column:
    """Return each row's run timestamp, given a group from ``group_runs`` and the source file path column."""
    if len(group) == 1:
        return lit(group[0].run_ms).cast("long")
    folder_name = substring_index(substring_index(path_column, "/", -2), "/", 1)
    return substring_index(folder_name, "_", -1).cast("long")


def scan_runs(
    runs: Sequence[StagedRun], run_column: str, version_column: str | None = None
) -> list[DataFrame]:
    """Read each run with its own schema, adding its timestamp as ``run_column`` and, if sliced, its version.

    Runs with the same layout share a DataFrame, so thousands of run folders need only a few scans.
    """
    groups = group_runs(runs, lambda run: run.layout)
    spark, scans = runs[0].folder.spark, []
    for group in groups:
        if len(group) == 1:
            df = group[0].read()
        else:
            df = group[0].layout.read(
                spark, [run.folder.uri for run in group], with_file=True
            )
        if version_column and group[0].slices:
            df = df.withColumn(version_column, lit(group[0].version))
        scans.append(
            df.select(
                run_time_column(group, f"{SOURCE_FILE_COLUMN}.file_path").alias(
                    run_column
                ),
                "*",
            ).drop(SOURCE_FILE_COLUMN)
        )
    return scans


def read_runs(runs: Sequence[StagedRun], run_column: str = "run_ms") -> DataFrame:
    """Read one or more runs and union them by column name.

    Missing columns are filled with nulls. Raises ``SchemaError`` if a column's type differs between runs.
    """
    scans = scan_runs(runs, run_column)
    column_types: dict[str, str] = {}
    for run in runs:
        for field in run.layout.schema:
            field_type = field.dataType.simpleString()
            if column_types.setdefault(field.name, field_type) != field_type:
                raise SchemaError(
                    f"{field.name} is {field_type} in {run.folder} but {column_types[field.name]} in another run"
                )
    return union_all(scans)


def restore_runs(
    archive_df: DataFrame, root: Folder, export_id: str, run_column: str = "run_ms"
) -> None:
    """Restore a multi-run archive into one Parquet folder per run under ``<root>/<id>/``."""
    export_folder = root / export_id
    temp_folder = export_folder / unique_name("_restore")
    archive_df.write.partitionBy(run_column).parquet(temp_folder.uri)
    for name in temp_folder.folders():
        folder = run_folder(
            export_folder, export_id, int(name.removeprefix(f"{run_column}="))
        )
        (temp_folder / name).rename(folder)
        folder.touch(SUCCESS_MARKER)
