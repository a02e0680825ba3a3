"""Prepare staged runs for loading: cast to the target schema, validate and deduplicate by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tablehaul.errors import SchemaError
from tablehaul.frames import union_all
from tablehaul.functions.csv_text import ANY_ZONE, MAY_BE_HEADER
from tablehaul.functions.rows import has_null
from tablehaul.operators.csv_records import validate_records
from tablehaul.operators.merge import (
    MISSING_COLUMNS,
    collect_missing_columns,
    build_safe_casts,
    conform,
    fill_from_target,
    split_by_castability,
    deduplicate_by_key,
)
from tablehaul.sources.formats import CSV
from tablehaul.sources.pacing import Rescan
from tablehaul.sources.raw_csv import MAX_RECORD_LINES, read_records
from tablehaul.sources.runs import StagedRun, scan_runs
from tablehaul.sources.tables import Table
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import quarantine_rows, quarantine_folder

# Quarantine subfolders of a load's work folder.
NULL_KEYS = "null_keys"
CSV_RECORDS = "csv_records"
UNFIT_VALUES = "unfit_values"

# Deduplication keeps the latest row per key, ordered by run, then by slice write or by CSV file and record.
RUN_TIME = "_run_ms"
_WRITE_NO = "_write_no"
_CSV_ID = "_csv_id"
_RECORD_NO = "_record_no"
_STAGING_ORDER = (RUN_TIME, _WRITE_NO, _CSV_ID, _RECORD_NO)


def list_rejected_folders(work_folder: Folder) -> list[Folder]:
    """List the Parquet folders of rows a load quarantined for null keys, malformed CSV or uncastable values."""
    subfolders = [
        NULL_KEYS,
        CSV_RECORDS,
        *(f"{UNFIT_VALUES}/{name}" for name in (work_folder / UNFIT_VALUES).folders()),
    ]
    return [
        folder
        for subfolder in subfolders
        if (folder := quarantine_folder(work_folder / subfolder)).exists()
    ]


def count_rejected(work_folder: Folder) -> int:
    """Count the rows and CSV records that a load quarantined as invalid."""
    paths = [folder.uri for folder in list_rejected_folders(work_folder)]
    return (
        work_folder.spark.read.schema("no_column int").parquet(*paths).count()
        if paths
        else 0
    )


@dataclass(frozen=True)
class StagedRunLoader:
    """Reads staged runs and prepares their rows for one target table.

    ``key`` is empty if the target has no key or its key is unknown. When deduplicating, ``newest_by`` takes
    precedence over staging order. Runs written by other tools are assumed to be in ``file_format``.
    """

    target: Table
    schema: StructType
    key: Sequence[str]
    file_format: str
    newest_by: Sequence[str] = ()
    max_record_lines: int = MAX_RECORD_LINES

    def is_ready(self, runs: Sequence[StagedRun]) -> bool:
        """Return whether ``runs`` is a single typed run that can be written without value or key validation."""
        run, *other_runs = runs
        if (
            other_runs
            or self._is_raw_csv(run)
            or build_safe_casts(run.layout.schema, self.schema)
        ):
            return False
        return not self.key or set(run.key) == set(self.key)

    def rescan(self, runs: Sequence[StagedRun]) -> Rescan | None:
        """Return a file-level reader so a throttled write need not copy the run, or None unless ``is_ready``."""
        if not self.is_ready(runs):
            return None
        return lambda files: conform(runs[0].read_files(files), self.schema, self.key)

    def rows(self, runs: Sequence[StagedRun], work_folder: Folder) -> DataFrame:
        """Return the rows to write to the target, quarantining invalid rows in ``work_folder``."""
        if self.is_ready(runs):
            return conform(runs[0].read(), self.schema, self.key)

        staged_df = self._loadable_rows(runs, work_folder)
        missing_columns = collect_missing_columns(staged_df)
        if not self.key:
            if self.target.upserts and missing_columns:
                raise SchemaError(
                    f"the table needs a key, or the files without {missing_columns} would blank them"
                )
            return staged_df.drop(MISSING_COLUMNS, *_STAGING_ORDER)

        order_by = [name for name in _STAGING_ORDER if name in staged_df.columns]
        deduped_df = deduplicate_by_key(
            staged_df, self.key, newest_by=[*self.newest_by, *order_by]
        ).drop(*order_by)
        if missing_columns:
            return fill_from_target(
                deduped_df, self.target.read(), self.key, missing_columns
            )
        return deduped_df.drop(MISSING_COLUMNS)

    def _is_raw_csv(self, run: StagedRun) -> bool:
        return run.state is None and (
            self.file_format == CSV or run.folder.count("*.csv") > 0
        )

    def _loadable_rows(
        self, runs: Sequence[StagedRun], work_folder: Folder
    ) -> DataFrame:
        """Union the valid rows of all runs, with staging order columns and, if schemas differ, ``MISSING_COLUMNS``."""
        csv_runs, typed_runs = [], []
        for run in runs:
            (csv_runs if self._is_raw_csv(run) else typed_runs).append(run)
        dfs = [self._csv_rows(csv_runs, work_folder)] if csv_runs else []
        if typed_runs:
            dfs.append(
                self._typed_rows(
                    typed_runs,
                    work_folder,
                    beside=self.schema.names if csv_runs else (),
                )
            )
        return union_all(dfs)

    def _typed_rows(
        self, runs: Sequence[StagedRun], work_folder: Folder, beside: Sequence[str]
    ) -> DataFrame:
        """Read runs that have a schema. Each row lists its missing columns, relative to other runs and ``beside``."""
        schema = StructType(
            [
                *self.schema,
                StructField(RUN_TIME, LongType()),
                StructField(_WRITE_NO, IntegerType()),
            ]
        )
        scans = [
            conform(
                self._fitting(scan, work_folder / UNFIT_VALUES / f"layout-{layout_no}"),
                schema,
                self.key,
            )
            for layout_no, scan in enumerate(scan_runs(runs, RUN_TIME, _WRITE_NO), 1)
        ]
        staged_columns = set(beside).union(*(scan.columns for scan in scans))

        def tag_missing_columns(scan: DataFrame) -> DataFrame:
            missing_columns = sorted(staged_columns.difference(scan.columns))
            return (
                scan.withColumn(MISSING_COLUMNS, lit(missing_columns))
                if missing_columns
                else scan
            )

        df = union_all([tag_missing_columns(scan) for scan in scans])
        if not self.key:
            return df
        # Parquet null-count statistics let this scan skip most files, which beats materializing the valid rows too.
        quarantine_rows(
            df.filter(has_null(self.key)), lit(True), work_folder / NULL_KEYS
        )
        return df.filter(~has_null(self.key))

    def _fitting(self, df: DataFrame, rejected_folder: Folder) -> DataFrame:
        """Cast columns to the target types and quarantine rows that cannot be cast losslessly."""
        if not (casts := build_safe_casts(df.schema, self.schema)):
            return df
        valid_df, rejected_df = split_by_castability(df, casts)
        quarantine_rows(rejected_df, lit(True), rejected_folder)
        return valid_df

    def _csv_rows(self, runs: Sequence[StagedRun], work_folder: Folder) -> DataFrame:
        """Parse raw CSV runs using the target schema rather than schema inference."""
        validated_df = validate_records(
            read_records(runs, self.max_record_lines), self.schema, self.key
        )
        validated_df = validated_df.drop(ANY_ZONE, MAY_BE_HEADER)
        validated_df = validated_df.withColumn(
            "record_text", expr("if(reason IS NULL, NULL, record_text)")
        )
        valid_df = quarantine_rows(
            validated_df, expr("reason IS NOT NULL"), work_folder / CSV_RECORDS
        )
        return valid_df.selectExpr(
            "`row`.*",
            f"absent AS {MISSING_COLUMNS}",
            f"run_ms AS {RUN_TIME}",
            f"csv_id AS {_CSV_ID}",
            f"record_no AS {_RECORD_NO}",
        )
