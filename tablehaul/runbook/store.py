"""Artifact store table definitions and helpers shared by the runbook steps."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array
from pyspark.sql.types import StructType

from tablehaul.functions.rows import text_size_bytes
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.housekeeping import create_targets
from tablehaul.plans.job_file import load_job
from tablehaul.plans.spec import JobSpec
from tablehaul.sources.exports import Export
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.sources.runs import restore_runs
from tablehaul.sources.tables import Table
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import scratch_folder

JOBS_DIR = Path(__file__).parent / "jobs"

PATH_KEY = ["file_system", "parent_path", "file_name"]
PATH_VALUE_COLUMNS = ["file_id", "size_bytes", "checksum", "creation", "expiration"]
TRACK_KEY = ["tracking_id", "store_key", "artifact_path", "effect"]

PATH_SCHEMA = (
    StructType()
    .add("file_system", "string")
    .add("parent_path", "string")
    .add("file_name", "string")
    .add("file_id", "long")
    .add("size_bytes", "long")
    .add("checksum", "string")
    .add("creation", "timestamp")
    .add("expiration", "timestamp")
)

# SQL fragments shared by several steps.
KEY_SQL = ", ".join(PATH_KEY)
HAS_KEY_SQL = " AND ".join(f"{name} IS NOT NULL" for name in PATH_KEY)
VALUES_SQL = ", ".join(PATH_VALUE_COLUMNS)
IS_RECENT_SQL = "creation > TIMESTAMPTZ '2023-08-08 00:00:00+00'"
UTC_CREATION_SQL = "(creation AT TIME ZONE 'UTC')"
MONTH_SQL = f"coalesce(strftime({UTC_CREATION_SQL}, '%Y-%m'), 'undated')"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a store table, either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a store table using the schema in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the source and target clusters' path map tables."""
    return read_table(spark, data_dir, "path_map"), read_table(
        spark, data_dir, "path_map_target"
    )


def load_runbook_job(
    spark: SparkSession, data_dir: str, job_name: str, work_dir: Folder | None = None
) -> JobSpec:
    """Load a runbook job file. Jobs that share a ``work_dir`` can read each other's output."""
    work_dir = work_dir or scratch_folder(spark, job_name)
    return load_job(
        JOBS_DIR / f"{job_name}.yaml", {"DATA": str(data_dir), "WORK": work_dir.uri}
    )


def run_export(
    spark: SparkSession, data_dir: str, job_name: str, work_dir: Folder | None = None
) -> Export:
    """Export the tables in a job file and return the last table's export."""
    results = export_tables(
        spark, load_runbook_job(spark, data_dir, job_name, work_dir)
    )
    return Export(Folder(spark, results[-1].folders[0]))


def open_target_table(
    spark: SparkSession, job: JobSpec, table_name: str | None = None
) -> Table:
    """Open the target for ``table_name``, defaulting to the job's only table."""
    spec = job.table(table_name)
    return job.target.table(spark, spec.keyspace, spec.table)


def create_empty_target(spark: SparkSession, job: JobSpec) -> KeyedTable:
    """Create an empty target with the source schema for the job's only table."""
    create_targets(spark, job)
    return open_target_table(spark, job)


def path_map_target(spark: SparkSession, data_dir: str, job: JobSpec) -> KeyedTable:
    """Create the job's path map target, seeded with the target cluster's existing rows."""
    seed_path = table_path(data_dir, "path_map_target")
    return open_target_table(spark, job, "path_map").create(
        PATH_SCHEMA, PATH_KEY, seed_path
    )


def stage_archived_runs(
    spark: SparkSession, data_dir: str, archive_table: str, job: JobSpec
) -> None:
    """Restore the export runs in ``archive_table`` to the job's staging root for import."""
    restore_runs(
        read_table(spark, data_dir, archive_table),
        Folder(spark, job.staging_root),
        job.table().export_id,
    )


def track_record_bytes() -> Column:
    """Return a track record's estimated size in a write batch: its text bytes plus 64 bytes of overhead."""
    return text_size_bytes(
        ["store_key", "artifact_path", "effect", "origin_url", "detail"], overhead=64
    )


def with_header_entries(tracks_df: DataFrame) -> DataFrame:
    """Convert the ``headers`` map to an array of entries sorted by key, so that rows can be compared and sorted."""
    return tracks_df.withColumn("headers", sort_array(map_entries("headers")))
