"""End-to-end table migrations: single-pass, slice-by-slice and incremental loads, and syncs before cutover."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablehaul.frames import union_all
from tablehaul.operators.catch_up import WATERMARK
from tablehaul.operators.merge import ACTION
from tablehaul.plans.checks import check_arrival
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.handover import download_exports
from tablehaul.plans.housekeeping import compact_targets, create_targets
from tablehaul.plans.importing import import_tables
from tablehaul.plans.job_file import load_job
from tablehaul.plans.migrating import catch_up, migrate, migrate_slice_by_slice, sync
from tablehaul.plans.reports import (
    build_import_report,
    get_load_history,
    get_row_origins,
)
from tablehaul.runbook.store import (
    IS_RECENT_SQL,
    JOBS_DIR,
    KEY_SQL,
    UTC_CREATION_SQL,
    VALUES_SQL,
    load_runbook_job,
    path_map_target,
)
from tablehaul.sources.exports import read_export
from tablehaul.storage.scratch import scratch_folder

JOINED_PATHS_SQL = f"""
SELECT {KEY_SQL}, s.entry AS ours, t.entry AS theirs
FROM (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM path_map) s
FULL JOIN (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM path_map_target) t USING ({KEY_SQL})
"""

TARGET_WITH_RECENT_PATHS_SQL = f"""
WITH moved AS (SELECT * FROM path_map WHERE {IS_RECENT_SQL})
SELECT *, 'inserted' AS origin FROM moved ANTI JOIN path_map_target USING ({KEY_SQL})
UNION ALL SELECT *, 'replaced' FROM moved SEMI JOIN path_map_target USING ({KEY_SQL})
UNION ALL SELECT *, 'kept' FROM path_map_target ANTI JOIN moved USING ({KEY_SQL})
"""


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate recent entries through the staging volume using one job file; return the target with row origins."""
    job = load_runbook_job(spark, data_dir, "recent_paths_local")
    target = path_map_target(spark, data_dir, job)
    migrate(spark, job)
    return get_row_origins(target)


CHANGES_PER_DATE_RANGE_SQL = f"""
WITH moved AS (
    SELECT CASE WHEN creation IS NULL THEN 5 WHEN {UTC_CREATION_SQL} < '2023-01-01' THEN 1
                WHEN {UTC_CREATION_SQL} < '2023-08-08' THEN 2 WHEN {UTC_CREATION_SQL} < '2024-01-01' THEN 3
                ELSE 4 END AS slice_no,
           CASE WHEN theirs IS NULL THEN 'new' WHEN ours IS DISTINCT FROM theirs THEN 'changed'
                ELSE 'same' END AS effect
    FROM (SELECT *, ours.creation AS creation FROM ({JOINED_PATHS_SQL}) WHERE ours IS NOT NULL)
), counted AS (
    SELECT slice_no, count(effect) AS staged_rows, count(*) FILTER (effect = 'new') AS inserted_rows,
           count(*) FILTER (effect = 'changed') AS changed_rows, count(*) FILTER (effect = 'same') AS unchanged_rows
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS slice_no) LEFT JOIN moved USING (slice_no)
    GROUP BY slice_no
)
SELECT *, ((SELECT count(*) FROM path_map_target) + sum(inserted_rows) OVER (ORDER BY slice_no))::BIGINT AS target_rows
FROM counted
"""


def migrate_in_date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the path map in five date slices, exporting and importing each in turn; return row counts per slice."""
    job = load_runbook_job(spark, data_dir, "paths_in_date_ranges")
    target = path_map_target(spark, data_dir, job)
    migrate_slice_by_slice(spark, job, job.table().slicing.names)
    count_cols = [
        "written_rows AS staged_rows",
        "inserted_rows",
        "changed_rows",
        "unchanged_rows",
        "target_rows",
    ]
    return get_load_history(target).selectExpr("load_no AS slice_no", *count_cols)


DOWNLOADED_ROWS_SQL = f"""
SELECT 1 AS spec_no, 'path_map' AS table_name, count(*) AS copied_rows,
       count(*) FILTER (theirs IS NULL) AS inserted_rows,
       count(theirs) FILTER (ours IS DISTINCT FROM theirs) AS changed_rows,
       (SELECT count(*) FROM path_map_target) + count(*) FILTER (theirs IS NULL) AS target_rows
FROM ({JOINED_PATHS_SQL}) WHERE ours.{IS_RECENT_SQL}
UNION ALL
SELECT 2, 'track_records', count(*), count(*), 0, count(*) FROM track_records
"""


def migrate_by_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite two exports in the bucket, download their data files to the target's volume, and import the copies."""
    work_dir = scratch_folder(spark, "download")
    previous_job, export_job, import_job = (
        load_runbook_job(spark, data_dir, name, work_dir)
        for name in ("large_tables", "bucket_move", "downloaded_move")
    )
    path_map_target(spark, data_dir, export_job)
    create_targets(spark, export_job)
    export_tables(spark, previous_job)
    export_tables(spark, export_job)
    downloads_df = download_exports(spark, export_job, import_job.staging_root)
    report_df = build_import_report(spark, import_job, import_tables(spark, import_job))

    file_stats_df = downloads_df.groupBy("spec_no").agg(
        count("*").alias("copied_files"), F.sum("bytes").alias("copied_bytes")
    )
    row_count_dfs = [
        spark.read.parquet(f"{import_job.staging_root}/{spec.export_id}").selectExpr(
            f"{spec_no} AS spec_no", "count(*) AS copied_rows"
        )
        for spec_no, spec in enumerate(import_job.tables, 1)
    ]
    count_cols = [
        "copied_files",
        "copied_bytes",
        "copied_rows",
        "inserted_rows",
        "changed_rows",
        "target_rows",
    ]
    return (
        report_df.join(file_stats_df, "spec_no")
        .join(union_all(row_count_dfs), "spec_no")
        .select("spec_no", "table_name", *count_cols)
    )


def migrate_between_clusters(
    spark: SparkSession, job_variables: Mapping[str, str]
) -> DataFrame:
    """Migrate the two large tables between live clusters, each at its own consistency level, and verify the targets.

    ``job_variables`` holds the variables for ``jobs/large_tables_live.yaml``.
    """
    job = load_job(JOBS_DIR / "large_tables_live.yaml", job_variables)
    migrate(spark, job)
    return check_arrival(spark, job)


PATHS_AFTER_WATERMARKS_SQL = """
SELECT * FROM path_map
LEFT JOIN (SELECT file_system, max(creation) AS mark FROM path_map_target GROUP BY file_system) USING (file_system)
WHERE mark IS NULL OR creation > mark
"""


def migrate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate entries newer than the target's watermark for their file system; return them with that watermark."""
    job = load_runbook_job(spark, data_dir, "all_paths")
    path_map_target(spark, data_dir, job)
    export_dir = catch_up(
        spark, job, job.table(), partition_key=["file_system"], time_column="creation"
    )
    return read_export(spark, export_dir).withColumnRenamed(WATERMARK, "mark")


CHANGE_SET_SQL = f"""
SELECT {KEY_SQL}, CASE WHEN theirs IS NULL THEN 'insert' WHEN ours IS NULL THEN 'delete' ELSE 'update' END AS action,
       unnest(ours)
FROM ({JOINED_PATHS_SQL}) WHERE ours IS DISTINCT FROM theirs
"""


def sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target to match the source, including deletes, and return the applied change set."""
    job = load_runbook_job(spark, data_dir, "all_paths")
    path_map_target(spark, data_dir, job)
    change_set_dir = sync(spark, job, job.table())
    return read_export(spark, change_set_dir).withColumnRenamed(ACTION, "action")


ALL_PATHS_SQL = "SELECT * FROM path_map"


def cut_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the file systems whose digests differ, compact the target into plain Parquet, and read it back."""
    job = load_runbook_job(spark, data_dir, "all_paths")
    path_map_target(spark, data_dir, job)
    sync(spark, job, job.table(), partition_key=["file_system"])
    return spark.read.parquet(*compact_targets(spark, job))
