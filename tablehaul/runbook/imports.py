"""Imports of staged exports into the target, covering each conflict resolution policy for existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tablehaul.operators.history import preview_changes
from tablehaul.operators.merge import ACTION
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.housekeeping import create_targets
from tablehaul.plans.importing import CANDIDATES, UNDO_LOG, import_tables
from tablehaul.plans.migrating import migrate, undo_load
from tablehaul.plans.reports import build_import_report, get_row_origins
from tablehaul.runbook.store import (
    HAS_KEY_SQL,
    KEY_SQL,
    PATH_KEY,
    PATH_SCHEMA,
    PATH_VALUE_COLUMNS,
    VALUES_SQL,
    create_empty_target,
    stage_archived_runs,
    load_runbook_job,
    path_map_target,
    read_table,
    open_target_table,
    with_header_entries,
)
from tablehaul.sources.exports import read_export
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import read_quarantine

LATEST_STAGED_SQL = f"""
SELECT * FROM path_map_staged WHERE {HAS_KEY_SQL}
QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY run_ms DESC) = 1
"""

TARGET_WITH_ALL_PATHS_SQL = f"""
SELECT * FROM path_map UNION ALL SELECT * FROM path_map_target ANTI JOIN path_map USING ({KEY_SQL})
"""


def import_shared_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the path map export from shared storage into a populated target, and return the target."""
    job = load_runbook_job(spark, data_dir, "all_paths")
    target = path_map_target(spark, data_dir, job)
    migrate(spark, job)
    return target.read()


TARGET_WITH_STAGED_RUNS_SQL = f"""
WITH latest AS ({LATEST_STAGED_SQL})
SELECT * EXCLUDE (run_ms) FROM latest UNION ALL SELECT * FROM path_map_target ANTI JOIN latest USING ({KEY_SQL})
"""


def import_local_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per key from all overlapping runs under one export ID, and return the target."""
    job = load_runbook_job(spark, data_dir, "all_paths_local")
    target = path_map_target(spark, data_dir, job)
    stage_archived_runs(spark, data_dir, "path_map_staged", job)
    import_tables(spark, job)
    return target.read()


def import_shared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV export of the track records twice to demonstrate idempotency, and return the target."""
    job = load_runbook_job(spark, data_dir, "tracks_csv")
    target = create_empty_target(spark, job)
    migrate(spark, job)
    import_tables(spark, job)
    return with_header_entries(target.read())


WHOLE_STORE_IMPORT_SQL = f"""
WITH counted (spec_no, table_name, consistency, batch_rows, batch_bytes, concurrent_writes,
              staged_rows, known, held) AS (
    SELECT 1, 'file_systems', 'QUORUM', 2000, 10485760, 50, count(*), 0, 0 FROM file_systems
    UNION ALL
    SELECT 2, 'path_map', 'QUORUM', 500, 1048576, 5, (SELECT count(*) FROM path_map),
           (SELECT count(*) FROM path_map JOIN path_map_target USING ({KEY_SQL})),
           (SELECT count(*) FROM path_map_target)
    UNION ALL
    SELECT 3, 'track_records', 'ONE', 500, 524288, 5, count(*), 0, 0 FROM track_records
    UNION ALL
    SELECT 4, 'file_meta', 'ONE', 2000, 10485760, 50, count(*), 0, 0 FROM file_meta
)
SELECT * EXCLUDE (known, held), staged_rows - known AS inserted_rows, known AS replaced_rows,
       held + staged_rows - known AS target_rows
FROM counted
"""


def import_listed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import four tables from one job file, each with its own write tuning, and return the import report."""
    job = load_runbook_job(spark, data_dir, "whole_store")
    path_map_target(spark, data_dir, job)
    create_targets(spark, job)
    tuning_cols = ["consistency", "batch_rows", "batch_bytes", "concurrent_writes"]
    count_cols = [
        "written_rows AS staged_rows",
        "inserted_rows",
        "replaced_rows",
        "target_rows",
    ]
    return build_import_report(spark, job, migrate(spark, job)).selectExpr(
        "spec_no", "table_name", *tuning_cols, *count_cols
    )


TARGET_WITH_APPENDED_RUNS_SQL = "SELECT * FROM path_map_target UNION ALL SELECT * EXCLUDE (run_ms) FROM path_map_staged"


def import_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged runs to an unkeyed copy of the target without deduplicating, and return the copy."""
    job = load_runbook_job(spark, data_dir, "append_path_runs")
    target = open_target_table(spark, job)
    target.append(read_table(spark, data_dir, "path_map_target"))
    stage_archived_runs(spark, data_dir, "path_map_staged", job)
    import_tables(spark, job)
    return target.read()


TARGET_WITH_TWO_COLUMNS_SQL = f"""
SELECT {KEY_SQL}, t.file_id, t.size_bytes, if(s.file_name IS NULL, t.checksum, s.checksum) AS checksum,
       t.creation, if(s.file_name IS NULL, t.expiration, s.expiration) AS expiration
FROM path_map s FULL JOIN path_map_target t USING ({KEY_SQL})
"""


def import_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only ``checksum`` and ``expiration``, leaving other columns unchanged, and return the target."""
    job = load_runbook_job(spark, data_dir, "checksums_and_expirations")
    target = path_map_target(spark, data_dir, job)
    migrate(spark, job)
    return target.read()


TARGET_WITH_NEWER_ROWS_KEPT_SQL = f"""
WITH paired AS (
    SELECT {KEY_SQL}, s.entry AS staged, t.entry AS stored,
           CASE WHEN stored IS NULL THEN 'inserted' WHEN staged IS NULL THEN 'kept'
                WHEN t.entry.creation > coalesce(s.entry.creation, '-infinity') THEN 'protected'
                ELSE 'replaced' END AS outcome
    FROM (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM ({LATEST_STAGED_SQL})) s
    FULL JOIN (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM path_map_target) t USING ({KEY_SQL})
)
SELECT {KEY_SQL}, unnest(if(outcome IN ('kept', 'protected'), stored, staged)), outcome FROM paired
"""


def import_keep_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged runs without overwriting rows created later, and return the target with each row's outcome."""
    job = load_runbook_job(spark, data_dir, "path_runs_keep_newer")
    target = path_map_target(spark, data_dir, job)
    stage_archived_runs(spark, data_dir, "path_map_staged", job)
    (result,) = import_tables(spark, job)

    outcomes_df = get_row_origins(target).withColumnRenamed("origin", "outcome")
    for work_dir in result.folders:
        stale_df = read_quarantine(Folder(spark, work_dir) / CANDIDATES, PATH_SCHEMA)
        outcomes_df = outcomes_df.join(
            stale_df.selectExpr(*PATH_KEY, "'protected' AS ruling"), PATH_KEY, "left"
        )
        outcomes_df = outcomes_df.withColumn(
            "outcome", coalesce("ruling", "outcome")
        ).drop("ruling")
    return outcomes_df


LATEST_PATH_PER_FILE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY file_id) AS source_rows FROM path_map WHERE file_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY creation DESC NULLS LAST, {KEY_SQL}) = 1
"""


def import_new_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the path map into a target keyed by ``file_id``; return it with the source row count for each key."""
    job = load_runbook_job(spark, data_dir, "paths_by_file_id")
    target = create_empty_target(spark, job)
    (export_result,) = export_tables(spark, job)
    import_tables(spark, job)

    staged_df = read_export(spark, export_result.folders[0])
    source_counts_df = staged_df.groupBy("file_id").agg(count("*").alias("source_rows"))
    return (
        target.read()
        .join(source_counts_df, "file_id")
        .select(*PATH_SCHEMA.names, "source_rows")
    )


RETYPED_COLUMNS = {
    "build_code": "bigint",
    "built_local": "timestamp",
    "storage_cost": "decimal(30,18)",
    "risk": "double",
    "downloads": "smallint",
}

RETYPED_FILE_META_SQL = """
SELECT * REPLACE (
    build_code::BIGINT AS build_code, built_local AT TIME ZONE 'UTC' AS built_local,
    storage_cost::DECIMAL(30, 18) AS storage_cost, risk::DOUBLE AS risk, downloads::SMALLINT AS downloads)
FROM file_meta
WHERE (build_code IS NULL OR regexp_full_match(build_code, '-?[0-9]+') AND TRY_CAST(build_code AS BIGINT) IS NOT NULL)
  AND (downloads BETWEEN -32768 AND 32767) IS NOT FALSE
  AND (abs(storage_cost) < 1000000000000) IS NOT FALSE
"""


def import_changed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the scan results with new column types, quarantining rows that fail to cast, and return the target."""
    job = load_runbook_job(spark, data_dir, "retyped_file_meta")
    retyped_cols = {
        name: lit(None).cast(data_type) for name, data_type in RETYPED_COLUMNS.items()
    }
    schema = read_table(spark, data_dir, "file_meta").withColumns(retyped_cols).schema
    target = open_target_table(spark, job).create(schema, ["file_id"])
    migrate(spark, job)
    return target.read()


CHANGES_PER_RUN_SQL = f"""
WITH versions AS (
    SELECT DISTINCT run_ms, {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM path_map_staged WHERE {HAS_KEY_SQL}
    UNION ALL
    SELECT NULL, {KEY_SQL}, struct_pack({VALUES_SQL}) FROM path_map_target
), effects AS (
    SELECT run_ms, count(*) AS accepted, count(*) FILTER (earlier IS NULL) AS inserted,
           count(*) FILTER (earlier IS NOT DISTINCT FROM entry) AS unchanged
    FROM (SELECT *, lag(entry) OVER (PARTITION BY {KEY_SQL} ORDER BY run_ms NULLS FIRST) AS earlier FROM versions)
    GROUP BY run_ms
), runs AS (
    SELECT run_ms, count(*) AS staged_rows, count(*) FILTER (NOT ({HAS_KEY_SQL})) AS rejected_rows
    FROM path_map_staged GROUP BY run_ms
)
SELECT runs.*, staged_rows - rejected_rows - coalesce(accepted, 0) AS repeated_rows,
       coalesce(inserted, 0) AS inserted_rows, coalesce(accepted - inserted - unchanged, 0) AS changed_rows,
       coalesce(unchanged, 0) AS unchanged_rows
FROM runs LEFT JOIN effects USING (run_ms)
"""


def import_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import, counting the rows each staged run would insert, update or leave unchanged."""
    staged_df = read_table(spark, data_dir, "path_map_staged")
    target_df = read_table(spark, data_dir, "path_map_target")
    return preview_changes(staged_df, target_df, PATH_KEY)


UNDO_LOG_SQL = f"""
SELECT {KEY_SQL}, if(t.entry IS NULL, 'delete', 'restore') AS action, unnest(t.entry)
FROM (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM ({LATEST_STAGED_SQL})) s
LEFT JOIN (SELECT {KEY_SQL}, struct_pack({VALUES_SQL}) AS entry FROM path_map_target) t USING ({KEY_SQL})
WHERE s.entry IS DISTINCT FROM t.entry
"""


def import_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staged runs with an undo log, roll back the target using only that log, and return the log."""
    job = load_runbook_job(spark, data_dir, "path_runs_with_undo")
    target = path_map_target(spark, data_dir, job)
    stage_archived_runs(spark, data_dir, "path_map_staged", job)
    (result,) = import_tables(spark, job)
    for work_dir in result.folders:
        undo_load(spark, job, result.spec, work_dir)

    undo_log_paths = [f"{work_dir}/{UNDO_LOG}" for work_dir in result.folders]
    undo_log_df = spark.read.schema(target.schema.add(ACTION, "string")).parquet(
        *undo_log_paths
    )
    return undo_log_df.select(
        *PATH_KEY, col(ACTION).alias("action"), *PATH_VALUE_COLUMNS
    )
