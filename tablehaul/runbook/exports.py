"""Full and filtered table exports, as Parquet or CSV, to shared or local storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablehaul.frames import prepend_literal_columns, union_all
from tablehaul.operators.closure import find_reachable_nodes
from tablehaul.operators.skew import skew_aware_join
from tablehaul.plans.checks import check_exports
from tablehaul.plans.context import JobContext
from tablehaul.plans.exporting import (
    read_selected_rows,
    export_tables,
    open_export,
    write_full_export,
)
from tablehaul.plans.reports import build_export_report
from tablehaul.runbook.store import (
    IS_RECENT_SQL,
    load_runbook_job,
    read_table,
    run_export,
    with_header_entries,
)
from tablehaul.storage.scratch import scratch_folder

RECENT_PATHS_SQL = f"SELECT * FROM path_map WHERE {IS_RECENT_SQL}"


def export_shared_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a full export on shared storage with the entries created after the cutoff, and return it."""
    work_dir = scratch_folder(spark, "shared-export")
    run_export(spark, data_dir, "all_paths", work_dir)
    return run_export(spark, data_dir, "recent_paths", work_dir).read()


ALL_TRACKS_SQL = (
    "SELECT * REPLACE (list_sort(map_entries(headers)) AS headers) FROM track_records"
)


def export_local_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all track records, including nested columns, to a new timestamped folder, and read them back."""
    return with_header_entries(run_export(spark, data_dir, "tracks_local").read())


ALL_FILE_META_SQL = "SELECT * FROM file_meta"


def export_shared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scan results, which cover many scalar types, as CSV, and read them back using only the export."""
    return run_export(spark, data_dir, "file_meta_csv").read()


RECENT_AND_ALL_PATHS_SQL = f"""
SELECT 1 AS export_no, * FROM path_map WHERE {IS_RECENT_SQL}
UNION ALL
SELECT 2, * FROM path_map
"""


def export_local_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent entries and then all entries as CSV under one export ID, with a separate folder per run."""
    work_dir = scratch_folder(spark, "local-export")
    exports = [
        run_export(spark, data_dir, job, work_dir)
        for job in ("recent_paths_local_csv", "all_paths_local_csv")
    ]
    return union_all(
        [
            prepend_literal_columns(export.read(), export_no=export_no)
            for export_no, export in enumerate(exports, 1)
        ]
    )


SELECTION_COUNTS_SQL = f"""
SELECT 1 AS spec_no, 'file_systems' AS table_name, 'done' AS status,
       count(*) AS source_rows, count(*) AS staged_rows, 6 AS column_count FROM file_systems
UNION ALL SELECT 2, 'path_map', 'done', count(*), count(*) FILTER ({IS_RECENT_SQL}), 8 FROM path_map
UNION ALL SELECT 3, 'track_records', 'done', count(*), count(*) FILTER (sealed), 11 FROM track_records
UNION ALL SELECT 4, 'file_meta', 'done', count(*), count(*), 13 FROM file_meta
"""


def export_listed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four tables from one job file, each with its own filter, and return the export report."""
    job = load_runbook_job(spark, data_dir, "store_selection")
    return build_export_report(spark, job, export_tables(spark, job))


INTACT_EXPORTS_SQL = f"""
SELECT spec_no, table_name, 'csv' AS file_format, staged_rows AS source_rows, staged_rows, true AS ok
FROM ({SELECTION_COUNTS_SQL})
"""


def check_staged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four tables as CSV and verify their digests against the selected source rows before handover."""
    job = load_runbook_job(spark, data_dir, "store_selection_csv")
    export_tables(spark, job)
    return check_exports(spark, job)


LARGE_FILE_NAMES_SQL = "SELECT file_system, parent_path, file_name, creation FROM path_map WHERE size_bytes > 1048576"


def export_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four columns for large files, filtering on a column that is not exported."""
    return run_export(spark, data_dir, "large_file_names").read()


PRODUCTION_SUBSET_SQL = """
WITH RECURSIVE membership AS (
    SELECT * FROM (SELECT file_system AS owner, unnest(members) AS member FROM file_systems)
    WHERE member IN (SELECT file_system FROM file_systems)
), reached (file_system, depth, nearest_root) USING KEY (file_system) AS (
    SELECT file_system, 0, file_system FROM file_systems WHERE environment = 'prod'
    UNION ALL
    SELECT member, min(depth) + 1, min(nearest_root)
    FROM reached JOIN membership ON owner = reached.file_system
    WHERE member NOT IN (SELECT file_system FROM recurring.reached)
    GROUP BY member
)
SELECT file_system, depth, nearest_root, count(file_name) AS entry_count
FROM reached LEFT JOIN path_map USING (file_system)
GROUP BY ALL
"""


def export_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a self-contained subset: production file systems, their transitive members, and their entries.

    Returns each exported file system with its depth from the nearest production root and its exported entry count.
    """
    systems_df = read_table(spark, data_dir, "file_systems")
    edges_df = systems_df.selectExpr(
        "file_system AS node", "explode(members) AS member"
    )
    valid_edges_df = skew_aware_join(
        edges_df,
        systems_df.selectExpr("file_system AS member"),
        ["member"],
        ["node"],
        "left_semi",
    )
    roots_df = systems_df.filter("environment = 'prod'").selectExpr(
        "file_system AS node"
    )
    reachable_df = find_reachable_nodes(roots_df, valid_edges_df).withColumnRenamed(
        "node", "file_system"
    )

    context = JobContext(spark, load_runbook_job(spark, data_dir, "production_share"))
    for spec in context.job.tables:
        subset_df = skew_aware_join(
            read_selected_rows(context, spec),
            reachable_df,
            ["file_system"],
            spec.source_key,
            "left_semi",
        )
        write_full_export(context, spec, subset_df, open_export(context, spec))

    entries_df = open_export(context, context.job.table("path_map")).read()
    counts_df = entries_df.groupBy("file_system").agg(count("*").alias("entry_count"))
    return reachable_df.join(counts_df, "file_system", "left").fillna(
        {"entry_count": 0}
    )
