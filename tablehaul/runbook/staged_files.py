"""Staging area maintenance: file inventory, run status and compaction of overlapping runs."""

from pyspark.sql import DataFrame, SparkSession

from tablehaul.functions.rows import has_null
from tablehaul.operators.listing import (
    find_copy_mismatches,
    build_inventory,
    get_run_status,
)
from tablehaul.operators.sketches import estimate_distinct_counts
from tablehaul.plans.compacting import compact_runs
from tablehaul.plans.exporting import export_tables
from tablehaul.runbook.store import (
    HAS_KEY_SQL,
    KEY_SQL,
    PATH_KEY,
    VALUES_SQL,
    load_runbook_job,
    read_table,
)
from tablehaul.sources.file_listing import list_files
from tablehaul.storage.scratch import scratch_folder

FILES_PER_PREFIX_SQL = """
WITH files AS (
    SELECT *, string_split(object_path, '/') AS segments, NOT regexp_matches(object_path, '(^|/)[_.]') AS is_data
    FROM staged_objects
)
SELECT site, if(depth = 0, '', array_to_string(segments[:depth], '/') || '/') AS prefix,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       count(*) FILTER (is_data) AS data_files, sum(if(is_data, size_bytes, 0))::BIGINT AS data_bytes,
       max(modified_at) AS last_modified
FROM (SELECT *, unnest(range(len(segments))) AS depth FROM files)
GROUP BY ALL
"""


def staged_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive file counts and byte totals for every folder in the bucket and the volumes."""
    return build_inventory(read_table(spark, data_dir, "staged_objects"))


RUN_FOLDERS_SQL = """
WITH files AS (
    SELECT site, size_bytes, split_part(object_path, '/', 1) AS folder, object_path[length(folder) + 2:] AS rest
    FROM staged_objects WHERE contains(object_path, '/') AND regexp_full_match(folder, '(?s).+_[0-9]{13}')
), runs AS (
    SELECT site, folder[:-15] AS export_id, folder[-13:]::BIGINT AS run_ms,
           count(*) FILTER (NOT regexp_matches(rest, '(^|/)[_.]')) AS data_files,
           sum(if(regexp_matches(rest, '(^|/)[_.]'), 0, size_bytes))::BIGINT AS data_bytes,
           count(*) FILTER (starts_with(rest, '_temporary/')) AS leftover_files, bool_or(rest = '_SUCCESS') AS finished
    FROM files GROUP BY ALL
)
SELECT *, finished AND run_ms = max(if(finished, run_ms, NULL)) OVER (PARTITION BY site, export_id) AS is_latest
FROM runs
"""


def staged_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify run folders as complete or incomplete, and flag the latest complete run per site and export ID."""
    return get_run_status(read_table(spark, data_dir, "staged_objects"))


def list_written_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three runs to the volume, list the output files, and return the status of each run."""
    work_dir = scratch_folder(spark, "volume")
    jobs = [
        load_runbook_job(spark, data_dir, name, work_dir)
        for name in ("all_paths_local", "recent_paths_local", "tracks_local")
    ]
    for job in jobs:
        export_tables(spark, job)
    return get_run_status(list_files(spark, {"source_volume": jobs[0].staging_root}))


COPY_MISMATCHES_SQL = """
SELECT object_path, regexp_extract(object_path, '^([^/]*)/', 1) AS folder,
       CASE WHEN target_bytes IS NULL THEN 'missing' WHEN source_bytes IS NULL THEN 'extra' ELSE 'size' END AS problem,
       source_bytes, target_bytes
FROM (
    SELECT object_path, max(size_bytes) FILTER (site = 'source_volume') AS source_bytes,
           max(size_bytes) FILTER (site = 'target_volume') AS target_bytes
    FROM staged_objects GROUP BY object_path)
WHERE source_bytes IS DISTINCT FROM target_bytes
"""


def staged_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing files, extra files and size mismatches after the copy from the source to the target volume."""
    return find_copy_mismatches(
        read_table(spark, data_dir, "staged_objects"), "source_volume", "target_volume"
    )


MERGED_RUNS_SQL = f"""
SELECT {KEY_SQL}, unnest(arg_max(struct_pack({VALUES_SQL}, run_ms), run_ms)),
       count(DISTINCT run_ms) AS run_count, count(*) AS copy_count
FROM path_map_staged WHERE {HAS_KEY_SQL} GROUP BY {KEY_SQL}
"""


def compact_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the overlapping runs into a new export deduplicated by key, and return its rows."""
    work_dir = scratch_folder(spark, "compaction")
    staged_df = read_table(spark, data_dir, "path_map_staged")
    return compact_runs(
        staged_df, PATH_KEY, work_dir / "merged", work_dir / "null_keys"
    ).read()


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys, file systems and files an import would load, per staged run and overall."""
    valid_df = read_table(spark, data_dir, "path_map_staged").filter(
        ~has_null(PATH_KEY)
    )
    columns_by_metric = {
        "approx_keys": PATH_KEY,
        "approx_file_systems": ["file_system"],
        "approx_files": ["file_id"],
    }
    return estimate_distinct_counts(valid_df, "run_ms", columns_by_metric)
