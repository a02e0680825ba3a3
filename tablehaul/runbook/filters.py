"""Exports defined by a filter expression or a SQL query. Each function returns the staged rows."""

from pyspark.sql import DataFrame, SparkSession

from tablehaul.runbook.store import IS_RECENT_SQL, KEY_SQL, UTC_CREATION_SQL, run_export

CURRENT_PACKAGES_SQL = """
SELECT * FROM path_map
WHERE file_system NOT IN ('java:remote:main-mirror', 'node:remote:main-registry')
  AND (ends_with(file_name, '.jar') OR ends_with(file_name, '.tgz') OR size_bytes BETWEEN 1024 AND 1048576)
  AND (checksum IS NULL OR regexp_full_match(checksum, '[0-9a-f]{32}'))
  AND if(expiration IS NULL,
         creation >= TIMESTAMPTZ '2022-01-01 00:00:00+00',
         expiration >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
"""


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current packages using list, range, pattern and conditional predicates. A NULL result drops the row."""
    return run_export(spark, data_dir, "current_packages").read()


LONG_LIVED_ARCHIVES_SQL = f"""
SELECT * FROM path_map
WHERE regexp_matches(file_name, '[.] *([jJ][aA][rR]|[tT][gG][zZ]|[zZ][iI][pP]) *$')
  AND (expiration IS NULL OR (expiration AT TIME ZONE 'UTC')::DATE - {UTC_CREATION_SQL}::DATE >= 30)
  AND size_bytes > 4096
"""


def filter_computed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export long-lived archives, filtering on string, date and numeric expressions."""
    return run_export(spark, data_dir, "lasting_archives").read()


RECENT_SLOW_FETCHES_SQL = """
SELECT tracking_id, store_key, artifact_path, effect, access_times, detail FROM track_records
WHERE list_max(access_times) > 1691452800000
  AND (headers['cache'] = 'miss' OR caller.attempt > 1)
  AND json_extract_string(TRY_CAST(detail AS JSON), '$.status') IN ('ok', 'retried')
"""


def filter_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent slow fetches, filtering on array elements, map entries, struct fields and JSON strings."""
    return run_export(spark, data_dir, "recent_slow_fetches").read()


PATHS_OF_ACTIVE_SYSTEMS_SQL = """
SELECT * FROM path_map WHERE file_system IN (SELECT file_system FROM file_systems WHERE NOT retired)
"""


def filter_in_earlier_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entries of active file systems using the view of a table listed earlier. Views are unfiltered."""
    return run_export(spark, data_dir, "paths_of_active_systems").read()


PATHS_ABSENT_FROM_TARGET_SQL = (
    f"SELECT * FROM path_map ANTI JOIN path_map_target USING ({KEY_SQL})"
)


def filter_absent_from_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entries whose key is missing from the target, so importing them overwrites no rows."""
    return run_export(spark, data_dir, "paths_absent_from_target").read()


UNSIGNED_PATHS_SQL = "SELECT * FROM path_map WHERE file_id NOT IN (SELECT file_id FROM file_meta WHERE is_signed)"


def filter_not_in_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entries with unsigned content. A NULL ``file_id`` passes ``NOT IN`` only if no file is signed."""
    return run_export(spark, data_dir, "unsigned_paths").read()


PATHS_ABOVE_AVERAGE_SQL = """
SELECT * FROM path_map
WHERE size_bytes::HUGEINT * (SELECT count(size_bytes) FROM path_map) > (SELECT sum(size_bytes) FROM path_map)
"""


def filter_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files larger than the exact mean file size across the whole table."""
    return run_export(spark, data_dir, "paths_above_average").read()


LARGEST_FILES_SQL = f"SELECT * FROM path_map WHERE size_bytes > 0 ORDER BY size_bytes DESC, {KEY_SQL} LIMIT 100"


def query_largest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 largest files, breaking ties by key."""
    return run_export(spark, data_dir, "largest_files").read()


RECENT_SOURCE_AND_TARGET_PATHS_SQL = f"""
SELECT 'source' AS side, * FROM path_map WHERE {IS_RECENT_SQL}
UNION ALL
SELECT 'target', * FROM path_map_target WHERE {IS_RECENT_SQL}
"""


def query_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent entries from both clusters to one folder, labeling each row as source or target."""
    return run_export(spark, data_dir, "recent_paths_of_both_sides").read()


DISTINCT_STAGED_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (run_ms) FROM path_map_staged"


def query_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct entry versions staged by earlier runs."""
    return run_export(spark, data_dir, "distinct_staged_rows").read()


MONTHLY_TOTALS_SQL = f"""
SELECT *, (sum(entry_count) OVER (PARTITION BY package_type ORDER BY month NULLS FIRST))::BIGINT AS entries_so_far
FROM (
    SELECT package_type, date_trunc('month', {UTC_CREATION_SQL})::DATE AS month,
           count(*) AS entry_count, count(DISTINCT file_id) AS distinct_files,
           coalesce(sum(size_bytes) FILTER (size_bytes > 0), 0)::BIGINT AS content_bytes
    FROM path_map LEFT JOIN file_systems USING (file_system)
    GROUP BY ALL)
"""


def query_joined_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entry, distinct file and byte counts per package type and month, with a running total of entries."""
    return run_export(spark, data_dir, "monthly_totals").read()
