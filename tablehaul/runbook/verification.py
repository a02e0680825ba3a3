"""Source-to-target reconciliation of the path map, from cheap approximate checks to exact comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tablehaul.frames import prepend_literal_columns, union_all
from tablehaul.functions.periods import format_utc_period
from tablehaul.operators import profiling, reconcile
from tablehaul.operators.catch_up import find_cutoff_misses
from tablehaul.operators.digests import (
    compare_digests,
    compute_digests,
    drill_down_by_period,
)
from tablehaul.operators.sketches import KeyBloomFilter
from tablehaul.runbook.migrations import JOINED_PATHS_SQL
from tablehaul.runbook.store import (
    KEY_SQL,
    MONTH_SQL,
    PATH_KEY,
    UTC_CREATION_SQL,
    read_source_and_target,
    read_table,
)
from tablehaul.session import run_concurrently
from tablehaul.storage.scratch import materialize, scratch_folder

ROW_PRESENCE_SQL = """
SELECT * EXCLUDE (ours), max(ours) AS ours, max(1 - ours) AS theirs
FROM (SELECT *, 1 AS ours FROM path_map UNION ALL SELECT *, 0 FROM path_map_target) GROUP BY ALL
"""

MONTHLY_DIFFERENCES_SQL = f"""
SELECT {MONTH_SQL} AS slice, sum(ours)::BIGINT AS source_rows, sum(theirs)::BIGINT AS target_rows,
       count(*) FILTER (theirs = 0) AS only_in_source, count(*) FILTER (ours = 0) AS only_in_target,
       bool_and(ours = theirs) AS in_sync
FROM ({ROW_PRESENCE_SQL}) GROUP BY slice
"""


def reconcile_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target by month to find which slices are in sync and which must be migrated again."""
    return reconcile.compare_slice_counts(
        *read_source_and_target(spark, data_dir), format_utc_period("creation", "month")
    )


DIFFERING_KEYS_SQL = f"""
SELECT {KEY_SQL},
       CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS NULL THEN 'extra' ELSE 'different' END AS problem,
       if(problem = 'different', list_where(['file_id', 'size_bytes', 'checksum', 'creation', 'expiration'], [
           ours.file_id IS DISTINCT FROM theirs.file_id, ours.size_bytes IS DISTINCT FROM theirs.size_bytes,
           ours.checksum IS DISTINCT FROM theirs.checksum, ours.creation IS DISTINCT FROM theirs.creation,
           ours.expiration IS DISTINCT FROM theirs.expiration]), []) AS differing_columns,
       CASE WHEN ours.creation > theirs.creation THEN 'source' WHEN ours.creation < theirs.creation THEN 'target'
            END AS newer_side
FROM ({JOINED_PATHS_SQL}) WHERE ours IS DISTINCT FROM theirs
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key whose row differs between source and target, with the mismatched columns."""
    return reconcile.find_row_differences(
        *read_source_and_target(spark, data_dir), PATH_KEY, newer_by="creation"
    )


COLUMN_DIFFERENCES_SQL = f"""
WITH cells AS (
    SELECT unnest(['file_id', 'size_bytes', 'checksum', 'creation', 'expiration']) AS column_name,
           unnest([ours.file_id::VARCHAR, ours.size_bytes::VARCHAR, ours.checksum,
                   epoch_us(ours.creation)::VARCHAR, epoch_us(ours.expiration)::VARCHAR]) AS a,
           unnest([theirs.file_id::VARCHAR, theirs.size_bytes::VARCHAR, theirs.checksum,
                   epoch_us(theirs.creation)::VARCHAR, epoch_us(theirs.expiration)::VARCHAR]) AS b
    FROM ({JOINED_PATHS_SQL}) WHERE ours IS NOT NULL AND theirs IS NOT NULL
), judged AS (
    SELECT column_name, CASE WHEN a IS NOT DISTINCT FROM b THEN 'equal' WHEN b IS NULL THEN 'lost'
                WHEN a IS NULL THEN 'gained' WHEN column_name NOT IN ('creation', 'expiration') THEN 'changed'
                WHEN b::BIGINT % 1000 = 0 AND a::BIGINT - b::BIGINT BETWEEN 0 AND 999 THEN 'truncated'
                ELSE 'changed' END AS damage
    FROM cells
)
SELECT column_name, count(damage) AS compared_rows, count(*) FILTER (damage = 'equal') AS equal_rows,
       count(*) FILTER (damage = 'lost') AS lost_rows, count(*) FILTER (damage = 'gained') AS gained_rows,
       count(*) FILTER (damage = 'truncated') AS truncated_rows, count(*) FILTER (damage = 'changed') AS changed_rows
FROM (SELECT unnest(['file_id', 'size_bytes', 'checksum', 'creation', 'expiration']) AS column_name)
LEFT JOIN judged USING (column_name) GROUP BY column_name
"""


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that were lost, gained, truncated to milliseconds or changed in migration."""
    return reconcile.count_column_differences(
        *read_source_and_target(spark, data_dir), PATH_KEY
    )


def reconcile_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile network-isolated clusters by writing one digest per file system on each and comparing only those."""
    digest_dfs = [
        compute_digests(df, ["file_system"])
        for df in read_source_and_target(spark, data_dir)
    ]
    return compare_digests(
        *run_concurrently(spark, materialize, digest_dfs), on=["file_system"]
    )


DIFFERING_PERIODS_SQL = f"""
WITH placed AS (
    SELECT ours, theirs, strftime({UTC_CREATION_SQL}, '%Y-%m-%d') AS day, [day[:4], day[:7], day] AS names,
           unnest(if(creation IS NULL, [1], [1, 2, 3])) AS level
    FROM ({ROW_PRESENCE_SQL})
), periods AS (
    SELECT coalesce(names[level], 'undated') AS period, level, names[level - 1] AS parent,
           sum(ours)::BIGINT AS source_rows, sum(theirs)::BIGINT AS target_rows, bool_or(ours <> theirs) AS differs
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (parent) FROM periods WHERE level = 1 OR parent IN (SELECT period FROM periods WHERE differs)
"""


def reconcile_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into differences by year, month and day to find the narrowest date ranges to migrate again."""
    return drill_down_by_period(*read_source_and_target(spark, data_dir), "creation")


CUTOFF_MISSES_SQL = f"""
SELECT file_system, CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS NULL THEN 'extra' ELSE 'stale' END AS problem,
       CASE WHEN ours IS NULL THEN 'deleted' WHEN ours.creation IS NULL THEN 'undated'
            WHEN ours.creation = TIMESTAMPTZ '2023-08-08 00:00:00+00' THEN 'on_cutoff' ELSE 'older' END AS cause,
       count(*) AS row_count
FROM ({JOINED_PATHS_SQL})
WHERE ours IS DISTINCT FROM theirs AND (ours.creation > TIMESTAMPTZ '2023-08-08 00:00:00+00') IS NOT TRUE
GROUP BY ALL
"""


def date_filter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a catch-up load by creation date would leave out of sync, per file system, problem and cause."""
    cutoff = expr("TIMESTAMP '2023-08-08 00:00:00Z'")
    missed_df = find_cutoff_misses(
        *read_source_and_target(spark, data_dir), PATH_KEY, "creation", cutoff
    )
    return missed_df.groupBy("file_system", "problem", "cause").agg(
        count("*").alias("row_count")
    )


TRACK_REFERENCES_SQL = """
WITH resolved AS (
    SELECT tracking_id,
           EXISTS (FROM path_map WHERE file_system = store_key AND parent_path || file_name = artifact_path) AS ours,
           EXISTS (FROM path_map_target
                   WHERE file_system = store_key AND parent_path || file_name = artifact_path) AS theirs
    FROM track_records
)
SELECT tracking_id, count(*) AS record_count, count(*) FILTER (ours AND theirs) AS intact_rows,
       count(*) FILTER (ours AND NOT theirs) AS broken_rows, count(*) FILTER (theirs AND NOT ours) AS target_only_rows,
       count(*) FILTER (NOT ours AND NOT theirs) AS dangling_rows, broken_rows = 0 AS ready
FROM resolved GROUP BY tracking_id
"""


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each build's file references that resolve in the source, the target, both or neither."""
    path_dfs = [
        df.selectExpr(
            "file_system AS store_key", "parent_path || file_name AS artifact_path"
        )
        for df in read_source_and_target(spark, data_dir)
    ]
    tracks_df = read_table(spark, data_dir, "track_records")
    return reconcile.check_referential_integrity(
        tracks_df, *path_dfs, owner=["tracking_id"], spread_by=["tracking_id", "effect"]
    )


COLUMN_PROFILES_SQL = """
WITH cells AS (
    SELECT side, unnest(range(8)) AS place,
           unnest([file_system, parent_path, file_name, checksum, file_id::VARCHAR, size_bytes::VARCHAR,
                   epoch_us(creation)::VARCHAR, epoch_us(expiration)::VARCHAR]) AS cell
    FROM (SELECT 'source' AS side, * FROM path_map UNION ALL SELECT 'target', * FROM path_map_target)
), wanted AS (
    SELECT side, unnest(range(8)) AS place, unnest(['file_system', 'parent_path', 'file_name', 'checksum',
                                                    'file_id', 'size_bytes', 'creation', 'expiration']) AS column_name
    FROM (SELECT unnest(['source', 'target']) AS side)
)
SELECT side, column_name, count(cells.place) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, if(wanted.place < 4, count(*) FILTER (cell = ''), NULL) AS empty_count,
       if(wanted.place < 4, max(strlen(cell)), NULL) AS max_bytes
FROM wanted LEFT JOIN cells USING (side, place) GROUP BY side, wanted.place, column_name
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source and target column, for a quick comparison of null counts, distinct counts and lengths."""
    sides = zip(
        ("source", "target"), read_source_and_target(spark, data_dir), strict=True
    )
    return union_all(
        [
            prepend_literal_columns(profiling.profile_columns(df), side=side)
            for side, df in sides
        ]
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys missing from the target per month using a Bloom filter. False positives may cause an undercount."""
    source_df, target_df = read_source_and_target(spark, data_dir)
    work_dir = scratch_folder(spark, "missing-keys")
    bloom_filter = KeyBloomFilter(work_dir / "target_keys")
    bloom_filter.write(target_df, PATH_KEY)

    keys_df = source_df.select(
        *PATH_KEY, format_utc_period("creation", "month").alias("slice")
    )
    missing_df = materialize(bloom_filter.absent(keys_df), work_dir / "missing")
    flagged_df = union_all(
        [
            keys_df.selectExpr("slice", "false AS missing"),
            missing_df.selectExpr("slice", "true AS missing"),
        ]
    )
    return flagged_df.groupBy("slice").agg(
        expr("count_if(NOT missing) AS source_rows"),
        expr("count_if(missing) AS found_missing"),
    )


def sampled_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the target's match rate from a deterministic 10% sample of source keys, and materialize the sample."""
    source_df, target_df = read_source_and_target(spark, data_dir)
    sample_df = reconcile.spot_check(source_df, target_df, PATH_KEY, share=0.1)
    results_df = materialize(sample_df, scratch_folder(spark, "spot-check"))
    source_count = source_df.agg(count("*")).scalar().alias("source_rows")
    return reconcile.summarize_spot_check(results_df).select(
        "outcome", source_count, "sampled_rows", "share"
    )
