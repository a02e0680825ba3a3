"""Sliced exports of large tables, and slice boundary planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tablehaul.frames import union_all
from tablehaul.operators.slice_planning import (
    bisect_dates,
    audit_slice_coverage,
    estimate_slice_bounds,
)
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.reports import summarize_manifest, write_manifest
from tablehaul.runbook.store import (
    MONTH_SQL,
    UTC_CREATION_SQL,
    load_runbook_job,
    read_table,
    run_export,
)
from tablehaul.session import run_concurrently
from tablehaul.sources.exports import SLICE_COLUMN
from tablehaul.storage.scratch import scratch_folder

PATHS_BY_MONTH_SQL = f"SELECT *, {MONTH_SQL} AS slice FROM path_map"


def export_split_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the path map partitioned by month, and return the exported rows with a ``slice`` column."""
    return (
        run_export(spark, data_dir, "paths_by_month")
        .read(with_slice=True)
        .withColumnRenamed(SLICE_COLUMN, "slice")
    )


REFRESHED_MONTHS_SQL = f"""
SELECT {MONTH_SQL} AS slice, * FROM path_map WHERE slice IN ('2022-10', '2023-08')
UNION ALL
SELECT {MONTH_SQL} AS slice, * FROM path_map_target WHERE slice NOT IN ('2022-10', '2023-08')
"""


def export_slice_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh two months of an existing monthly export from the source, and return all staged rows."""
    work_dir = scratch_folder(spark, "slice-rerun")
    export = run_export(spark, data_dir, "target_paths_by_month", work_dir)
    export_tables(
        spark,
        load_runbook_job(spark, data_dir, "paths_by_month", work_dir),
        slices=["2022-10", "2023-08"],
    )
    return export.read(with_slice=True).selectExpr(
        f"{SLICE_COLUMN} AS slice", f"* EXCEPT ({SLICE_COLUMN})"
    )


def export_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the track records in 16 balanced slices keyed by build, and return each build's slice and row counts."""
    staged_df = run_export(spark, data_dir, "tracks_by_build").read(with_slice=True)
    return staged_df.groupBy(
        "tracking_id", col(SLICE_COLUMN).cast("int").alias("slice_no")
    ).agg(
        count("*").alias("row_count"),
        expr("count_if(effect = 'UPLOAD') AS upload_rows"),
    )


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the path map by year as Parquet and CSV, write output file manifests, and summarize them per slice."""
    job_names = ["paths_by_year", "paths_by_year_csv"]
    manifests = run_concurrently(
        spark, lambda name: write_manifest(run_export(spark, data_dir, name)), job_names
    )
    return summarize_manifest(union_all(manifests))


MANUAL_SLICE_FILTERS = (
    "creation < '2023-01-01 00:00:00Z'",
    "creation > '2023-01-01 00:00:00Z' AND creation < '2023-09-01 00:00:00Z'",
    "creation > '2023-08-08 00:00:00Z' AND creation <= '2024-01-01 00:00:00Z'",
    "creation >= '2024-01-01 00:00:00Z'",
)

SLICE_COVERAGE_SQL = f"""
SELECT matched, creation IS NULL AS undated,
       CASE length(matched) WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict,
       count(*) AS row_count, min(creation) AS first_creation, max(creation) AS last_creation
FROM (
    SELECT creation, {UTC_CREATION_SQL} AS utc, concat_ws(',',
        if(utc < '2023-01-01', '1', NULL),
        if(utc > '2023-01-01' AND utc < '2023-09-01', '2', NULL),
        if(utc > '2023-08-08' AND utc <= '2024-01-01', '3', NULL),
        if(utc >= '2024-01-01', '4', NULL)) AS matched
    FROM path_map)
GROUP BY ALL
"""


def slice_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in the row coverage of four hand-written date filters."""
    audit_df = audit_slice_coverage(
        read_table(spark, data_dir, "path_map"), MANUAL_SLICE_FILTERS, "creation"
    )
    return audit_df.withColumnsRenamed(
        {"first_time": "first_creation", "last_time": "last_creation"}
    )


BISECTED_DATE_RANGES_SQL = f"""
WITH RECURSIVE days AS (
    SELECT {UTC_CREATION_SQL}::DATE AS day, count(*) AS n FROM path_map WHERE creation IS NOT NULL GROUP BY 1
), ranges AS (
    SELECT min(day) AS first_day, max(day) AS last_day, 0 AS depth, sum(n) AS row_count, sum(n) AS total FROM days
    UNION ALL
    SELECT half[1], half[2], depth + 1,
           (SELECT coalesce(sum(n), 0) FROM days WHERE day BETWEEN half[1] AND half[2]), total
    FROM (
        SELECT depth, total, first_day + ((last_day - first_day + 1) // 2)::INT AS middle,
               unnest([[first_day, middle - 1], [middle, last_day]]) AS half
        FROM ranges WHERE first_day < last_day AND row_count * 32 > total)
)
SELECT first_day, last_day, depth, row_count::BIGINT AS row_count, row_count * 32 > total AS oversize
FROM ranges WHERE first_day = last_day OR row_count * 32 <= total
"""


def bisect_date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the path map into date ranges that each cover a single day or at most 1/32 of its dated rows."""
    return bisect_dates(read_table(spark, data_dir, "path_map"), "creation", parts=32)


def approx_slice_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the creation time boundaries that split the path map into 16 slices of roughly equal size."""
    return estimate_slice_bounds(
        read_table(spark, data_dir, "path_map"), "creation", slices=16
    )
