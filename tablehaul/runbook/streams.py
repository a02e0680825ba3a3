"""Structured Streaming steps. Each processes all available files of a table, then returns the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablehaul.operators.slicing import CalendarSlices
from tablehaul.runbook.csv_staging import CHECKED_RECORDS_SQL
from tablehaul.runbook.imports import LATEST_STAGED_SQL
from tablehaul.runbook.store import (
    IS_RECENT_SQL,
    KEY_SQL,
    MONTH_SQL,
    PATH_KEY,
    PATH_SCHEMA,
    VALUES_SQL,
    table_path,
)
from tablehaul.sources.exports import SLICE_COLUMN
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.storage.scratch import scratch_folder
from tablehaul.streaming.arrivals import read_parquet_stream, create_stream_session
from tablehaul.streaming.converting import convert_csv_continuously, read_typed_rows
from tablehaul.streaming.loading import append_deduplicated, import_continuously
from tablehaul.streaming.progress import add_cumulative_bytes, track_landed_files
from tablehaul.streaming.staging import export_continuously

STAGED_SCHEMA = StructType([StructField("run_ms", LongType()), *PATH_SCHEMA])
RECORDS_SCHEMA = "csv_id bigint, run_ms bigint, record_no bigint, record_text string"
LISTING_SCHEMA = (
    "object_path string, site string, size_bytes bigint, modified_at timestamp"
)

# About 1 TB at typical file sizes: enough to saturate a large cluster, with little to reprocess after a restart.
FILES_PER_BATCH = 8000


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    return read_parquet_stream(
        create_stream_session(spark),
        table_path(data_dir, table_name),
        schema,
        FILES_PER_BATCH,
    )


TARGET_WITH_LOADED_RUNS_SQL = f"""
WITH latest AS ({LATEST_STAGED_SQL})
SELECT * EXCLUDE (run_ms), run_ms AS loaded_run_ms FROM latest
UNION ALL
SELECT *, NULL FROM path_map_target ANTI JOIN latest USING ({KEY_SQL})
"""


def stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows as they arrive. Late-arriving rows from an older run never overwrite a newer run's rows."""
    work_dir = scratch_folder(spark, "stream-import")
    schema = StructType([*PATH_SCHEMA, StructField("loaded_run_ms", LongType())])
    seed_path = table_path(data_dir, "path_map_target")
    target = KeyedTable(work_dir / "target").create(
        schema, PATH_KEY, seed_path, version="loaded_run_ms"
    )
    staged_df = _read_table_stream(
        spark, data_dir, "path_map_staged", STAGED_SCHEMA
    ).withColumnRenamed("run_ms", "loaded_run_ms")
    rejected_dir = work_dir / "null_keys"
    import_continuously(
        staged_df,
        target,
        PATH_KEY,
        "loaded_run_ms",
        rejected_dir,
        work_dir / "checkpoint",
    ).awaitTermination()
    return target.read()


RECENT_PATHS_BY_MONTH_SQL = (
    f"SELECT *, {MONTH_SQL} AS slice FROM path_map WHERE {IS_RECENT_SQL}"
)


def stream_export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rows created after the cutoff into monthly partitions with exactly-once semantics."""
    work_dir = scratch_folder(spark, "stream-export")
    source_df = _read_table_stream(spark, data_dir, "path_map", PATH_SCHEMA)
    monthly_slices = CalendarSlices("creation", "month")
    query = export_continuously(
        source_df,
        "creation > '2023-08-08'",
        monthly_slices,
        work_dir / "staged",
        work_dir / "checkpoint",
    )
    query.awaitTermination()
    schema = StructType([*PATH_SCHEMA, StructField(SLICE_COLUMN, StringType())])
    return (
        spark.read.schema(schema)
        .parquet((work_dir / "staged").uri)
        .withColumnRenamed(SLICE_COLUMN, "slice")
    )


TYPED_RECORDS_SQL = f"""
SELECT csv_id, record_no, run_ms, {KEY_SQL}, {VALUES_SQL} FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NULL
"""


def stream_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw CSV exports to typed Parquet as they arrive, quarantining malformed records."""
    work_dir = scratch_folder(spark, "stream-csv")
    landing_path = table_path(data_dir, "path_map_csv")
    records_df = _read_table_stream(spark, data_dir, "path_map_csv", RECORDS_SCHEMA)
    output_dir = work_dir / "converted"
    convert_csv_continuously(
        records_df,
        landing_path,
        PATH_SCHEMA,
        PATH_KEY,
        output_dir,
        work_dir / "checkpoint",
    ).awaitTermination()
    return read_typed_rows(output_dir)


DEDUPLICATED_STAGED_SQL = "SELECT DISTINCT * FROM path_map_staged"


def stream_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming staged rows to a history table, deduplicating redelivered rows."""
    work_dir = scratch_folder(spark, "stream-append")
    staged_df = _read_table_stream(spark, data_dir, "path_map_staged", STAGED_SCHEMA)
    append_deduplicated(
        staged_df, ["run_ms", *PATH_KEY], work_dir / "history", work_dir / "checkpoint"
    ).awaitTermination()
    return spark.read.schema(STAGED_SCHEMA).parquet((work_dir / "history").uri)


DAILY_STAGING_PROGRESS_SQL = """
SELECT *, (sum(total_bytes) OVER (PARTITION BY site ORDER BY day))::BIGINT AS bytes_so_far
FROM (
    SELECT site, (modified_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes,
           count(*) FILTER (ends_with(object_path, '/_SUCCESS')) AS finished_exports
    FROM staged_objects GROUP BY ALL)
"""


def stream_staging_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming files per site: daily file counts, daily bytes and cumulative storage usage."""
    work_dir = scratch_folder(spark, "stream-progress")
    listing_df = _read_table_stream(spark, data_dir, "staged_objects", LISTING_SCHEMA)
    totals_table = KeyedTable(work_dir / "totals")
    track_landed_files(
        listing_df, totals_table, work_dir / "checkpoint"
    ).awaitTermination()
    return add_cumulative_bytes(totals_table.read())
