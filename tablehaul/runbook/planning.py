"""Pre-migration validation, profiling and capacity planning."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from tablehaul.frames import create_small_df
from tablehaul.functions.periods import to_utc_date
from tablehaul.functions.rows import text_size_bytes
from tablehaul.operators import profiling
from tablehaul.operators.forecast import linear_forecast
from tablehaul.operators.selection import dry_run_filters, preview
from tablehaul.plans.context import JobContext
from tablehaul.plans.sizing import estimate_export_size
from tablehaul.plans.spec_audit import audit_specs
from tablehaul.runbook.store import (
    IS_RECENT_SQL,
    KEY_SQL,
    PATH_KEY,
    UTC_CREATION_SQL,
    load_runbook_job,
    read_table,
)
from tablehaul.session import run_concurrently

logger = logging.getLogger(__name__)

FIRST_PATHS_SQL = f"SELECT * FROM path_map ORDER BY {KEY_SQL} LIMIT 10"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows ordered by key, to verify the connection and schema."""
    job = load_runbook_job(spark, data_dir, "all_paths")
    spec = job.table()
    return preview(
        job.source.table(spark, spec.keyspace, spec.table).read(), spec.source_key
    )


SPEC_PROBLEMS_SQL = """
WITH resolved AS (
    SELECT *, [CASE WHEN text IS NULL THEN [2000, 10485760, 50][place]
                    WHEN regexp_full_match(text, '[0-9]{1,9}') THEN nullif(text::INT, 0) END
               FOR text, place IN [output_batch_size_rows, output_batch_size_bytes, output_concurrent_writes]] AS tuning
    FROM table_specs
)
SELECT job_name, spec_no, if(lower(s.file_format) = 'csv', 'csv', 'parquet') AS file_format,
       coalesce(output_consistency_level, 'QUORUM') AS consistency,
       tuning[1] AS batch_rows, tuning[2] AS batch_bytes, tuning[3] AS concurrent_writes,
       list_filter([
           if(list_count(tuning) < 3, 'bad_tuning', NULL),
           if('' IN (concat(keyspace), concat(table_name), concat(temp_view))
              OR (NOT shared_storage AND concat(export_id) = ''), 'missing_name', NULL),
           if(shared_storage IS NULL, 'no_storage', NULL),
           if(EXISTS (FROM table_specs e WHERE e.job_name = s.job_name AND e.spec_no < s.spec_no AND e.shared_storage
                      AND s.shared_storage AND e.keyspace = s.keyspace AND e.table_name = s.table_name),
              'overwrites', NULL),
           if(EXISTS (FROM table_specs e WHERE e.job_name = s.job_name AND e.spec_no < s.spec_no
                      AND lower(e.temp_view) = lower(s.temp_view)), 'repeated_view', NULL),
           if(lower(s.file_format) NOT IN ('csv', 'parquet'), 'unknown_format', NULL)
       ], lambda problem: problem IS NOT NULL) AS problems
FROM resolved s
"""


def check_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table specs in all hand-written job files, and resolve their file formats and write settings."""
    return audit_specs(read_table(spark, data_dir, "table_specs"))


PROPOSED_FILTERS = (
    "creation > '2023-08-08'",
    "   ",
    "expiration < creation",
    "checksum = ''",
    "creation > 'soon'",
    "shelf = 3",
    "count(file_id) > 1",
    "size_bytes > 0 ORDER BY size_bytes LIMIT 10",
)

FILTER_COUNTS_SQL = f"""
SELECT 1 AS filter_no, 'ok' AS status, count(*) AS selected_rows, count(DISTINCT file_system) AS selected_file_systems
FROM path_map WHERE {IS_RECENT_SQL}
UNION ALL SELECT 2, 'ok', count(*), count(DISTINCT file_system) FROM path_map
UNION ALL SELECT 3, 'ok', count(*), count(DISTINCT file_system) FROM path_map WHERE expiration < creation
UNION ALL SELECT 4, 'ok', count(*), count(DISTINCT file_system) FROM path_map WHERE checksum = ''
UNION ALL SELECT unnest([5, 6, 7, 8]), 'refused', NULL, NULL
"""


def export_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each proposed filter would export, rejecting invalid filters and logging the reason."""
    context = JobContext(spark, load_runbook_job(spark, data_dir, "all_paths"))
    results = dry_run_filters(
        context.view(context.job.table()), PROPOSED_FILTERS, ["file_system"]
    ).collect()
    for result in results:
        if result.reason:
            logger.warning("filter %d is refused: %s", result.filter_no, result.reason)
    schema = "filter_no int, status string, selected_rows bigint, selected_file_systems bigint, reason string"
    return create_small_df(spark, results, schema).drop("reason")


FILE_SYSTEM_SIZES_SQL = """
SELECT file_system, count(*) AS row_count, count(DISTINCT parent_path) AS directories,
       sum(32 + strlen(concat(file_system, parent_path, file_name, checksum)))::BIGINT AS payload_bytes,
       row_count / (SELECT count(*) FROM path_map) AS row_share, rank() OVER (ORDER BY payload_bytes DESC) AS size_rank
FROM path_map GROUP BY file_system
"""


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank file systems by size to find wide store partitions that could overload the target."""
    row_bytes = text_size_bytes([*PATH_KEY, "checksum"], overhead=32)
    sizes_df = profiling.compute_partition_sizes(
        read_table(spark, data_dir, "path_map"),
        ["file_system"],
        row_bytes,
        "parent_path",
    )
    return sizes_df.withColumnRenamed("distinct_values", "directories")


COLLIDING_LINES_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT lineitem) AS versions, versions > 1 AS loses_data
FROM lineitem WHERE l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order lines that would overwrite each other in a target keyed by order and line number."""
    return profiling.find_key_collisions(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


GROWTH_FORECAST_SQL = f"""
WITH dated AS (
    SELECT package_type, date_trunc('month', {UTC_CREATION_SQL}) AS month
    FROM path_map LEFT JOIN file_systems USING (file_system) WHERE creation IS NOT NULL
), placed AS (
    SELECT package_type, max(month) OVER () AS latest, 24 - date_diff('month', month, latest) AS place FROM dated
), series AS (
    SELECT package_type, latest, x, count(*) FILTER (place = x) AS y
    FROM (SELECT *, unnest(range(24)) AS x FROM placed WHERE place BETWEEN 0 AND 23) GROUP BY ALL
), fitted AS (
    SELECT *, regr_slope(y, x) OVER one_type AS slope, regr_intercept(y, x) OVER one_type AS intercept
    FROM series WINDOW one_type AS (PARTITION BY package_type)
), lines AS (
    SELECT package_type, latest, slope, intercept, sum(y)::BIGINT AS training_rows,
           sqrt(avg((y - intercept - slope * x) ** 2)) AS fit_error
    FROM fitted GROUP BY ALL
)
SELECT package_type, (latest + to_months(ahead))::DATE AS month,
       greatest(0, intercept + slope * (24 + ahead)) AS forecast_rows, training_rows, fit_error
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
"""


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of new rows per package type, to size catch-up exports and the target.

    Rows are pre-aggregated by file system and month so that a very large file system does not skew the join.
    """
    dated_df = read_table(spark, data_dir, "path_map").filter("creation IS NOT NULL")
    monthly_counts_df = (
        dated_df.groupBy(
            "file_system", trunc(to_utc_date("creation"), "month").alias("month")
        )
        .count()
        .join(read_table(spark, data_dir, "file_systems"), "file_system", "left")
        .groupBy("package_type", "month")
        .agg(F.sum("count").alias("row_count"))
    )
    return linear_forecast(monthly_counts_df, ["package_type"])


def staging_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Parquet and CSV size in bytes of the three large tables from trial exports."""
    tables = ["path_map", "track_records", "file_meta"]
    estimates = run_concurrently(
        spark,
        lambda table: estimate_export_size(read_table(spark, data_dir, table)),
        tables,
    )
    report_rows = [
        (table, *astuple(size))
        for table, sizes in zip(tables, estimates, strict=True)
        for size in sizes
    ]
    schema = """table_name string, file_format string, source_rows bigint, trial_rows bigint,
        trial_bytes bigint, estimated_bytes bigint"""
    return create_small_df(spark, report_rows, schema)
