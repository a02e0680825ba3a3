"""Reports computed from the data that a job actually wrote to storage."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit

from tablehaul.frames import (
    prepend_literal_columns,
    create_small_df,
    sum_columns,
    union_all,
)
from tablehaul.functions.rows import has_null, quote_columns
from tablehaul.plans.context import DONE, PARTIAL, JobContext, TableResult
from tablehaul.plans.intake import RUN_TIME, list_rejected_folders
from tablehaul.plans.spec import JobSpec
from tablehaul.session import run_concurrently
from tablehaul.sources.exports import SLICE_COLUMN, Export, read_export
from tablehaul.sources.formats import SOURCE_FILE_COLUMN
from tablehaul.sources.keyed_table import (
    FIRST_LOAD_NO,
    LOAD_METRIC_CONDITIONS,
    LOAD_NO,
    KeyedTable,
)
from tablehaul.sources.runs import read_runs, find_runs, exclude_files
from tablehaul.storage.folders import SUCCESS_MARKER, Folder, unique_name
from tablehaul.storage.scratch import materialize


def build_export_report(
    spark: SparkSession, job: JobSpec, results: Sequence[TableResult]
) -> DataFrame:
    """Return each exported table's ``status``, ``source_rows``, ``staged_rows`` and staged ``column_count``.

    The source is counted separately from the export, because counting before a filter would prevent
    predicate pushdown.
    """

    def build_table_report(result: TableResult) -> DataFrame:
        source_df = job.source.table(
            spark, result.spec.keyspace, result.spec.table
        ).read()
        staged_df = read_export(spark, result.folders[0])
        combined_df = source_df.selectExpr("false AS is_staged").union(
            staged_df.selectExpr("true AS is_staged")
        )
        counts_df = combined_df.selectExpr(
            "count_if(NOT is_staged) AS source_rows",
            "count_if(is_staged) AS staged_rows",
        )
        counts_df = counts_df.withColumn("column_count", lit(len(staged_df.columns)))
        return prepend_literal_columns(
            counts_df,
            spec_no=result.spec_no,
            table_name=result.spec.table,
            status=result.status,
        )

    return union_all(run_concurrently(spark, build_table_report, results))


def build_import_report(
    spark: SparkSession, job: JobSpec, results: Sequence[TableResult]
) -> DataFrame:
    """Return the table name, write tuning and metrics for each load of an import into keyed Parquet tables."""

    def build_table_report(result: TableResult) -> DataFrame:
        spec = result.spec
        labels = [Folder(spark, work_uri).name for work_uri in result.folders]
        loads_df = get_load_history(
            job.target.table(spark, spec.keyspace, spec.table)
        ).filter(col("label").isin(labels))
        return prepend_literal_columns(
            loads_df,
            spec_no=result.spec_no,
            table_name=spec.table,
            **asdict(spec.tuning),
        )

    return union_all(run_concurrently(spark, build_table_report, results))


def build_salvage_report(
    spark: SparkSession, job: JobSpec, result: TableResult
) -> DataFrame:
    """Report how much of each Parquet run on the volume was recovered by an import into a keyed target.

    Returns ``run_ms``, ``marked`` (has a success marker), ``unreadable_files``, ``read_rows``, ``rejected_rows``
    (included in ``read_rows``), ``surviving_keys`` (keys for which this is the latest run) and ``status``.
    """
    context = JobContext(spark, job)
    spec = result.spec
    unreadable_files = result.shortfall.unreadable_files
    key = context.target(spec).key
    runs = find_runs(context.staging, spec.export_id, job.admit_unmarked)[0]
    run_stats = [
        (
            run.run_ms,
            (run.folder / SUCCESS_MARKER).exists(),
            sum(map(run.holds, unreadable_files)),
            0,
            0,
            0,
        )
        for run in runs
    ]
    metric_columns = [
        "unreadable_files",
        "read_rows",
        "rejected_rows",
        "surviving_keys",
    ]
    metric_dfs = [
        create_small_df(
            spark,
            run_stats,
            f"run_ms long, marked boolean, {_long_columns_ddl(metric_columns)}",
        )
    ]
    if readable_runs := exclude_files(runs, unreadable_files):
        staged_df = read_runs(readable_runs)
        latest_df = (
            staged_df.filter(~has_null(key))
            .groupBy(quote_columns(key))
            .agg(F.max("run_ms").alias("run_ms"))
        )
        metric_dfs += [
            staged_df.selectExpr("run_ms", "1L AS read_rows"),
            latest_df.selectExpr("run_ms", "1L AS surviving_keys"),
        ]
    if rejected_uris := [
        folder.uri
        for work_uri in result.folders
        for folder in list_rejected_folders(Folder(spark, work_uri))
    ]:
        rejected_df = spark.read.schema(f"{RUN_TIME} long").parquet(*rejected_uris)
        metric_dfs.append(
            rejected_df.selectExpr(f"{RUN_TIME} AS run_ms", "1L AS rejected_rows")
        )
    totals_df = (
        union_all(metric_dfs)
        .groupBy("run_ms")
        .agg(bool_and("marked").alias("marked"), *sum_columns(*metric_columns))
    )
    return totals_df.withColumn(
        "status",
        expr(f"if(unreadable_files + rejected_rows > 0, '{PARTIAL}', '{DONE}')"),
    )


def get_load_history(table: KeyedTable) -> DataFrame:
    """Return one row per load since the table was created or compacted, with the metrics recorded at merge time.

    The columns are ``load_no``, ``label``, the metrics in ``LOAD_METRIC_CONDITIONS`` and ``target_rows``, the
    table's row count immediately after the load.
    """
    metric_columns = [*LOAD_METRIC_CONDITIONS, "target_rows"]
    loads = [
        [load[name] for name in ("load_no", "label", *metric_columns)]
        for load in table.state().loads
    ]
    return create_small_df(
        table.folder.spark,
        loads,
        f"load_no int, label string, {_long_columns_ddl(metric_columns)}",
    )


def _long_columns_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in columns)


def with_surviving_rows(history_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Add ``surviving_rows`` to a ``get_load_history`` result: the number of current rows last written by each load."""
    counts_df = (
        table.read(with_loads=True)
        .groupBy(LOAD_NO)
        .count()
        .toDF("load_no", "surviving_rows")
    )
    return history_df.join(counts_df, "load_no", "left").fillna({"surviving_rows": 0})


def get_row_origins(table: KeyedTable) -> DataFrame:
    """Return the current rows with their ``origin``: 'kept' (initial data), or 'inserted' or 'replaced' by a load."""
    origin_expr = f"CASE WHEN {LOAD_NO} = 0 THEN 'kept' WHEN {FIRST_LOAD_NO} = 0 THEN 'replaced' ELSE 'inserted' END"
    return table.read(with_loads=True).selectExpr(
        *quote_columns(table.schema.names), f"{origin_expr} AS origin"
    )


def write_manifest(export: Export) -> DataFrame:
    """Write and return an export's data file manifest: ``file_format``, ``slice``, ``path``, ``bytes``, ``rows``."""
    state = export.state()
    is_sliced = state.slicing is not None
    files_df = export.read(with_slice=is_sliced, with_file=True).select(
        lit(state.file_format).alias("file_format"),
        (col(SLICE_COLUMN) if is_sliced else lit(None).cast("string")).alias("slice"),
        col(f"{SOURCE_FILE_COLUMN}.file_path").alias("path"),
        col(f"{SOURCE_FILE_COLUMN}.file_size").alias("bytes"),
    )
    manifest_df = files_df.groupBy(files_df.columns).agg(count("*").alias("rows"))
    return materialize(
        manifest_df,
        export.folder / "_manifests" / unique_name(f"version-{export.version()}"),
    )


def summarize_manifest(manifest_df: DataFrame) -> DataFrame:
    """Aggregate manifest entries by file format and slice."""
    return manifest_df.groupBy("file_format", "slice").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("rows").alias("max_file_rows"),
    )
