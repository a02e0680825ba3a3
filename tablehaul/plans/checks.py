"""Job-level validation before export, after export and after import. No table is modified."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablehaul.errors import SchemaError
from tablehaul.frames import prepend_literal_columns, create_small_df, union_all
from tablehaul.operators.digests import compare_digests, compute_digests
from tablehaul.operators.merge import conform, join_source_and_target
from tablehaul.operators.reconcile import find_row_differences
from tablehaul.operators.selection import (
    dry_run_filters,
    get_filter_error,
    get_plan_warning,
)
from tablehaul.plans.context import JobContext
from tablehaul.plans.exporting import read_selected_rows
from tablehaul.plans.importing import TableImport, list_staged_runs
from tablehaul.plans.spec import JobSpec, TableSpec


def check_selection(spark: SparkSession, job: JobSpec) -> DataFrame:
    """For each table in the job, count the ``selected_rows`` or report the ``reason`` its filter is not ``ok``.

    A selection that is valid but does not scale gets a ``warning`` and is not executed or counted.
    """

    def check(context: JobContext, spec: TableSpec) -> DataFrame:
        source = read_selected_rows(context, spec) if spec.query else context.view(spec)
        if not get_filter_error(source, spec.filter) and (
            warning := get_plan_warning(read_selected_rows(context, spec))
        ):
            schema = "selected_rows bigint, reason string, ok boolean, warning string"
            return create_small_df(context.spark, [(None, None, True, warning)], schema)
        result = dry_run_filters(source, [spec.filter])
        return result.selectExpr(
            "selected_rows", "reason", "reason IS NULL AS ok", "string(NULL) AS warning"
        )

    return _check_each_table(spark, job, check)


def check_exports(spark: SparkSession, job: JobSpec) -> DataFrame:
    """For each table in the job, compare the digests of its latest export and its currently selected rows."""

    def check(context: JobContext, spec: TableSpec) -> DataFrame:
        selected_df = read_selected_rows(context, spec)
        runs = list_staged_runs(context, spec)
        result = compare_digests(
            compute_digests(selected_df),
            compute_digests(runs[-1].read() if runs else selected_df.limit(0)),
        )
        counts = result.selectExpr(
            "source_rows", "target_rows AS staged_rows", "in_sync AS ok"
        )
        return prepend_literal_columns(counts, file_format=job.files.name)

    return _check_each_table(spark, job, check)


def check_arrival(spark: SparkSession, job: JobSpec) -> DataFrame:
    """For each table in the job, reconcile every selected row against the target by key.

    Returns the store formats, ``source_rows``, ``missing_rows``, ``differing_rows`` and ``ok``. Rows that
    exist only in the target do not fail the check.
    """

    def check(context: JobContext, spec: TableSpec) -> DataFrame:
        counts = join_source_and_target(
            *_load_source_and_target(context, spec), "left"
        ).selectExpr(
            "count(*) AS source_rows",
            "count_if(_target IS NULL) AS missing_rows",
            "count_if(_target IS NOT NULL AND NOT _same) AS differing_rows",
        )
        result = counts.withColumn("ok", expr("missing_rows + differing_rows = 0"))
        return prepend_literal_columns(
            result, source_store=job.source.format, target_store=job.target.format
        )

    return _check_each_table(spark, job, check)


def write_differences(spark: SparkSession, job: JobSpec, spec: TableSpec) -> str:
    """Write the per-key differences between a table's selected rows and its target, and return the folder URI."""
    context = JobContext(spark, job)
    context.register_views(before=spec)
    folder = context.new_work_folder(spec, "differences")
    find_row_differences(*_load_source_and_target(context, spec)).write.parquet(
        folder.uri
    )
    return folder.uri


def _load_source_and_target(
    context: JobContext, spec: TableSpec
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the selected rows conformed to the target schema, the target rows and the join key."""
    table = TableImport(context, spec)
    if not table.key:
        raise SchemaError(f"{spec.name} cannot be checked without a key")
    return (
        conform(read_selected_rows(context, spec), table.schema, table.key),
        table.target.read(),
        table.key,
    )


def _check_each_table(
    spark: SparkSession,
    job: JobSpec,
    check: Callable[[JobContext, TableSpec], DataFrame],
) -> DataFrame:
    """Run a check that returns one row per table in a single query, and return a snapshot of the results."""
    context = JobContext(spark, job)
    context.register_views()
    checks = [
        prepend_literal_columns(check(context, spec), spec_no=n, table_name=spec.table)
        for n, spec in enumerate(job.tables, 1)
    ]
    results = union_all(checks)
    return create_small_df(spark, results.collect(), results.schema)
