"""Export selection: SQL filters, column projection, queries and filter dry runs."""

import re
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, struct
from pyspark.sql.types import BooleanType

from tablehaul.errors import SchemaError
from tablehaul.frames import aggregate_to_rows
from tablehaul.functions.rows import quote_columns
from tablehaul.input_size import estimate_input_bytes

# Matches the optimized plan for NOT IN over a nullable subquery.
_NULL_AWARE_ANTI_JOIN = re.compile(r"Join (LeftAnti|ExistenceJoin).* OR isnull\(\(")


def condition(filter_sql: str | None) -> Column:
    """Convert a SQL filter to a predicate. A missing or blank filter matches all rows.

    The filter is a single Spark SQL expression and may contain subqueries over views. Anything after
    the expression, such as ORDER BY or LIMIT, is a syntax error.
    """
    return expr(filter_sql) if filter_sql and filter_sql.strip() else lit(True)


def select_rows(
    source: DataFrame, filter_sql: str | None = None, columns: Sequence[str] = ()
) -> DataFrame:
    """Apply a filter on any source columns, then select ``columns`` in the given order (all by default)."""
    if unknown_columns := [name for name in columns if name not in source.columns]:
        raise SchemaError(
            f"the source has no columns {unknown_columns}; it has {source.columns}"
        )
    filtered_df = source.filter(condition(filter_sql))
    return filtered_df.select(quote_columns(columns)) if columns else filtered_df


def run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """Run a query over the session's views. Wrapping it in a subquery rules out commands that modify data."""
    return spark.sql(f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)")


def preview(
    source: DataFrame, key: Sequence[str] = (), num_rows: int = 10
) -> DataFrame:
    """Return the first rows ordered by key. Without a key, return arbitrary rows, which avoids a full scan."""
    return (source.orderBy(quote_columns(key)) if key else source).limit(num_rows)


def get_filter_error(source: DataFrame, filter_sql: str | None) -> str | None:
    """Return an error message if the filter is invalid for the source, otherwise None. Reads no rows."""
    try:
        filtered_df = select_rows(source, filter_sql)
        if not isinstance(
            source.select(condition(filter_sql)).schema[0].dataType, BooleanType
        ):
            return "the filter is not a condition"
        # Estimating the size optimizes the plan, which evaluates literals and rejects malformed ones.
        estimate_input_bytes(filtered_df)
    except PySparkException as error:
        return str(error).strip().splitlines()[0]
    return None


def get_plan_warning(df: DataFrame) -> str | None:
    """Return a warning and suggested rewrite if the plan has a null-aware anti join, which does not scale.

    Reads no rows.
    """
    if not _NULL_AWARE_ANTI_JOIN.search(
        df._jdf.queryExecution().optimizedPlan().toString()
    ):
        return None
    return (
        "NOT IN (SELECT ...) makes Spark broadcast the whole list, however large; "
        "write x IS NOT NULL AND NOT EXISTS (SELECT 1 FROM other WHERE other.x = this.x) instead"
    )


def dry_run_filters(
    source: DataFrame, filters: Sequence[str | None], partition_key: Sequence[str] = ()
) -> DataFrame:
    """Count, in one scan, the rows and store partitions that each filter would export.

    Returns ``filter_no`` (1-based), ``status`` ('ok' or 'refused'), ``selected_rows``,
    ``selected_partitions`` and ``reason``. Invalid filters have null counts and an error in ``reason``.
    """
    errors = {
        filter_no: get_filter_error(source, filter_sql)
        for filter_no, filter_sql in enumerate(filters, 1)
    }
    valid_filter_nos = [
        filter_no for filter_no, reason in errors.items() if reason is None
    ]
    match_flags = source.select(
        *quote_columns(partition_key),
        *(condition(filters[n - 1]).alias(f"_{n}") for n in valid_filter_nos),
    )
    counts = [
        expr(f"count_if(_{filter_no}) AS _{filter_no}")
        for filter_no in valid_filter_nos
    ]
    partition_counts = match_flags.groupBy(quote_columns(partition_key)).agg(
        count("*"), *counts
    )

    def summarize_filter(filter_no: int, reason: str | None) -> Column:
        rows_sql, partitions_sql = (
            ("NULL", "NULL")
            if reason
            else (f"coalesce(sum(_{filter_no}), 0)", f"count_if(_{filter_no} > 0)")
        )
        return struct(
            expr(f"{filter_no} AS filter_no"),
            lit("refused" if reason else "ok").alias("status"),
            expr(f"bigint({rows_sql}) AS selected_rows"),
            expr(f"bigint({partitions_sql}) AS selected_partitions"),
            lit(reason).cast("string").alias("reason"),
        )

    return aggregate_to_rows(
        partition_counts,
        [summarize_filter(filter_no, reason) for filter_no, reason in errors.items()],
    )
