"""Preview a sequence of upserts to a keyed table in a single pass, without replaying each one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct

from tablehaul.frames import sum_columns, union_all
from tablehaul.functions.rows import (
    has_null,
    columns_except,
    quote_column,
    quote_columns,
    row_struct,
)

_OUTCOME_CONDITIONS = {
    "inserted_rows": "earlier_image IS NULL",
    "changed_rows": "image <> earlier_image",
    "unchanged_rows": "image = earlier_image",
}


def _count_changes_per_step(versions: DataFrame) -> DataFrame:
    """Compare each row version with the previous one, and count ``written_rows`` and outcomes per step.

    ``versions`` has ``row_key``, ``step`` (nulls first) and ``image``, the non-key columns as one comparable
    value. Keys are unique within a step, so the size of a window partition is bounded by the number of steps.
    """
    lagged_df = versions.withColumn(
        "earlier_image",
        lag("image").over(Window.partitionBy("row_key").orderBy("step")),
    )
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _OUTCOME_CONDITIONS.items()
    )
    return lagged_df.groupBy("step").agg(count("*").alias("written_rows"), *counts)


def preview_changes(
    staged_df: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    run_column: str = "run_ms",
) -> DataFrame:
    """Count the changes each run would make if imported from oldest to newest. Nothing is written.

    ``staged_rows`` is the sum of ``rejected_rows`` (null in a key column), ``repeated_rows`` (duplicates
    of a key within the run), ``inserted_rows``, ``changed_rows`` and ``unchanged_rows``.
    """
    value_columns = columns_except(target, key)
    step = col(quote_column(run_column)).alias("step")
    row_key = struct(*quote_columns(key)).alias("row_key")
    staged_versions = (
        staged_df.filter(~has_null(key))
        .groupBy(row_key, step)
        .agg(F.min(row_struct(staged_df, value_columns)).alias("image"))
    )
    target_versions = target.select(
        row_key, row_struct(target, value_columns).alias("image")
    )
    change_counts = _count_changes_per_step(
        union_all([staged_versions, target_versions])
    )
    staged_counts = staged_df.groupBy(step).agg(
        count("*").alias("staged_rows"), count_if(has_null(key)).alias("rejected_rows")
    )
    return (
        union_all([change_counts.filter("step IS NOT NULL"), staged_counts])
        .groupBy(col("step").alias(run_column))
        .agg(
            *sum_columns(
                "staged_rows", "rejected_rows", "written_rows", *_OUTCOME_CONDITIONS
            )
        )
        .withColumn("repeated_rows", expr("staged_rows - rejected_rows - written_rows"))
        .select(
            quote_column(run_column),
            "staged_rows",
            "rejected_rows",
            "repeated_rows",
            *_OUTCOME_CONDITIONS,
        )
    )
