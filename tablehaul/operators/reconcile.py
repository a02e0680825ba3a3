"""Source-to-target reconciliation using exact string comparison and null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablehaul.frames import aggregate_to_rows
from tablehaul.functions.periods import epoch_micros_sql
from tablehaul.functions.rows import (
    to_comparable,
    in_sample,
    columns_except,
    quote_column,
    quote_columns,
    row_struct,
)
from tablehaul.operators.merge import join_source_and_target
from tablehaul.operators.skew import skew_aware_join

OUTCOMES = ("missing", "equal", "different")
_VALUE_DIFF_TYPES = ("equal", "lost", "gained", "truncated", "changed")


def _join_for_comparison(
    source: DataFrame, target: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    joined_df = join_source_and_target(source, target, key, how)
    comparable_columns = {
        side: to_comparable(col(side), joined_df.schema[side].dataType)
        for side in ("_source", "_target")
    }
    return joined_df.withColumns(comparable_columns)


def find_row_differences(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    newer_by: str | None = None,
) -> DataFrame:
    """Return one row per mismatched key with its ``problem`` (missing, extra or different) and ``differing_columns``.

    If ``newer_by`` is set, ``newer_side`` names the side with the greater value in that column, if any.
    """
    diff_exprs = [
        when(
            expr(f"NOT _source.{quote_column(name)} <=> _target.{quote_column(name)}"),
            name,
        )
        for name in columns_except(source, key)
    ]
    is_matched = expr("_source IS NOT NULL AND _target IS NOT NULL")
    differing_columns = (
        when(is_matched, array_compact(array(*diff_exprs)))
        .otherwise(array())
        .cast("array<string>")
    )
    problem = (
        when(isnull("_target"), "missing")
        .when(isnull("_source"), "extra")
        .otherwise("different")
    )
    report_columns = [
        problem.alias("problem"),
        differing_columns.alias("differing_columns"),
    ]
    if newer_by:
        source_value = col("_source")[newer_by]
        target_value = col("_target")[newer_by]
        report_columns.append(
            when(source_value > target_value, "source")
            .when(source_value < target_value, "target")
            .alias("newer_side")
        )
    return (
        _join_for_comparison(source, target, key, "full")
        .filter("NOT _same")
        .select(*quote_columns(key), *report_columns)
    )


def count_column_differences(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """For each non-key column, count the matched rows by type of difference.

    The counts are ``equal_rows``, ``lost_rows`` (null only in the target), ``gained_rows`` (null only in
    the source), ``truncated_rows`` (timestamp truncated to milliseconds) and ``changed_rows``.
    """
    value_columns = columns_except(source, key)

    def classify_diff_sql(name: str) -> str:
        source_value = f"_source.{quote_column(name)}"
        target_value = f"_target.{quote_column(name)}"
        data_type = source.schema[name].dataType
        is_truncated = "false"
        if isinstance(data_type, TimestampType | TimestampNTZType):
            source_micros = epoch_micros_sql(source_value, data_type)
            is_truncated = f"{epoch_micros_sql(target_value, data_type)} = {source_micros} - pmod({source_micros}, 1000)"
        predicates = (
            f"{source_value} <=> {target_value}",
            f"{target_value} IS NULL",
            f"{source_value} IS NULL",
            is_truncated,
            "true",
        )
        return "CASE {} END".format(
            " ".join(
                f"WHEN {predicate} THEN {code}"
                for code, predicate in enumerate(predicates)
            )
        )

    def count_diffs(index: int, name: str) -> Column:
        counts = (
            expr(f"count_if(damage_{index} = {code}) AS {diff_type}_rows")
            for code, diff_type in enumerate(_VALUE_DIFF_TYPES)
        )
        return struct(
            lit(name).alias("column_name"), count("*").alias("compared_rows"), *counts
        )

    joined_df = _join_for_comparison(source, target, key, "inner")
    classified_df = joined_df.selectExpr(
        *(
            f"{classify_diff_sql(name)} AS damage_{index}"
            for index, name in enumerate(value_columns)
        )
    )
    return aggregate_to_rows(
        classified_df,
        [count_diffs(index, name) for index, name in enumerate(value_columns)],
    )


def compare_slice_counts(
    source: DataFrame, target: DataFrame, slice_name: Column
) -> DataFrame:
    """For each slice, count the rows on each side and those with no identical row on the other side."""

    def tag_rows(df: DataFrame, source_flag: int) -> DataFrame:
        row_values = row_struct(df, source.columns)
        return df.select(
            slice_name.alias("slice"),
            row_values.alias("image"),
            lit(source_flag).alias("ours"),
        )

    row_counts = (
        tag_rows(source, 1)
        .unionByName(tag_rows(target, 0))
        .groupBy("slice", "image")
        .agg(expr("sum(ours) AS in_source"), expr("sum(1 - ours) AS in_target"))
    )
    totals = row_counts.groupBy("slice").agg(
        expr("sum(in_source) AS source_rows"),
        expr("sum(in_target) AS target_rows"),
        expr("sum(if(in_target = 0, in_source, 0)) AS only_in_source"),
        expr("sum(if(in_source = 0, in_target, 0)) AS only_in_target"),
    )
    return totals.withColumn(
        "in_sync", expr("only_in_source = 0 AND only_in_target = 0")
    )


def spot_check(
    source: DataFrame, target: DataFrame, key: Sequence[str], share: float
) -> DataFrame:
    """Look up a deterministic sample of source keys in the target and return each key with its ``outcome``.

    Sampling depends only on the key, so the same filter is applied to the target before the join.
    """
    is_sampled = in_sample(key, share)
    joined_df = join_source_and_target(
        source.filter(is_sampled), target.filter(is_sampled), key, "left"
    )
    outcome = "CASE WHEN _target IS NULL THEN 'missing' WHEN _same THEN 'equal' ELSE 'different' END AS outcome"
    return joined_df.selectExpr(*quote_columns(key), outcome)


def summarize_spot_check(results: DataFrame) -> DataFrame:
    """Return ``sampled_rows`` and ``share`` for each ``spot_check`` outcome, including outcomes with no rows."""
    return aggregate_to_rows(
        results,
        [
            expr(
                f"struct('{outcome}' AS outcome, count_if(outcome = '{outcome}') AS sampled_rows,"
                f" try_divide(count_if(outcome = '{outcome}'), count(*)) AS share)"
            )
            for outcome in OUTCOMES
        ],
    )


def check_referential_integrity(
    child_df: DataFrame,
    source_keys: DataFrame,
    target_keys: DataFrame,
    owner: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Count child rows per ``owner`` by whether their foreign key resolves in the source and in the target.

    ``source_keys`` and ``target_keys`` hold the parent keys, named after the foreign key columns of
    ``child_df``. An owner is ``ready`` if none of its foreign keys resolves only in the source.
    """
    join_key = source_keys.columns
    parent_keys = (
        source_keys.withColumn("_ours", lit(True))
        .unionByName(target_keys.withColumn("_ours", lit(False)))
        .groupBy(quote_columns(join_key))
        .agg(expr("bool_or(_ours) AS _source"), expr("bool_or(NOT _ours) AS _target"))
    )
    totals = (
        skew_aware_join(child_df, parent_keys, join_key, spread_by)
        .groupBy(quote_columns(owner))
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(_source AND _target) AS intact_rows"),
            expr("count_if(_source AND NOT _target) AS broken_rows"),
            expr("count_if(_target AND NOT _source) AS target_only_rows"),
            expr("count_if(_source IS NULL) AS dangling_rows"),
        )
    )
    return totals.withColumn("ready", expr("broken_rows = 0"))
