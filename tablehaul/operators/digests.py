"""Digest-based table comparison that scans each side once and shuffles only per-group aggregates.

A group's digest is derived from its row count and two sums of independent 64-bit row hashes. Sums are
order-independent and partially aggregated in each task, so large groups do not cause skew. Unlike with
XOR, duplicate rows do not cancel out. Digests detect accidental differences, not deliberate tampering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    when,
)

from tablehaul.functions.periods import PERIOD_UNITS, format_period, to_utc_date
from tablehaul.functions.rows import quote_column, quote_columns, row_hash
from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.scratch import materialize


def compute_digests(df: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute ``row_count`` and a 64-character ``digest`` for each group, or for the whole table."""
    columns = sorted(df.columns)
    hash_sums = [
        F.sum(row_hash(df, columns, seed).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    row_count = count("*")
    digest = sha2(concat_ws(":", row_count, *hash_sums), 256)
    return df.groupBy(*group_by).agg(
        row_count.alias("row_count"), digest.alias("digest")
    )


def compare_digests(
    source: DataFrame, target: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Compare two ``compute_digests`` results and add an ``in_sync`` flag. Group matching is null-safe."""
    combined_df = source.withColumn("_side", lit("source")).unionByName(
        target.withColumn("_side", lit("target"))
    )
    paired_df = combined_df.groupBy(quote_columns(on)).agg(
        *(
            expr(f"sum(if(_side = '{side}', row_count, 0)) AS {side}_rows")
            for side in ("source", "target")
        ),
        *(
            expr(f"max(if(_side = '{side}', digest, NULL)) AS {side}_digest")
            for side in ("source", "target")
        ),
    )
    return paired_df.withColumn("in_sync", expr("source_digest <=> target_digest"))


def has_same_rows(source: DataFrame, target: DataFrame) -> bool:
    """Check whether two tables contain the same rows, including duplicate counts."""
    return (
        compare_digests(compute_digests(source), compute_digests(target))
        .first()
        .in_sync
    )


def filter_mismatched_partitions(
    source: DataFrame,
    target: DataFrame,
    partition_key: Sequence[str],
    spread_by: Sequence[str],
) -> list[DataFrame]:
    """Filter the source and target to the store partitions whose digests differ."""
    digests = [
        compute_digests(df, quote_columns(partition_key)) for df in (source, target)
    ]
    comparison = compare_digests(*digests, on=partition_key)
    mismatched_keys = materialize(
        comparison.filter("NOT in_sync").select(quote_columns(partition_key))
    )
    return [
        skew_aware_join(df, mismatched_keys, partition_key, spread_by, "left_semi")
        for df in (source, target)
    ]


def drill_down_by_period(
    source: DataFrame, target: DataFrame, time_column: str
) -> DataFrame:
    """Compare tables by UTC period: all years, the months of mismatched years and the days of mismatched months.

    Returns ``period``, ``level`` (1 to 3), ``source_rows``, ``target_rows`` and ``differs``. Null timestamps
    are grouped into the level 1 period 'undated'. Daily digests are computed once per side, and a month
    or year differs if any of its days does.
    """
    day = to_utc_date(quote_column(time_column)).alias("day")
    daily_comparison = compare_digests(
        compute_digests(source, [day]), compute_digests(target, [day]), ["day"]
    )

    labels = [format_period(col("day"), unit) for unit in PERIOD_UNITS]
    year_differs, month_differs = (
        ~bool_and("in_sync").over(Window.partitionBy(labels[:depth]))
        for depth in (1, 2)
    )
    depth = (
        when(isnull("day"), 1).when(month_differs, 3).when(year_differs, 2).otherwise(1)
    )
    labeled_df = daily_comparison.withColumn(
        "periods", F.slice(array(*labels), 1, depth)
    )
    return (
        labeled_df.select("*", posexplode("periods").alias("place", "period"))
        .groupBy("period", expr("place + 1 AS level"))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            expr("NOT bool_and(in_sync) AS differs"),
        )
    )
