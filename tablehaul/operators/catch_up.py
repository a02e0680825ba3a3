"""Watermark-based incremental loads and detection of the changes they miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from tablehaul.functions.rows import quote_column, quote_columns
from tablehaul.operators.merge import join_source_and_target
from tablehaul.operators.skew import skew_aware_join

WATERMARK = "_mark"


def get_high_watermarks(
    target: DataFrame, partition_key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the latest timestamp per store partition as ``WATERMARK``, omitting partitions with only nulls."""
    timestamped_df = target.filter(f"{quote_column(time_column)} IS NOT NULL")
    return timestamped_df.groupBy(quote_columns(partition_key)).agg(
        F.max(quote_column(time_column)).alias(WATERMARK)
    )


def filter_after_watermarks(
    source: DataFrame,
    watermarks: DataFrame,
    partition_key: Sequence[str],
    time_column: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``WATERMARK`` and keep rows strictly after it. Partitions without a watermark keep all their rows."""
    return skew_aware_join(source, watermarks, partition_key, spread_by).filter(
        f"{WATERMARK} IS NULL OR {quote_column(time_column)} > {WATERMARK}"
    )


def find_cutoff_misses(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    time_column: str,
    cutoff: Column,
) -> DataFrame:
    """Find the keys that would remain out of sync after loading the source rows strictly later than ``cutoff``.

    ``problem`` is 'missing', 'stale' or 'extra'. ``cause`` explains why the incremental filter misses the key:
    'deleted', 'undated', 'on_cutoff' or 'older'.
    """
    source_time = (
        col(quote_column(time_column))
        if time_column in key
        else col("_source")[time_column]
    )
    problem = "CASE WHEN _source IS NULL THEN 'extra' WHEN _target IS NULL THEN 'missing' ELSE 'stale' END"
    cause = (
        when(isnull("_source"), "deleted")
        .when(source_time.isNull(), "undated")
        .when(source_time == cutoff, "on_cutoff")
        .when(source_time < cutoff, "older")
    )
    mismatched_df = join_source_and_target(source, target, key, "full").filter(
        "NOT _same"
    )
    classified_df = mismatched_df.select(
        *quote_columns(key), expr(f"{problem} AS problem"), cause.alias("cause")
    )
    return classified_df.filter("cause IS NOT NULL")
