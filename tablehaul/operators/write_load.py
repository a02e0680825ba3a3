"""Comparing write batch settings before an import."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablehaul.frames import aggregate_to_rows
from tablehaul.functions.rows import quote_columns


def estimate_batch_counts(
    df: DataFrame,
    partition_key: Sequence[str],
    row_bytes: Column,
    batch_limits: Sequence[tuple[int, int]],
) -> DataFrame:
    """Estimate the minimum batch count for each (rows, bytes) limit, assuming no batch spans store partitions.

    Returns ``batch_rows``, ``batch_bytes``, ``oversize_rows`` (each needs its own batch), ``byte_bound_partitions``
    (where the byte limit requires more batches than the row limit) and ``min_batches``. All limits are
    evaluated in a single scan.
    """
    partition_exprs, summary_exprs = [], []
    for index, (max_rows, max_bytes) in enumerate(batch_limits):
        partition_exprs += [
            f"count_if(_bytes > {max_bytes}) AS oversize_{index}",
            f"(count_if(_bytes <= {max_bytes}) + {max_rows - 1}) DIV {max_rows} AS by_rows_{index}",
            f"(sum(if(_bytes <= {max_bytes}, _bytes, 0)) + {max_bytes - 1}) DIV {max_bytes} AS by_bytes_{index}",
        ]
        summary_exprs.append(
            f"""struct(
                {max_rows} AS batch_rows,
                {max_bytes} AS batch_bytes,
                coalesce(sum(oversize_{index}), 0) AS oversize_rows,
                count_if(by_bytes_{index} > by_rows_{index}) AS byte_bound_partitions,
                coalesce(sum(oversize_{index} + greatest(by_rows_{index}, by_bytes_{index})), 0) AS min_batches)"""
        )
    partition_stats = (
        df.withColumn("_bytes", row_bytes)
        .groupBy(quote_columns(partition_key))
        .agg(*map(expr, partition_exprs))
    )
    return aggregate_to_rows(partition_stats, list(map(expr, summary_exprs)))
