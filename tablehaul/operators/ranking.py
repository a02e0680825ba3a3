"""Global ranking without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2

from tablehaul.functions.rows import quote_column, quote_columns
from tablehaul.operators.skew import skew_aware_join

# Sizes are bucketed into logarithmic bands. Every 64-bit size maps to one of 63 * 64 + 1 bands.
_BANDS_PER_DOUBLING = 64


def rank_by_size(
    df: DataFrame, size_column: str, rank_column: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a greater ``size_column`` (a non-negative integer).

    Only distinct sizes are sorted, partitioned by band. The only unpartitioned window and the
    broadcast both operate on one row per band, so their size is bounded.
    """
    size_counts = (
        df.groupBy(quote_column(size_column))
        .agg(count("*").alias("_ties"))
        .withColumn(
            "_band",
            floor(log2(col(quote_column(size_column)) + 1.0) * _BANDS_PER_DOUBLING),
        )
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("_ties").over(window) - col("_ties")

    band_counts = size_counts.groupBy("_band").agg(F.sum("_ties").alias("_ties"))
    band_offsets = band_counts.select(
        "_band",
        count_preceding_rows(Window.orderBy(desc("_band"))).alias("_above_band"),
    )
    offset_in_band = count_preceding_rows(
        Window.partitionBy("_band").orderBy(desc(quote_column(size_column)))
    )
    rank = (col("_above_band") + offset_in_band + 1).alias(rank_column)
    ranks = size_counts.join(broadcast(band_offsets), "_band").select(
        quote_column(size_column), rank
    )
    return skew_aware_join(df, ranks, [size_column], spread_by).select(
        *quote_columns(df.columns), rank_column
    )
