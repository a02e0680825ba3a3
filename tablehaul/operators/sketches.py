"""Probabilistic key sketches, for when exact results are too expensive or cannot be moved between clusters."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tablehaul.functions.rows import has_null, quote_column, quote_columns
from tablehaul.storage.folders import Folder

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14


def estimate_distinct_counts(
    df: DataFrame, group_column: str, distinct_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``row_count`` and HyperLogLog distinct counts per group, plus a grand total row with a null group.

    ``distinct_columns`` maps each output column to the columns whose combinations it counts; combinations
    containing a null are excluded. The total row merges the per-group sketches, so the table is read once.
    """
    sketches = df.groupBy(quote_column(group_column)).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(
                when(~has_null(columns), xxhash64(*quote_columns(columns))),
                _HLL_LOG_REGISTERS,
            ).alias(name)
            for name, columns in distinct_columns.items()
        ),
    )
    group_counts = sketches.select(
        quote_column(group_column),
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in distinct_columns),
    )
    total_counts = sketches.agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_columns
        ),
    )
    return group_counts.unionByName(total_counts, allowMissingColumns=True)


class KeyBloomFilter:
    """A blocked Bloom filter of a table's keys, stored as a table of about 3 bytes per key.

    Each key sets one bit in each of the eight 64-bit words of its block, and each block is one row. The
    filter is built with an aggregation and probed with a join, so it never has to fit in one machine's memory.
    The false positive rate is about 1 in 3,000, and there are no false negatives.
    """

    _WORDS = 8
    _KEYS_PER_BLOCK = 24

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, df: DataFrame, key: Sequence[str]) -> None:
        """Build the Bloom filter from the keys of ``df`` and write it to the folder."""
        num_blocks = max(1, math.ceil(df.count() / self._KEYS_PER_BLOCK))
        words = [
            expr(f"bit_or({mask}) AS _word_{index}")
            for index, mask in enumerate(self._bits())
        ]
        self._addressed(df, key, num_blocks).groupBy("_block").agg(
            *words
        ).write.parquet((self.folder / "blocks").uri)
        self.folder.create_json(
            "summary.json", {"key": list(key), "blocks": num_blocks}
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the table the filter was built from."""
        metadata = self.folder.read_json("summary.json")
        blocks = df.sparkSession.read.parquet((self.folder / "blocks").uri)
        any_bit_unset = " OR ".join(
            f"_word_{index} & {mask} = 0" for index, mask in enumerate(self._bits())
        )
        joined_df = self._addressed(df, metadata["key"], metadata["blocks"]).join(
            blocks, "_block", "left"
        )
        return joined_df.filter(f"_word_0 IS NULL OR {any_bit_unset}").select(
            quote_columns(df.columns)
        )

    @staticmethod
    def _addressed(df: DataFrame, key: Sequence[str], num_blocks: int) -> DataFrame:
        key_sql = ", ".join(quote_columns(key))
        block_sql = f"pmod(xxhash64(1, {key_sql}), {num_blocks})"
        bits_sql = f"xxhash64(2, {key_sql})"
        return df.selectExpr("*", f"{block_sql} AS _block", f"{bits_sql} AS _bits")

    @classmethod
    def _bits(cls) -> list[str]:
        """Return SQL for each word's single-bit mask, derived from six bits of the key's hash."""
        return [
            f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))"
            for index in range(cls._WORDS)
        ]
