"""Estimate the size of an export by writing a small sample."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    log,
    spark_partition_id,
    when,
)

from tablehaul.functions.rows import in_sample, raw_bytes
from tablehaul.session import run_concurrently
from tablehaul.sources.formats import FILE_FORMATS, FileFormat
from tablehaul.storage.scratch import materialize, scratch_folder

# The first size class covers rows up to 4 KiB; the upper bound grows 16x with each subsequent class.
_SMALLEST_CLASS_BYTES = 4096
_CLASS_RATIO = 16.0
_SIZE_CLASS = "size_class"
_SAMPLE_HALF = "sample_half"

_SAMPLE_BLOCK_ROWS = 256
_MIN_SAMPLE_ROWS = 32


@dataclass(frozen=True)
class SizeEstimate:
    """The estimated size of a table's full export in one format."""

    file_format: str
    source_rows: int
    trial_rows: int
    trial_bytes: int
    estimated_bytes: int


class _SizeClassStats(NamedTuple):
    """Row, byte and task counts for a size class. An export writes one file per task that reads the class."""

    rows: int
    raw_bytes: int
    tasks: int


def estimate_export_size(
    df: DataFrame,
    fraction: float = 0.1,
    min_bytes: int = 1 << 20,
    max_bytes: int = 1 << 30,
) -> list[SizeEstimate]:
    """Export a sample in every format and extrapolate its size using the table's exact uncompressed size.

    Adjacent rows compress well together, so rows are sampled in contiguous blocks. A few very large rows
    can dominate the total and a simple random sample could miss them, so sampling and scaling are
    stratified by size class. Each class is sampled at ``fraction``, clamped between ``min_bytes``, below
    which footers dominate the file size, and ``max_bytes``, above which the estimate no longer improves.
    """
    row_size = raw_bytes(df.schema)
    classified_df = df.withColumn(
        _SIZE_CLASS,
        greatest(ceil(log(_CLASS_RATIO, row_size / _SMALLEST_CLASS_BYTES)), lit(0)),
    )
    table_stats = _collect_size_class_stats(classified_df, row_size)

    rate = lit(0.0)
    for size_class, stats in table_stats.items():
        class_rate = (
            min(max(fraction * stats.raw_bytes, min_bytes), max_bytes) / stats.raw_bytes
        )
        rate = when(
            col(_SIZE_CLASS) == size_class,
            max(class_rate, _MIN_SAMPLE_ROWS / stats.rows),
        ).otherwise(rate)
    blocks_df = classified_df.withColumn(
        "_stretch", expr(f"monotonically_increasing_id() DIV {_SAMPLE_BLOCK_ROWS}")
    )
    sampled_blocks_df = blocks_df.filter(in_sample(["_stretch"], rate)).withColumn(
        _SAMPLE_HALF, expr("_stretch % 2")
    )
    sample_df = materialize(
        sampled_blocks_df.drop("_stretch").hint("rebalance", _SIZE_CLASS)
    )
    sample_stats = _collect_size_class_stats(sample_df, row_size)
    formats = [FileFormat(name) for name in FILE_FORMATS]
    return run_concurrently(
        df.sparkSession,
        lambda fmt: _extrapolate_from_sample(sample_df, fmt, sample_stats, table_stats),
        formats,
    )


def _collect_size_class_stats(
    classified_df: DataFrame, row_size: Column
) -> dict[int, _SizeClassStats]:
    with_task_df = classified_df.withColumn("_task", spark_partition_id())
    totals_df = with_task_df.groupBy(_SIZE_CLASS).agg(
        count("*"), F.sum(row_size), count_distinct("_task")
    )
    return {
        size_class: _SizeClassStats(*stats)
        for size_class, *stats in totals_df.collect()
    }


def _extrapolate_from_sample(
    sample_df: DataFrame,
    fmt: FileFormat,
    sample_stats: dict[int, _SizeClassStats],
    table_stats: dict[int, _SizeClassStats],
) -> SizeEstimate:
    """Write the sample and extrapolate per size class. Classes missing from the sample use their uncompressed size.

    Each file has a fixed overhead regardless of row count: headers, footers and compression startup cost.
    Writing the sample again in two halves incurs it twice, so the size difference gives the per-file overhead.
    """
    folder = scratch_folder(sample_df.sparkSession, "trial")
    fmt.write(
        sample_df.drop(_SAMPLE_HALF), folder / "whole", partition_by=[_SIZE_CLASS]
    )
    fmt.write(sample_df, folder / "halves", partition_by=[_SIZE_CLASS, _SAMPLE_HALF])

    trial_bytes = 0
    estimate = sum(
        stats.raw_bytes
        for size_class, stats in table_stats.items()
        if size_class not in sample_stats
    )
    for size_class, stats in sample_stats.items():
        sample_bytes, split_bytes = (
            (folder / trial / f"{_SIZE_CLASS}={size_class}").size()
            for trial in ("whole", "halves")
        )
        overhead = min(max(split_bytes - sample_bytes, 0), sample_bytes)
        trial_bytes += sample_bytes
        estimate += (
            overhead * table_stats[size_class].tasks
            + (sample_bytes - overhead)
            * table_stats[size_class].raw_bytes
            / stats.raw_bytes
        )
    return SizeEstimate(
        file_format=fmt.name,
        source_rows=sum(stats.rows for stats in table_stats.values()),
        trial_rows=sum(stats.rows for stats in sample_stats.values()),
        trial_bytes=trial_bytes,
        estimated_bytes=round(estimate),
    )
