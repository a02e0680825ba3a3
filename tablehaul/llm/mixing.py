"""Resample sources to match target weights at word-level granularity.

A document's size is its number of whitespace-separated words. Each source is included in full as many times as its
target allows. For the remaining budget, its documents are counted by exact size, a bounded knapsack determines how
many of each size to sample, and a seeded ordering within each size selects them. Results are deterministic
regardless of partitioning.

A null source is treated as a separate source. A null or empty text has size 0 and is included only in full passes.
Duplicate rows count as separate documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablehaul.llm.frames import join_documents, materialize, wrap_documents
from tablehaul.llm.knapsack import fill_budget
from tablehaul.llm.words import word_count
from tablehaul.operators.skew import skew_aware_join

WeightFn = Callable[[DataFrame], DataFrame]

# Salt each (source, size) group into buckets before ranking, since one group may hold a third of all documents.
_NUM_BUCKETS = 256


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` adds a ``weight`` column to a DataFrame of sources; see ``weights_by_name`` and
    ``round_robin_weights``. The total target is ``budget`` times the corpus size. Each source is capped at
    ``max_passes`` passes, and any excess is redistributed to the other sources by weight. ``table_size`` is the
    portion of a budget that is solved by dynamic programming.
    """

    weights: WeightFn
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0
    table_size: int = 1 << 16


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFn:
    """Assign weights by source name, using ``default_weight`` for each unlisted source."""
    weight = lit(float(default_weight))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = materialize(
            sources.repartitionByRange(order).withColumn("part", spark_partition_id()),
            "sources",
        )
        offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        partition_offsets = (
            partitioned.groupBy("part").count().select("part", offset.alias("before"))
        )
        rank = (
            col("before")
            + row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = lit([float(value) for value in weights])[
            (rank % len(weights)).cast("int")
        ]
        # The offsets are safe to broadcast: there is only one row per partition.
        return partitioned.join(broadcast(partition_offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weight


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row: key, doc_id, source, size, source_size, target and the ``copies`` to emit."""
    sizes = materialize(
        wrap_documents(docs).select(
            "key", "row.source", word_count("row.text").alias("size")
        ),
        "sizes",
    )
    sample_hash = xxhash64("key", lit(config.seed))
    # A struct join key is null-safe on its fields, so the null source matches too.
    bucket = struct(
        "source", "size", pmod(sample_hash, lit(_NUM_BUCKETS)).alias("number")
    ).alias("lane")
    bucket_counts = materialize(sizes.groupBy(bucket).count(), "lanes")
    quotas = _compute_bucket_quotas(
        bucket_counts, _compute_size_quotas(bucket_counts, config)
    )

    rank = row_number().over(Window.partitionBy("lane").orderBy(sample_hash, "key"))
    copies = col("passes") + (rank <= col("quota")).cast("long")
    plan = sizes.select("*", bucket).join(quotas, "lane")
    return plan.select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs``, replicating each document according to ``plan_mix``."""
    totals = (
        plan_mix(docs, config)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
    )
    sampled = materialize(totals.filter("copies > 0"), "mix")
    rows = join_documents(wrap_documents(docs), sampled, "inner")
    if not sampled.filter("rows > 1").isEmpty():
        rows = rows.dropDuplicates(["key"])
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def add_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``target`` word count to a DataFrame of source and source_size."""
    weighted = materialize(config.weights(sources), "weights")
    weight = col("weight")
    cap = col("source_size") * config.max_passes
    # Increase the scale (words per unit of weight) until no additional source reaches its cap.
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        n_words, weight_sum, n_capped = weighted.agg(
            remaining_budget, F.sum(when(~is_capped, weight)), count_if(is_capped)
        ).first()
        if n_capped == prev_n_capped or not weight_sum:
            return weighted.select(
                *sources.columns, least(weight * scale, cap).alias("target")
            )
        scale = max(scale, n_words / weight_sum)
        prev_n_capped = n_capped


def _compute_size_quotas(bucket_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return the source totals, full ``passes`` and ``quota`` of extra documents for each (source, size)."""
    counts = bucket_counts.groupBy("lane.source", "lane.size").agg(
        F.sum("count").alias("count")
    )
    sources = counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    join_key = struct("source").alias("origin")
    targets = add_source_targets(sources, config).select(
        join_key, "source_size", "target"
    )
    table_size, seed = config.table_size, config.seed

    def solve_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = np.asarray(table["size"])
        doc_counts = np.asarray(table["count"])
        passes, remainder = divmod(
            round(table["target"][0].as_py()), max(table["source_size"][0].as_py(), 1)
        )
        quotas = np.zeros_like(doc_counts)
        quotas[sizes > 0] = fill_budget(
            sizes[sizes > 0], doc_counts[sizes > 0], remainder, table_size, seed
        )
        return table.append_column(
            "passes", [np.full_like(quotas, passes)]
        ).append_column("quota", [quotas])

    # Each source's row count here is bounded by the word count of its longest document.
    histograms = skew_aware_join(
        counts.select("*", join_key), targets, ["origin"], ["size"], "inner"
    ).drop("origin")
    return histograms.groupBy("source").applyInArrow(
        solve_quotas, f"{histograms.schema.toDDL()}, passes long, quota long"
    )


def _compute_bucket_quotas(
    bucket_counts: DataFrame, size_quotas: DataFrame
) -> DataFrame:
    """Allocate each size's quota to its buckets in order. A bucket's quota may exceed its row count or be negative."""
    keyed_quotas = size_quotas.withColumn("class", struct("source", "size")).drop(
        "count"
    )
    joined = bucket_counts.withColumn("class", struct("lane.source", "lane.size")).join(
        keyed_quotas, "class"
    )
    offset = F.sum("count").over(
        Window.partitionBy("class").orderBy("lane.number")
    ) - col("count")
    return joined.select(
        "lane",
        "source_size",
        "target",
        "passes",
        (col("quota") - offset).alias("quota"),
    )
