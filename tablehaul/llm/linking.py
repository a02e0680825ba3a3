"""Build connected components from candidate buckets without enumerating the pairs in each bucket.

The result is identical to verifying every pair in every bucket:

1. Verify each member against its bucket's leader (the smallest id). This takes linear time and connects large
   clusters of near-duplicates. Buckets with the same leader form one candidate group, so items that collide in many
   hash tables are processed only once.
2. Revisit only the candidate groups that still span several components. Split them into tiles of bounded size and
   compare sketches within each tile, skipping pairs within the group's largest component. Verify each member's
   nearest neighbours first, since a few matches usually resolve a group, and then all remaining pairs.

Tiles and pairs hold copies of sketches and texts, and their number can grow quadratically with the input. They are
therefore shuffled in batches sized in proportion to the input, and each batch's files are dropped before the next.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tablehaul.llm.arrays import rebatch_by_key
from tablehaul.llm.bit_sketches import (
    BOTH,
    LEFT,
    RIGHT,
    HammingThresholdFn,
    Sketches,
    find_close_pairs,
)
from tablehaul.llm.components import find_connected_components
from tablehaul.llm.frames import prefilter_by_id, materialize
from tablehaul.llm.words import make_text_udf
from tablehaul.operators.skew import skew_aware_join

# Per-row overhead for ids, added to the item size when estimating shuffle size.
_ROW_OVERHEAD = 16
_MIN_SHUFFLE_BUDGET = 1 << 22
# Approximate number of sketches that fit in the space of one text.
_SKETCHES_PER_TEXT = 4


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for linking two items.

    The items must share a bucket key made of ``labels_per_key`` (one or two) of their labels. ``max_bits`` maps their
    sizes to the maximum Hamming distance between their sketches (negative if they cannot match). ``verify`` runs the
    final check on two Arrow arrays of texts.
    """

    labels_per_key: int
    max_bits: HammingThresholdFn
    verify: Callable[[pa.Array, pa.Array], np.ndarray]


def link_groups(
    items: DataFrame, likeness: MatchCriteria, tile_side: int = 512, closest: int = 8
) -> DataFrame:
    """Cluster materialized ``items`` (id, labels, size, sketch, text). See ``find_connected_components`` for the output."""
    budget = max(_estimate_shuffle_size(items), _MIN_SHUFFLE_BUDGET)
    candidate_groups = materialize(_build_candidate_groups(items, likeness), "circles")
    checked = _verify_pairs(
        _prefilter_pairs(
            candidate_groups.toDF("a", "b", "size"), items, likeness, budget
        ),
        items,
        likeness,
        budget,
    )
    components = find_connected_components(checked.filter("linked").select("a", "b"))

    for top_k in (closest, None):
        candidates = _generate_candidate_pairs(
            _assign_blocks(candidate_groups, components, tile_side),
            items,
            likeness,
            top_k,
            budget,
        )
        n_candidates, has_more = candidates.agg(count("*"), bool_or("more")).first()
        if n_candidates:
            unchecked = (
                candidates.drop("more")
                .join(checked, ["a", "b"], "left_anti")
                .distinct()
            )
            newly_checked = _verify_pairs(
                materialize(unchecked, "candidates"), items, likeness, budget
            )
            checked = checked.union(newly_checked)
            edges = newly_checked.filter("linked").select("a", "b")
            components = (
                components
                if edges.isEmpty()
                else find_connected_components(components.union(edges))
            )
        if not has_more:
            break
        candidate_groups = _filter_candidate_groups(
            candidate_groups, candidates.filter("more").select(col("a").alias("id"))
        )
    return components


def _estimate_shuffle_size(rows: DataFrame, copies: Column | int = 1) -> int:
    """Estimate the shuffle size when each row's item, of the given ``size``, is replicated ``copies`` times."""
    return rows.agg(F.sum((col("size") + _ROW_OVERHEAD) * copies)).first()[0] or 0


def _materialize_in_batches(
    share: Callable[[int, int], DataFrame], load: int, budget: int, purpose: str
) -> DataFrame:
    """Materialize each batch ``share(turn, turns)`` sequentially, splitting ``load`` so that each fits ``budget``."""
    turns = max(math.ceil(load / budget), 1)
    return reduce(
        DataFrame.unionByName,
        [materialize(share(turn, turns), purpose) for turn in range(turns)],
    )


def _select_pair_batch(pairs: DataFrame, turn: int, turns: int) -> DataFrame:
    return pairs.filter(pmod(xxhash64("a", "b"), turns) == turn).select("a", "b")


def _build_candidate_groups(items: DataFrame, likeness: MatchCriteria) -> DataFrame:
    """Return distinct (leader, id, size) rows pairing each bucket leader with every other member of its buckets."""

    def hash_label_pairs(label: Column, index: Column) -> Column:
        return transform(
            F.slice("labels", 1, index),
            lambda earlier_label: xxhash64(earlier_label, label),
        )

    keys = (
        flatten(transform("labels", hash_label_pairs))
        if likeness.labels_per_key == 2
        else col("labels")
    )
    entries = items.select("id", "size", explode(keys).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    members = skew_aware_join(
        entries, buckets.filter("leader < last"), ["bucket"], ["id"], "inner"
    )
    return members.filter("id != leader").select("leader", "id", "size").distinct()


def _filter_candidate_groups(
    candidate_groups: DataFrame, member_ids: DataFrame
) -> DataFrame:
    """Return all rows of the candidate groups that contain any ``id`` in ``member_ids``."""
    leaders = materialize(
        candidate_groups.join(member_ids, "id", "left_semi")
        .select("leader")
        .distinct(),
        "circles",
    )
    return skew_aware_join(candidate_groups, leaders, ["leader"], ["id"], "left_semi")


def _join_pair_items(pairs: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Add item columns as ``left`` and ``right`` structs. Join key ``a`` holds the leaders, so it may be heavily skewed."""
    left = items.select(col("id").alias("a"), struct(*columns).alias("left"))
    return skew_aware_join(pairs, left, ["a"], ["b"], "inner").join(
        left.toDF("b", "right"), "b"
    )


def _prefilter_pairs(
    pairs: DataFrame, items: DataFrame, likeness: MatchCriteria, budget: int
) -> DataFrame:
    def filter_by_hamming_distance(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = batch["left"]
            right = batch["right"]
            row_idx = np.arange(len(batch))
            sketches = Sketches(
                pa.concat_arrays([left.field("sketch"), right.field("sketch")])
            )
            sizes = np.asarray(left.field("size")), np.asarray(right.field("size"))
            is_close = sketches.distances(
                row_idx, row_idx + len(batch)
            ) <= likeness.max_bits(*sizes)
            yield batch.select(["a", "b"]).append_column(
                "size", pa.array(np.maximum(*sizes))
            ).filter(pa.array(is_close))

    def build_batch(turn: int, turns: int) -> DataFrame:
        sketches = _join_pair_items(
            _select_pair_batch(pairs, turn, turns), items, "size", "sketch"
        )
        return sketches.mapInArrow(
            filter_by_hamming_distance, "a long, b long, size long"
        )

    return _materialize_in_batches(
        build_batch,
        _estimate_shuffle_size(pairs),
        budget * _SKETCHES_PER_TEXT,
        "candidates",
    )


def _verify_pairs(
    pairs: DataFrame, items: DataFrame, likeness: MatchCriteria, budget: int
) -> DataFrame:
    verify_udf = make_text_udf(
        lambda left, right: pa.array(likeness.verify(left, right)), "boolean"
    )

    def build_batch(turn: int, turns: int) -> DataFrame:
        batch_pairs = _select_pair_batch(pairs, turn, turns)
        batch_items = prefilter_by_id(
            items, batch_pairs.select(explode(array("a", "b")).alias("id"))
        )
        texts = _join_pair_items(batch_pairs, batch_items, "labels", "text")
        texts = texts.filter(
            size(array_intersect("left.labels", "right.labels"))
            >= likeness.labels_per_key
        )
        return texts.select(
            "a", "b", verify_udf("left.text", "right.text").alias("linked")
        )

    return _materialize_in_batches(
        build_batch, _estimate_shuffle_size(pairs), budget, "links"
    )


def _assign_blocks(
    candidate_groups: DataFrame, components: DataFrame, tile_side: int
) -> DataFrame:
    """Assign each member of an unresolved candidate group a ``block``, to compare with the group's first ``met`` blocks.

    Each group is split into blocks of about ``tile_side`` members: minor blocks first, then the major blocks holding
    its largest component. Each minor block forms a tile with itself and with every later block. Leaders are excluded
    because they have already been compared with every member.
    """
    members = candidate_groups.join(components, "id", "left")
    memberships = materialize(
        members.select("leader", "id", "size", coalesce("group", "id").alias("group")),
        "circles",
    )
    block_counts = (
        memberships.groupBy("leader", "group")
        .count()
        .groupBy("leader")
        .agg(
            max_by("group", struct("count", "group")).alias("largest"),
            ceil(F.max("count") / tile_side).alias("major_blocks"),
            ceil((F.sum("count") - F.max("count")) / tile_side).alias("minor_blocks"),
        )
        .filter("minor_blocks > 0")
    )
    unresolved = skew_aware_join(memberships, block_counts, ["leader"], ["id"], "inner")

    is_major = col("group") == col("largest")
    minor_blocks = col("minor_blocks")
    id_hash = xxhash64("id")
    block = when(is_major, minor_blocks + pmod(id_hash, "major_blocks")).otherwise(
        pmod(id_hash, minor_blocks)
    )
    n_tiles = when(is_major, minor_blocks).otherwise(minor_blocks + col("major_blocks"))
    return materialize(
        unresolved.select(
            "leader", "id", "size", "group", block.alias("block"), n_tiles.alias("met")
        ),
        "circles",
    )


def _tiles(seats: DataFrame, items: DataFrame, turn: int, turns: int) -> DataFrame:
    """Build one batch of tiles from the block assignments in ``seats``: a row of ``members`` per ``tile`` and ``side``.

    A tile's batch is derived from its leader and the sum of its two block indices, so both sides are in the same batch.
    """
    first_block = pmod(turn - pmod(xxhash64("leader"), turns) - col("block"), turns)
    batch_members = (
        seats.withColumn("first", first_block)
        .filter("first < met")
        .join(items.select("id", "sketch"), "id")
    )
    members = collect_list(struct("id", "group", "size", "sketch")).alias("members")
    blocks = batch_members.groupBy("leader", "block", "first", "met").agg(members)
    block_pairs = blocks.select(
        "*", explode(sequence("first", col("met") - 1, lit(turns))).alias("other")
    )
    tile = xxhash64("leader", least("block", "other"), greatest("block", "other"))
    side = (
        when(expr("block < other"), LEFT)
        .when(expr("block = other"), BOTH)
        .otherwise(RIGHT)
    )
    return block_pairs.select(tile.alias("tile"), side.alias("side"), "members")


def _generate_candidate_pairs(
    seats: DataFrame,
    items: DataFrame,
    likeness: MatchCriteria,
    top_k: int | None,
    budget: int,
) -> DataFrame:
    def compare_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from find_close_pairs(batch, likeness.max_bits, top_k)

    def build_batch(turn: int, turns: int) -> DataFrame:
        partitioned_tiles = (
            _tiles(seats, items, turn, turns)
            .repartition("tile")
            .sortWithinPartitions("tile", "side")
        )
        pairs = partitioned_tiles.mapInArrow(
            compare_sketches, "a long, b long, size long, more boolean"
        )
        return pairs.groupBy("a", "b", "size").agg(bool_or("more").alias("more"))

    return _materialize_in_batches(
        build_batch,
        _estimate_shuffle_size(seats, col("met")),
        budget * _SKETCHES_PER_TEXT,
        "candidates",
    )
