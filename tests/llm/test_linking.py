"""Tests for shared keys, connected components and bucket linking against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tablehaul.frames import create_small_df
from tablehaul.llm import frames, linking
from tablehaul.llm.arrays import from_list_array, list_parent_indices, concat_ranges
from tablehaul.llm.components import find_connected_components
from tablehaul.llm.linking import MatchCriteria, link_groups
from tablehaul.llm.shared_keys import KeyBatch, assign_key_buckets, find_shared_keys
from tests.llm.corpora import connected_components


def expected_component_links(nodes, edges) -> list[tuple]:
    return sorted(
        (node, root)
        for node, root in connected_components(nodes, edges).items()
        if node != root
    )


def test_shared_keys_are_exact_and_hot_keys_are_split(spark):
    rng = random.Random(0)
    rows = [
        (row_id, [rng.randrange(40_000), rng.randrange(40_000), -1 - row_id % 2])
        for row_id in range(9000)
    ]

    def extract_keys(batch):
        keys, offsets = from_list_array(batch["keys"])
        yield KeyBatch(
            keys, list_parent_indices(offsets), concat_ranges(0, np.diff(offsets))
        )

    df = create_small_df(spark, rows, "id long, keys array<long>")
    key_counts = Counter(key for _, keys in rows for key in set(keys))
    expected = {
        row_id: [(pos, key) for pos, key in enumerate(keys) if key_counts[key] > 1]
        for row_id, keys in rows
    }
    assert {
        row.id: list(zip(row.places, row.labels))
        for row in find_shared_keys(df, extract_keys).collect()
    } == expected

    group_sizes = find_shared_keys(
        df, extract_keys, lambda groups: np.diff(groups.offsets)
    )
    assert max(max(row.labels) for row in group_sizes.collect()) < 4500 / 3


def test_buckets_use_rarest_shared_key_and_hot_keys_only_when_required(spark):
    paired_rows = [
        ((i - 3000) * 1001, 2, [i // 2, -1, 10_000 + i]) for i in range(6000)
    ]
    unmatched_rows = [(2**40 + i, 2, [-1, 20_000 + i]) for i in range(100)]
    hot_key_rows = [(2**50 + i, 1, [-1, 30_000 + i]) for i in range(100)]

    def extract_keys(batch):
        keys, offsets = from_list_array(batch["keys"])
        yield KeyBatch(
            keys, list_parent_indices(offsets), concat_ranges(0, np.diff(offsets))
        )

    df = create_small_df(
        spark,
        paired_rows + unmatched_rows + hot_key_rows,
        "id long, needed long, keys array<long>",
    )
    buckets = defaultdict(set)
    for row in assign_key_buckets(df, extract_keys).collect():
        for label in row.labels:
            buckets[label].add(row.id)
    expected = [
        *(paired_rows[start : start + 2] for start in range(0, len(paired_rows), 2)),
        hot_key_rows,
    ]
    assert sorted(map(sorted, buckets.values())) == [
        [row[0] for row in members] for members in expected
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, without_broadcast):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-200, 200), 400)),
        *((5000, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)),
        (7000, 7000),
    ]
    edges_df = create_small_df(
        spark, rng.sample(edges * 2, 2 * len(edges)), "a long, b long"
    )
    components_df = find_connected_components(edges_df.repartition(7), task_bytes=100)
    assert sorted(map(tuple, components_df.collect())) == expected_component_links(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("tile_side", [4, 512])
def test_link_groups_matches_brute_force_within_buckets(spark, tile_side):
    """The sketches prune no pairs and matches are sparse, so most edges are far from any leader."""
    rng = random.Random(2)
    rows = [
        (row_id, rng.sample(range(4), 2), 1, [0], str(rng.randrange(250)))
        for row_id in range(120)
    ]
    criteria = MatchCriteria(
        1,
        lambda left, right: np.zeros(len(left), int),
        lambda left, right: abs(
            np.asarray(left.cast("int64")) - np.asarray(right.cast("int64"))
        )
        <= 2,
    )
    items_df = create_small_df(
        spark,
        rows,
        "id long, labels array<long>, size long, sketch array<long>, text string",
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if set(a[1]) & set(b[1]) and abs(int(a[4]) - int(b[4])) <= 2
    ]
    groups_df = link_groups(items_df, criteria, tile_side, closest=2)
    assert sorted(map(tuple, groups_df.collect())) == expected_component_links(
        range(120), edges
    )


@pytest.fixture
def tiled_members(monkeypatch) -> list[int]:
    """Record the total number of members in each tile shuffle."""
    counts, original_tiles = [], linking._tiles

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        counts.append(tiles_df.selectExpr("sum(size(members))").first()[0] or 0)
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", spy_tiles)
    return counts


def assert_neighbours_grouped(
    spark, buckets: list[list[int]], size: int, **link_options: int
) -> None:
    """Assert that values in a bucket that differ by at most 2 are grouped. The sketch for value n has n bits set."""
    members = [
        (label, value) for label, values in enumerate(buckets) for value in values
    ]
    rows = [
        (
            row_id,
            [label],
            size,
            np.packbits(np.arange(256) < value).view(np.int64).tolist(),
            str(value),
        )
        for row_id, (label, value) in enumerate(members)
    ]
    criteria = MatchCriteria(
        1,
        lambda left, right: np.full(len(left), 2),
        lambda left, right: abs(
            np.asarray(left.cast("int64")) - np.asarray(right.cast("int64"))
        )
        <= 2,
    )
    items_df = create_small_df(
        spark,
        rows,
        "id long, labels array<long>, size long, sketch array<long>, text string",
    )
    edges = [
        (i, j)
        for i, j in combinations(range(len(members)), 2)
        if members[i][0] == members[j][0] and abs(members[i][1] - members[j][1]) <= 2
    ]
    assert sorted(
        map(tuple, link_groups(items_df, criteria, **link_options).collect())
    ) == expected_component_links(range(len(rows)), edges)


def test_large_bucket_is_shuffled_in_bounded_batches(spark, tiled_members):
    values = random.Random(3).choices(range(200), k=120)
    assert_neighbours_grouped(spark, [values], size=1 << 20, tile_side=8)
    assert max(tiled_members) < 5 * len(values)
    assert sum(tiled_members) > 10 * len(values)


def test_prefilter_by_id_keeps_requested_ids(spark):
    ids = [
        start + offset
        for start in (-(2**63), -100, 2**33, 2**63 - 200)
        for offset in range(200)
    ]
    df, requested_df = (
        create_small_df(spark, [(row_id,) for row_id in subset], "id long")
        for subset in (ids, ids[::7])
    )
    assert (
        sorted(row.id for row in frames.prefilter_by_id(df, requested_df).collect())
        == ids[::7]
    )


def test_only_buckets_with_truncated_candidate_lists_are_compared_twice(
    spark, tiled_members
):
    sparse_bucket = list(range(0, 250, 5))
    dense_bucket = [0, *[100] * 6, 102, 104, *[200] * 7]
    assert_neighbours_grouped(spark, [sparse_bucket, dense_bucket], size=1, closest=2)
    # Non-leader members of a bucket's largest group are assigned to one tile; all other members to two.
    assert tiled_members == [(1 + 2 * 48) + (1 + 2 * 14), 8 + 2 * 7]
