"""Tests for the invariants of source mixing."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tablehaul.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name
from tablehaul.llm.queries import MIX_CONFIG, mixing_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_passed_through,
    make_documents,
    tokenize_on_whitespace,
    with_clashing_columns,
)
from tests.support import rows_of


def expected_targets(sizes: dict) -> dict:
    """Compute targets for the standard mix by repeatedly capping sources over their limit and redistributing the rest."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while over_cap := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in over_cap:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_near_targets(plan: list, tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = expected_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.copies <= 2
            and abs(sampled_sizes[row.source] - row.target) <= tolerance
        )


def test_plan_meets_word_targets_regardless_of_partitioning(spark, without_broadcast):
    rng = random.Random(0)
    sources = ["a", "B", "", "é", "\uffff", "𝒳", None, "hot", "hot", "hot", "hot"]
    rows = [
        (n, "w " * rng.choice([7, 7, rng.randint(1, 90)]), "en", rng.choice(sources))
        for n in range(1500)
    ]
    rows += [(2000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3000, None, "en", "void")
    ]
    plan = plan_mix(make_documents(spark, rows), MIX_CONFIG)
    assert_near_targets(plan.collect(), tolerance=0.5)
    assert dict(plan.select("doc_id", "size").collect()) == {
        row[0]: len(tokenize_on_whitespace(row[1])) for row in rows
    }
    assert rows_of(plan) == rows_of(
        plan_mix(make_documents(spark, rows[::-1], partitions=7), MIX_CONFIG)
    )


def test_seed_changes_sample_and_zero_weight_excludes_source(spark):
    docs = make_documents(
        spark, [(n, "one two", "en", "ab"[n % 2]) for n in range(200)]
    )
    mixes = [
        mix_sources(
            docs, MixConfig(weights_by_name({"a": 1}), budget=0.25, seed=seed)
        ).collect()
        for seed in (1, 2)
    ]
    assert [Counter(row.source for row in mix) for mix in mixes] == [{"a": 50}] * 2
    assert set(mixes[0]) != set(mixes[1])


def test_duplicate_rows_count_separately_and_other_columns_pass_through(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "one two")] * 6 + [(None, "three four")] * 2)
    )
    mixed_df = mix_sources(docs, MIX_CONFIG)
    assert_columns_passed_through(mixed_df, docs)
    assert mixed_df.count() == 12


def test_long_documents_are_never_split(spark):
    plan = plan_mix(
        make_documents(spark, ["w " * 300_000, "w " * 200_000, "w"]), MIX_CONFIG
    )
    assert sum(row.size * row.copies for row in plan.collect()) in (700_002, 800_001)


def test_empty_input(spark):
    assert mix_sources(make_documents(spark, []), MIX_CONFIG).count() == 0


def test_plan_meets_targets_on_sample_tables(spark, medium_store):
    assert_near_targets(mixing_plan(spark, medium_store).collect(), tolerance=10)
