"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from tablehaul.llm.bit_sketches import Sketches
from tablehaul.llm.minhash import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablehaul.llm.queries import near_duplicate_groups
from tablehaul.llm.query_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_columns_passed_through,
    make_documents,
    connected_components,
    tokenize_on_whitespace,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, rows_of


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def test_duplicate_groups_match_brute_force(spark, without_broadcast):
    generator = TextGenerator()
    base = generator.text(150)
    passage = generator.text(80)
    long_text = generator.text(60_000)
    boundary_words = generator.text(44).split()
    edit_chain = [base]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(generator.edited(passage, generator.random.randint(0, 2)) for _ in range(60)),
        *(
            f"{base} {generator.text(generator.random.randint(10, 70))}"
            for _ in range(40)
        ),
        *(
            long_text,
            generator.edited(long_text, 900),
            generator.edited(long_text, 2000),
        ),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:36]),
            " ".join(boundary_words[9:]),
        ),
        *("Two\tWORDS ", "É", "é"),
    ]
    generator.random.shuffle(texts)
    shingle_sets = [shingles(text, 5) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 180 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * (len(shingle_sets[i]) + len(shingle_sets[j]))
    ]
    roots = connected_components(range(len(shingle_sets)), edges)
    groups_df = find_near_duplicates(make_documents(spark, texts)).drop("key")
    assert sorted(map(tuple, groups_df.collect())) == [
        (n, len(shingle_sets[n]), roots[n], n == roots[n])
        for n in range(len(shingle_sets))
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (TextGenerator(seed).text(50) for seed in range(3))
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None), (8, "")]
    rows = [(5, text_a), (None, text_a, None, None), (9, f" {text_b}\n"), *expected]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert_columns_passed_through(deduped_df, docs)
    assert rows_of(deduped_df.select("doc_id", "text")) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_half_key_collision_rate_matches_false_negative_model():
    minhash = TensoredMinHash(shingle_words=1)
    generator = TextGenerator()
    texts = [
        " ".join(f"w{pair}-{word}" for word in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    keys = np.array(minhash.signatures(pa.array(texts)).field("half_keys").to_pylist())
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert abs(collision_counts.mean() - 24 * 0.8**3) < 0.4
    assert abs(collision_counts.var() - 24 * 0.8**3 * (1 - 0.8**3)) < 1.2
    assert minhash.miss_chance(0.8) < 1e-6

    texts = [generator.text(size) for size in range(1, 300, 7)]
    left, right = np.array(list(combinations(range(len(texts)), 2))).T
    distances = Sketches(minhash.parity_sketches(pa.array(texts))).distances(
        left, right
    )
    assert all(
        distance <= len(shingles(texts[a], 1) ^ shingles(texts[b], 1))
        for distance, a, b in zip(distances, left, right)
    )


def test_report_matches_sql(spark, medium_store):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_store),
        NEAR_DUPLICATE_GROUPS_SQL,
        medium_store,
    )
