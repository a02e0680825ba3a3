"""Tests for line deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablehaul.llm import line_similarity
from tablehaul.llm.bit_sketches import Sketches
from tablehaul.llm.frames import materialize
from tablehaul.llm.line_dedup import (
    _find_candidates,
    _get_distinct_lines,
    dedup_lines,
    drop_repeated_lines,
    find_kept_lines,
)
from tablehaul.llm.line_similarity import (
    EXTRA_KEYS,
    LineSimilarity,
    compute_word_sketches,
    normalise_lines,
)
from tablehaul.llm.simhash import LineSimHash, normalised_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_columns_passed_through,
    collect_by_id,
    make_documents,
    tokenize_words,
    connected_components,
    with_clashing_columns,
)
from tests.llm.test_kernels import reference_edit_distance
from tests.support import rows_of


def simhash_blocks(lines: list[str]) -> np.ndarray:
    return LineSimHash().sign(pa.array(lines))[3].view(np.uint32)


def test_keeps_first_line_of_each_duplicate_group(spark, without_broadcast):
    generator = TextGenerator()
    base_lines = [generator.text(generator.random.randint(8, 60)) for _ in range(25)]
    pool = [
        generator.edited(base, generator.random.randint(0, 3))
        for base in base_lines * 4 + base_lines[:1] * 50
    ]
    pool += [f"{generator.text(1)} {base}" for base in base_lines] + [
        "",
        "---",
        "Footer, page 1!",
        "footer page 1\r",
    ] * 5
    generator.random.shuffle(pool)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(pool[start : start + 5]) for start in range(0, len(pool), 5)),
    ]

    lines = {
        (n, pos): line
        for n, text in enumerate(texts)
        for pos, line in enumerate((text or "").split("\n"))
    }
    words = {
        line_id: tokenize_words(line.lower())
        for line_id, line in lines.items()
        if tokenize_words(line)
    }
    edges = [
        (left, right)
        for left, right in combinations(words, 2)
        if 5 * reference_edit_distance(words[left], words[right])
        <= max(len(words[left]), len(words[right]))
    ]
    removed = {
        line_id
        for line_id, root in connected_components(words, edges).items()
        if line_id != root
    }
    assert (
        len(removed) > len(words) - len({tuple(line) for line in words.values()}) + 50
    )

    actual = collect_by_id(dedup_lines(make_documents(spark, texts)))
    assert {
        (n, pos) for n, row in actual.items() for pos in row["removed_lines"]
    } == removed
    for n, text in enumerate(texts):
        expected_text = text and "\n".join(
            line for pos, line in enumerate(text.split("\n")) if (n, pos) not in removed
        )
        assert actual[n]["text"] == expected_text


def test_removes_lines_at_similarity_threshold_but_not_below(spark):
    generator = TextGenerator()
    texts = []
    expected = []
    for size in (5, 10, 20, 50, 200) * 10:
        for num_edits, removed in ((size // 5, [1]), (size // 5 + 1, [])):
            words, edit_positions = generator.text(
                size
            ).split(), generator.random.sample(range(size), num_edits)
            edited = [
                f"new{pos}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ]
            texts.append(" ".join(words) + "\n" + " ".join(edited))
            expected.append(removed)
    actual = collect_by_id(
        dedup_lines(make_documents(spark, [*texts, "la la la la one\nla la la la two"]))
    )
    assert [actual[n]["removed_lines"] for n in sorted(actual)] == [*expected, [1]]


@pytest.mark.parametrize("percent", [30, 50, 60, 70, 80, 90])
@pytest.mark.parametrize("vocabulary", [4, 3000])
def test_similar_lines_always_share_a_key_and_have_close_sketches(percent, vocabulary):
    generator = TextGenerator(vocabulary=vocabulary)
    similarity = LineSimilarity(percent / 100)
    lines = []
    while len(lines) < 1000:
        words = generator.text(generator.random.randint(1, 30)).split()
        edited = list(words)
        for _ in range(
            len(words) * (100 - percent) // 100 + generator.random.randint(0, 2)
        ):
            pos, (deletions, insertions) = generator.random.randint(
                0, len(edited)
            ), generator.random.choice([(0, 1), (1, 0), (1, 1)])
            edited[pos : pos + deletions] = generator.text(insertions).split()
        if (
            0
            < 100 * reference_edit_distance(words, edited)
            <= (100 - percent) * max(len(words), len(edited))
        ):
            lines += [" ".join(words), " ".join(edited)]
    _, sizes, texts = normalise_lines(pa.array(lines))
    word_counts = pd.Series(
        normalised_words(texts).hashes().view(np.int64)
    ).value_counts()
    key_positions = {
        (row, key): pos
        for keys in similarity.keys(texts, word_counts)
        for key, row, pos in zip(*keys)
    }
    join_keys = {pair for pair, pos in key_positions.items() if pos != EXTRA_KEYS}
    assert {row for row, key in join_keys if (row ^ 1, key) in join_keys} == set(
        range(len(lines))
    )
    shared_counts = np.bincount(
        [row for row, key in key_positions if (row ^ 1, key) in key_positions],
        minlength=len(lines),
    )
    assert (shared_counts >= similarity.fewest_shared(sizes)).all()
    left_rows = np.arange(0, len(lines), 2)
    assert (
        Sketches(compute_word_sketches(texts)).distances(left_rows, left_rows + 1)
        <= similarity.max_bits(sizes[::2], sizes[1::2])
    ).all()


@pytest.mark.parametrize("words", [10, 50])
def test_simhash_blocks_match_most_single_word_edits_and_no_unrelated_lines(words):
    generator = TextGenerator()
    lines = [generator.text(words) for _ in range(500)]
    originals = simhash_blocks(lines)
    edited = simhash_blocks([generator.edited(line, 1) for line in lines])
    assert (originals == edited).any(axis=1).mean() > 0.93
    assert not (originals[1:] == originals[:-1]).any()


def test_line_with_reordered_words_is_not_a_duplicate(spark):
    words = TextGenerator().text(30).split()
    actual = collect_by_id(
        dedup_lines(make_documents(spark, [" ".join(words), " ".join(reversed(words))]))
    )
    assert actual[1]["removed_lines"] == []


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = TextGenerator().text(20_000)
    rows = [
        *[(1, "same line\nsame line\nown line")] * 2,
        (None, "Same line.\nno id"),
        (2, "SAME LINE\n\n"),
        (3, None, None, None),
        (4, "\n"),
        (5, long_line),
        (6, f"start\nshifted {long_line}"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    assert_columns_passed_through(deduped_df, docs)
    expected = [
        *[(1, "same line\nown line")] * 2,
        (None, "no id"),
        (3, None),
        (4, "\n"),
        (5, long_line),
        (6, "start"),
    ]
    assert rows_of(deduped_df.select("doc_id", "text")) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).count() == 0


def test_lines_sharing_only_boilerplate_are_not_candidates(spark):
    generator = TextGenerator()
    similarity = LineSimilarity()
    boilerplate = [generator.text(6) for _ in range(40)]

    def make_line(num_phrases: int) -> str:
        return " ".join(
            f"{generator.text(25)} {phrase} {generator.text(25)}"
            for phrase in boilerplate[:num_phrases]
        )

    lines = [make_line(num_phrases) for num_phrases in [1] * 200 + [40] * 5]
    near_duplicate = generator.edited(lines[0], 3)
    distinct_df = materialize(
        _get_distinct_lines(
            make_documents(spark, [*lines, near_duplicate]), similarity
        ),
        "lines",
    )
    assert {
        row.text for row in _find_candidates(distinct_df, similarity).collect()
    } == {lines[0], near_duplicate}


@pytest.mark.parametrize("size", [40, 160, 255, 1000, 5000])
@pytest.mark.parametrize("in_place_of_each_fifth", [[], ["new"]])
def test_long_lines_at_similarity_threshold_share_enough_keys(
    size, in_place_of_each_fifth
):
    words = TextGenerator().text(size).split()
    similarity = LineSimilarity()
    edited = [
        token
        for pos, word in enumerate(words)
        for token in (in_place_of_each_fifth if pos % 5 == 2 else [word])
    ]
    _, sizes, texts = normalise_lines(pa.array([" ".join(words), " ".join(edited)]))
    word_counts = (
        pd.Series(normalised_words(texts).hashes().view(np.int64)).value_counts() ** 8
    )
    ((keys, rows, _),) = similarity.keys(texts, word_counts)
    assert (
        len(np.intersect1d(keys[rows == 0], keys[rows == 1]))
        >= similarity.fewest_shared(sizes).max()
    )


def test_intermediate_lines_table_is_deleted_before_result_is_read(
    spark, scratch_folders
):
    result = dedup_lines(
        make_documents(spark, ["first line\nsecond line", "First line!\nthird line"])
    )
    assert scratch_folders["lines"].data_files() == []
    assert rows_of(result.select("doc_id", "text")) == [
        (0, "first line\nsecond line"),
        (1, "third line"),
    ]


def test_verify_skips_full_edit_distance_for_single_gap_duplicates(monkeypatch):
    monkeypatch.setattr(
        line_similarity,
        "edit_distance",
        lambda *_: pytest.fail("all edits were searched"),
    )
    generator = TextGenerator()
    words = generator.text(40).split()
    duplicates = [
        generator.edited(" ".join(words[:gap] + words[gap + 3 :]), 5)
        for gap in range(38)
    ]
    assert (
        LineSimilarity()
        .verify(pa.array([" ".join(words)] * len(duplicates)), pa.array(duplicates))
        .all()
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_verify_matches_reference_edit_distance(percent):
    generator = TextGenerator(vocabulary=2)
    left_lines, right_lines = (
        [generator.text(generator.random.randint(1, 12)).split() for _ in range(3000)]
        for _ in range(2)
    )
    expected = [
        100 * reference_edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
        for a, b in zip(left_lines, right_lines)
    ]
    left, right = (
        pa.array(map(" ".join, lines)) for lines in (left_lines, right_lines)
    )
    assert LineSimilarity(percent / 100).verify(left, right).tolist() == expected


def test_find_kept_lines_handles_unsorted_long_documents(spark):
    generator = TextGenerator()
    lines = [generator.text(10) for _ in range(100)]
    edited = [generator.edited(line, 1) for line in lines[30:70]]
    rows = [
        (None, "\n".join(lines)),
        (7, "\n".join(lines[:99])),
        (3, "\n".join(edited)),
    ]
    kept_lines_df = find_kept_lines(make_documents(spark, rows, partitions=1)).select(
        "key.doc_id", "line"
    )
    expected = [
        (None, 99),
        *((3, line) for line in range(40)),
        *((7, line) for line in [*range(30), *range(70, 99)]),
    ]
    assert rows_of(kept_lines_df) == sorted(expected, key=repr)
