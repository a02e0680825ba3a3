"""The array code that runs inside tasks, against plain Python."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablehaul.llm import anchors
from tablehaul.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    slice_by_size,
    generate_seeds,
    rebatch_by_key,
)
from tablehaul.llm.collection_bwt import STRING_START, iter_sorted_suffixes
from tablehaul.llm.edit_distance import edit_distance
from tablehaul.llm.knapsack import fill_budget
from tablehaul.llm.simhash import LineSimHash, normalised_words
from tablehaul.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    split_words,
    get_text_buffers,
)
from tests.llm.corpora import TextGenerator, tokenize_words, tokenize_on_whitespace

quick_settings = settings(max_examples=150, deadline=None, database=None)
edge_case_texts = st.lists(
    st.none() | st.text("aB z\n\t\x0b\x00.é𝒳", max_size=40), min_size=1, max_size=6
)


@quick_settings
@given(edge_case_texts)
def test_words_match_the_patterns_and_equal_words_alone_hash_alike(texts):
    for rule, plain in (
        (WHITESPACE_TRANSLATION, tokenize_on_whitespace),
        (PUNCTUATION_TRANSLATION, tokenize_words),
    ):
        words = split_words(pa.array(["before", *texts], pa.string())[1:], rule)
        found = [
            words.data[at : at + size].tobytes().decode()
            for at, size in zip(words.starts, words.lengths)
        ]
        assert found == [word for text in texts for word in plain(text)]
        assert words.counts().tolist() == [len(plain(text)) for text in texts]
        assert (
            len(set(found))
            == len(set(words.hashes()))
            == len(set(zip(found, words.hashes())))
        )


@quick_settings
@given(st.lists(st.text("abé", max_size=12), max_size=8), st.integers(1, 40))
def test_suffixes_come_sorted_with_their_common_prefixes_at_any_block_size(
    tmp_path_factory, texts, block_entries
):
    data, offsets = get_text_buffers(pa.array(texts, pa.string()))
    suffixes = sorted(
        (
            text.encode()[start:],
            number,
            offsets[number] + start,
            text.encode()[start - 1] if start else STRING_START,
        )
        for number, text in enumerate(texts)
        for start in range(len(text.encode()) + 1)
    )
    expected, above = [], b""
    for suffix, _, start, symbol in suffixes:
        common = max(
            size
            for size in range(min(len(above), len(suffix)) + 1)
            if above[:size] == suffix[:size]
        )
        expected.append((symbol, common, start))
        above = suffix
    for folder in (str(tmp_path_factory.getbasetemp()), None):
        blocks = iter_sorted_suffixes(data, offsets, folder, block_entries)
        assert [entry for block in blocks for entry in block.tolist()] == expected


def test_strings_too_long_for_the_common_prefix_column_are_refused():
    with pytest.raises(ValueError, match="at most"):
        next(iter_sorted_suffixes(*get_text_buffers(pa.array(["a" * 300])), None))


@quick_settings
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.integers(1, 24))
def test_every_window_is_in_one_fragment_and_equal_windows_have_equal_anchors(
    texts, width
):
    anchor_of, covered = {}, []
    for keys in anchors.extract_fragments(pa.record_batch({"text": texts}), width):
        for anchor, row, place in zip(*keys):
            for start in range(place >> 32, (place >> 32) + (place & 0xFFFFFFFF)):
                assert (
                    anchor_of.setdefault(texts[row][start : start + width], anchor)
                    == anchor
                )
                covered.append((row, start))
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def reference_edit_distance(left, right) -> int:
    above = list(range(len(right) + 1))
    for row, one in enumerate(left, 1):
        line = [row]
        for column, other in enumerate(right):
            line.append(
                min(above[column] + (one != other), above[column + 1] + 1, line[-1] + 1)
            )
        above = line
    return above[-1]


@quick_settings
@given(st.text("abc", max_size=25), st.text("abc", max_size=25), st.integers(1, 30))
def test_edit_distance_equals_the_full_table(left, right, block_size):
    assert edit_distance(left, right, block_size) == reference_edit_distance(
        left, right
    )


@quick_settings
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 300),
    st.integers(0, 3),
)
def test_a_small_budget_gets_the_nearest_sum_there_is(stock, budget, seed):
    lengths = np.array(list(stock), np.int64)
    counts = np.array(list(stock.values()), np.int64)
    taken = fill_budget(lengths, counts, budget, table_size=300, seed=seed)
    best = min(
        abs(np.dot(choice, lengths) - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert abs(taken @ lengths - budget) == best
    assert ((taken >= 0) & (taken <= counts)).all()


def test_a_huge_budget_is_met_exactly_and_keeps_the_spread_of_lengths():
    lengths = np.arange(1, 3001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    taken = fill_budget(lengths, counts, budget, table_size=1 << 16)
    assert taken @ lengths == budget
    assert np.allclose(taken / counts, 1 / 3, atol=0.001)


def test_each_block_is_the_majority_of_its_half_of_the_distinct_words():
    writer = TextGenerator()
    lines = [writer.text(size) for size in (1, 2, 7, 8, 9, 30, 510, 560, 2000)]
    found = LineSimHash(blocks=4).sign(pa.array(lines))[3].view(np.uint32)
    for line, blocks in zip(lines, found):
        words = mix64(np.unique(normalised_words(pa.array([line])).hashes() >> 24))
        for number, multiplier in enumerate(generate_seeds(4) | 1):
            half = words[words >> (32 + number) & 1 == 1]
            ballots = (
                ((half if len(half) >= 4 else words) * multiplier)
                .astype(np.uint32)
                .tolist()
            )
            ballots += [max(ballots) * int(GOLDEN_RATIO_64)] * (1 - len(ballots) % 2)
            won = [
                bit
                for bit in range(32)
                if 2 * sum(ballot >> bit & 1 for ballot in ballots) > len(ballots)
            ]
            assert blocks[number] == sum(1 << bit for bit in won)


@quick_settings
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_whole_groups_never_part_a_key(keys, size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(size)
    recut = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(recut, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in recut) == len(set(keys))


def test_portions_keep_the_limit_unless_one_item_breaks_it():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
