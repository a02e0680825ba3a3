"""A hash index of benchmark word windows (n-grams), used to scan texts for matches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablehaul.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    to_list_array,
    to_struct_array,
)
from tablehaul.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    hash_word_windows,
    split_words,
)

SPAN_TYPE = "struct<first_word: long, end_word: long, first_byte: long, end_byte: long>"
SCAN_TYPE = f"struct<n_words: long, spans: array<{SPAN_TYPE}>, item_ids: array<string>>"

_FILTER_SLOTS_PER_WINDOW = 8


@dataclass(frozen=True)
class _WindowIndex:
    """An inverted index from the distinct windows of one width to the items containing them, sorted by hash."""

    width: int
    hashes: np.ndarray
    first_words: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    filter: np.ndarray


class WindowSet:
    """An index of every ``width``-word window in each item. A shorter, non-empty item forms a single window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int):
        self.item_ids = item_ids
        self.words = split_words(texts, PUNCTUATION_TRANSLATION)
        widths = np.minimum(self.words.counts(), width)
        hashes = self.words.hashes()
        self.tables = [
            self._windows(hashes, np.flatnonzero(widths == size), int(size))
            for size in np.unique(widths)
            if size
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched spans and matching item IDs as ``SCAN_TYPE``."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        hashes = words.hashes()
        item_count = max(len(self.item_ids), 1)
        coverage_deltas = np.zeros(len(hashes) + 1, np.int32)
        match_keys = [np.empty(0, np.int64)]
        for table in self.tables:
            starts, text_idx, window_idx = self._occurrences(table, words, hashes)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + table.width] -= 1
            text_idx, window_idx = np.divmod(
                np.unique(text_idx * len(table.hashes) + window_idx), len(table.hashes)
            )
            items_per_window = (
                table.item_offsets[window_idx + 1] - table.item_offsets[window_idx]
            )
            items = table.items[
                concat_ranges(table.item_offsets[window_idx], items_per_window)
            ]
            match_keys.append(
                np.repeat(text_idx, items_per_window) * item_count + items
            )
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(match_keys)), item_count
        )
        return to_struct_array(
            n_words=words.counts(),
            spans=_find_hit_spans(
                np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0, words
            ),
            item_ids=to_list_array(
                self.item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
        )

    def _windows(
        self, word_hashes: np.ndarray, items: np.ndarray, width: int
    ) -> _WindowIndex:
        counts = self.words.counts()[items] - width + 1
        starts = concat_ranges(self.words.offsets[items], counts)
        hashes = hash_word_windows(word_hashes, width)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = starts[order]
        items = np.repeat(items, counts)[order]
        is_first = np.ones(len(hashes), bool)
        same_hash_idx = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_first[same_hash_idx + 1] = ~_windows_equal(
            self.words,
            starts[same_hash_idx],
            self.words,
            starts[same_hash_idx + 1],
            width,
        )
        slots = np.zeros(
            1 << max(20, (_FILTER_SLOTS_PER_WINDOW * len(hashes)).bit_length()), bool
        )
        slots[_slot(hashes, slots)] = True
        return _WindowIndex(
            width,
            hashes[is_first],
            starts[is_first],
            items,
            np.append(np.flatnonzero(is_first), len(items)),
            slots,
        )

    def _occurrences(
        self, table: _WindowIndex, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's start word, text and window index. Bytes are compared to rule out hash collisions."""
        hashes = hash_word_windows(word_hashes, table.width)
        starts = np.flatnonzero(table.filter[_slot(hashes, table.filter)])
        low, high = (
            np.searchsorted(table.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_idx = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        is_match = starts + table.width <= words.offsets[text_idx + 1]
        is_match &= _windows_equal(
            words, starts, self.words, table.first_words[window_idx], table.width
        )
        return starts[is_match], text_idx[is_match], window_idx[is_match]


def _slot(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return mix64(hashes).view(np.int64) & (len(slots) - 1)


def _windows_equal(
    left: TokenizedTexts,
    left_starts: np.ndarray,
    right: TokenizedTexts,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Check whether the ``width``-word windows at each pair of start positions are equal byte for byte."""
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(width if len(is_equal) else 0):
        left_idx = left_starts + offset
        right_idx = right_starts + offset
        is_equal &= left.lengths[left_idx] == right.lengths[right_idx]
        lengths = left.lengths[left_idx] * is_equal
        differs = (
            left.data[concat_ranges(left.starts[left_idx], lengths)]
            != right.data[concat_ranges(right.starts[right_idx], lengths)]
        )
        is_equal &= ~reduce_lists(np.logical_or, differs, lengths_to_offsets(lengths))
    return is_equal


def _find_hit_spans(is_hit: np.ndarray, words: TokenizedTexts) -> pa.ListArray:
    """Merge consecutive matched words into maximal spans within each text."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[words.offsets] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    text_idx = np.searchsorted(words.offsets, first, "right") - 1
    spans = to_struct_array(
        first_word=first - words.offsets[text_idx],
        end_word=last + 1 - words.offsets[text_idx],
        first_byte=words.starts[first] - words.byte_offsets[text_idx],
        end_byte=words.starts[last]
        + words.lengths[last]
        - words.byte_offsets[text_idx],
    )
    return to_list_array(spans, np.searchsorted(first, words.offsets))
