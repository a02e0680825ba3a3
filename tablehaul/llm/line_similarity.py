"""Line similarity, and join keys that find every near-duplicate pair (prefix filtering; Chaudhuri et al. 2006).

Each word forms an n-gram with three neighbours. An edit changes at most four n-grams, so a line of n words has at
most 0.8 * n n-grams missing from a line with similarity 0.8. A longer match is allowed more edits, but these are
insertions, which change one n-gram fewer, so the bound still holds. If all lines sort n-grams in the same order, the
first n-gram shared by two near-duplicates is therefore among the first 0.8 * n + 1 of both: their prefix keys.

Any ordering finds every pair; here, n-grams of rare words sort first. Each extra key beyond the prefix raises the
required overlap by one. A line can therefore drop as many keys as it has extra keys, and drops the most frequent
ones, so lines that only share a boilerplate phrase are never compared. N-grams are as long as the bound allows,
because in a large corpus most lines share many shorter ones by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablehaul.llm.arrays import (
    changes,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from tablehaul.llm.edit_distance import edit_distance
from tablehaul.llm.shared_keys import KeyBatch
from tablehaul.llm.words import (
    SPACE_BYTE,
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    hash_word_windows,
    get_text_buffers,
)

# Position assigned to extra keys in a KeyBatch. Prefix keys have position 0.
EXTRA_KEYS = 1

# N-grams are packed into 64-bit sort keys: line index within the chunk, word frequency rank, and hash.
_LINE_BITS, _RANK_BITS, _HASH_BITS = 10, 7, 47
_MAX_WORD_RANK = 31
_RANK_SLOT_BITS = 20
_CHUNK_BYTES = 1 << 19
_SKETCH_BITS_PER_WORD = 8
_MIN_EXTRA_KEYS = 31
_WORDS_PER_EXTRA_KEY = 8


def normalise_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the indices, word counts and normalised, single-spaced text of the lines that contain words."""
    raw, byte_offsets = _to_space_terminated_bytes(pc.utf8_lower(lines))
    data = np.frombuffer(raw.tobytes().translate(PUNCTUATION_TRANSLATION), np.uint8)
    keep_mask = data != SPACE_BYTE
    ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    offsets = np.searchsorted(ends, byte_offsets)
    line_idx = np.flatnonzero(np.diff(offsets))
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[ends[offsets[line_idx + 1] - 1]] = False
    lengths = np.diff(
        byte_offsets - np.searchsorted(np.flatnonzero(~keep_mask), byte_offsets)
    )[line_idx]
    return (
        line_idx,
        np.diff(offsets)[line_idx],
        to_binary_array(data[keep_mask], lengths_to_offsets(lengths)).view(pa.string()),
    )


def tokenize_normalised_lines(lines: pa.Array) -> TokenizedTexts:
    """Tokenize text from ``normalise_lines``. Single-space delimiters make this faster than general tokenization."""
    data, byte_offsets = _to_space_terminated_bytes(lines)
    ends = np.flatnonzero(data == SPACE_BYTE)
    starts = np.concatenate([[0], ends + 1])[:-1]
    return TokenizedTexts(
        data, starts, ends - starts, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def _to_space_terminated_bytes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return get_text_buffers(
        pc.binary_join_element_wise(
            lines, pa.scalar("", lines.type), pa.scalar(" ", lines.type)
        )
    )


def compute_word_sketches(lines: pa.Array) -> pa.Array:
    """Compute a bit sketch per normalised line. Each occurrence of a word is hashed separately and flips one bit.

    Replacing a word changes at most two bits; inserting or deleting a word changes one.
    """
    words = tokenize_normalised_lines(lines)
    widths = 1 << np.ceil(
        np.log2(np.maximum(words.counts() * _SKETCH_BITS_PER_WORD / 64, 1))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    line_idx = list_parent_indices(words.offsets)
    tagged_hashes = np.sort(line_idx.view(np.uint64) << 32 | words.hashes() >> 32)
    bit_idx = mix64(tagged_hashes << 32 | _occurrence_ranks(tagged_hashes)).view(
        np.int64
    ) & (64 * widths[line_idx] - 1)
    bits = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bits,
        offsets[line_idx] + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).view(np.uint64),
    )
    return to_list_array(bits, offsets)


def _occurrence_ranks(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of equal values preceding each element of a sorted array."""
    ranks = np.zeros(len(sorted_values), np.uint64)
    duplicate_idx = np.flatnonzero(~changes(sorted_values))
    ranks[duplicate_idx] = concat_ranges(
        1, np.diff(run_offsets(changes(sorted_values[duplicate_idx])))
    )
    return ranks


def _count_extra_keys(counts: np.ndarray) -> np.ndarray:
    """Return the number of extra keys per line. Longer lines contain more boilerplate, so they need to drop more keys."""
    return np.maximum(counts // _WORDS_PER_EXTRA_KEY, _MIN_EXTRA_KEYS)


def _rank_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to slots in the rank table. Colliding words share a rank, which only affects the sort order."""
    return hashes.view(np.int64) & ((1 << _RANK_SLOT_BITS) - 1)


@dataclass(frozen=True)
class LineSimilarity:
    """Word-level edit similarity. Two lines match if 1 - (edit distance / word count of the longer line) is at least
    ``min_similarity``. Methods expect lines normalised by ``normalise_lines``.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def keys(self, lines: pa.Array, word_counts: pd.Series) -> Iterator[KeyBatch]:
        """Yield each line's rarest n-grams. Matching lines share one, given the same hash-indexed ``word_counts``."""
        rank_table = np.zeros(1 << _RANK_SLOT_BITS, np.uint8)
        word_ranks = np.minimum(
            np.log2(word_counts.to_numpy() + 1), _MAX_WORD_RANK
        ).astype(np.uint8)
        np.maximum.at(
            rank_table, _rank_slots(word_counts.index.to_numpy(np.int64)), word_ranks
        )
        sizes = np.asarray(pc.binary_length(lines)) + (_CHUNK_BYTES >> _LINE_BITS)
        for chunk in slice_by_size(sizes, _CHUNK_BYTES):
            words = tokenize_normalised_lines(lines[chunk])
            n_keys = self._key_counts(words.counts())
            keys = self._ranked_phrases(words, rank_table)[
                concat_ranges(words.offsets[:-1], n_keys)
            ]
            n_prefix = np.minimum(self._spoilt(words.counts()) + 1, n_keys)
            positions = np.tile(np.int8([0, EXTRA_KEYS]), len(n_keys)).repeat(
                np.column_stack([n_prefix, n_keys - n_prefix]).ravel()
            )
            yield KeyBatch(
                keys, np.repeat(np.arange(chunk.start, chunk.stop), n_keys), positions
            )

    def fewest_shared(self, counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of keys a line shares with any near-duplicate, given its word count."""
        min_match_length = counts - self._edit_share(counts)
        return np.clip(
            self._key_counts(counts) - self._spoilt(counts),
            1,
            1 + _count_extra_keys(min_match_length),
        )

    def max_bits(self, left_counts: np.ndarray, right_counts: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between matching lines' sketches, or -1 if the word counts rule out a match."""
        max_edits = self._max_edits(left_counts, right_counts)
        length_diff = np.abs(left_counts - right_counts)
        return np.where(length_diff <= max_edits, 2 * max_edits - length_diff, -1)

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each pair of lines meets the edit similarity threshold."""
        left_words = tokenize_normalised_lines(left)
        right_words = tokenize_normalised_lines(right)
        left_hashes = left_words.hashes()
        right_hashes = right_words.hashes()
        max_edits = self._max_edits(left_words.counts(), right_words.counts())
        min_len = np.minimum(left_words.counts(), right_words.counts())
        # Get an upper bound on the edit distance by substituting words from both ends, with one optimally placed gap.
        # The exact distance is only needed where this bound exceeds the limit.
        prefix_diffs, suffix_diffs = (
            (
                left_hashes[concat_ranges(left_starts, min_len)]
                != right_hashes[concat_ranges(right_starts, min_len)]
            ).astype(np.int64)
            for left_starts, right_starts in (
                (left_words.offsets[:-1], right_words.offsets[:-1]),
                (left_words.offsets[1:] - min_len, right_words.offsets[1:] - min_len),
            )
        )
        offsets = lengths_to_offsets(min_len)
        cumulative_delta = lengths_to_offsets(prefix_diffs - suffix_diffs)
        min_delta = reduce_lists(
            np.minimum,
            cumulative_delta[1:] - np.repeat(cumulative_delta[offsets[:-1]], min_len),
            offsets,
        )
        edits = (
            reduce_lists(np.add, suffix_diffs, offsets)
            + np.minimum(min_delta, 0)
            + abs(left_words.counts() - right_words.counts())
        )
        for pair_idx in np.flatnonzero(edits > max_edits):
            left_line = left_hashes[
                left_words.offsets[pair_idx] : left_words.offsets[pair_idx + 1]
            ]
            right_line = right_hashes[
                right_words.offsets[pair_idx] : right_words.offsets[pair_idx + 1]
            ]
            edits[pair_idx] = edit_distance(left_line.tolist(), right_line.tolist())
        return edits <= max_edits

    @property
    def _phrase_words(self) -> int:
        """The n-gram size: four, or smaller if the allowed edits could change every n-gram of that size."""
        return next(
            (
                ngram_size
                for ngram_size in (4, 3, 2)
                if ngram_size * (1 - self.min_similarity) < 1 - 1e-6
            ),
            1,
        )

    def _max_edits(
        self, left_counts: np.ndarray, right_counts: np.ndarray
    ) -> np.ndarray:
        return self._edit_share(np.maximum(left_counts, right_counts))

    def _edit_share(self, counts: np.ndarray) -> np.ndarray:
        return np.floor(counts * (1 - self.min_similarity) + 1e-9).astype(np.int64)

    def _spoilt(self, counts: np.ndarray) -> np.ndarray:
        return self._edit_share(counts * self._phrase_words)

    def _key_counts(self, counts: np.ndarray) -> np.ndarray:
        """Return the key count per line: more than edits can change, or 0 if even the longest match allows no edits."""
        n_keys = np.minimum(
            self._spoilt(counts) + 1 + _count_extra_keys(counts), counts
        )
        return np.where(self._edit_share(counts / self.min_similarity) > 0, n_keys, 0)

    def _ranked_phrases(
        self, words: TokenizedTexts, rank_table: np.ndarray
    ) -> np.ndarray:
        """Return one n-gram per word, sorted by line and then rarest first. Line padding counts as a very common word."""
        ngram_size = self._phrase_words
        hashes = words.hashes()
        line_idx = list_parent_indices(words.offsets)
        padding = ngram_size // 2
        word_idx = np.arange(padding, len(hashes) + padding) + padding * line_idx
        padded_len = len(hashes) + padding * len(words.offsets)
        padded_hashes = np.zeros(padded_len, np.uint64)
        padded_ranks = np.full(padded_len, _MAX_WORD_RANK, np.uint8)
        padded_hashes[word_idx], padded_ranks[word_idx] = (
            hashes,
            rank_table[_rank_slots(hashes)],
        )
        ngrams = mix64(hash_word_windows(padded_hashes, ngram_size)) >> (
            64 - _HASH_BITS
        )
        ngram_ranks = sum(
            padded_ranks[shift:][: len(ngrams)] for shift in range(ngram_size)
        )
        ngrams |= ngram_ranks.astype(np.uint64) << _HASH_BITS
        line_tags = line_idx.view(np.uint64) << (_RANK_BITS + _HASH_BITS)
        sorted_ngrams = np.sort(line_tags | ngrams[word_idx - padding])
        # Number repeated n-grams within a line so that each occurrence is a distinct key.
        return (sorted_ngrams ^ line_tags) + _occurrence_ranks(sorted_ngrams)
