"""SimHash fingerprints of lines (Charikar 2002). They only estimate similarity; ``line_similarity`` verifies it.

Each bit is a majority vote over a line's distinct words. In a short line, one changed word would flip too many
bits for any block to still match. The projections are therefore sparse: each block uses its own half of the
vocabulary, so a changed word leaves about a quarter of the blocks unchanged, regardless of line length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablehaul.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    generate_seeds,
)
from tablehaul.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, split_words

BLOCK_BITS = 32

_FEATURE_BITS = 40
# Features per panel: the largest value a 4-bit counter can hold.
_PANEL_SIZE = 15
_WORDS_PER_BATCH = 1 << 13
# A block with fewer features falls back to all words; otherwise a few common words would make many lines collide.
_MIN_FEATURES = 4


def normalised_words(lines: pa.Array) -> TokenizedTexts:
    """Tokenize each line into lowercase words, dropping whitespace and ASCII punctuation."""
    return split_words(pc.utf8_lower(lines), PUNCTUATION_TRANSLATION)


@dataclass(frozen=True)
class LineSimHash:
    """Computes SimHash fingerprints made up of ``blocks`` 32-bit blocks.

    By the pigeonhole principle, fingerprints with a Hamming distance below ``blocks`` always share a block.
    Near-duplicates with several changed words are further apart and often share none.
    """

    blocks: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.blocks not in range(2, 33, 2):
            raise ValueError("blocks must be an even number from 2 to 32")

    def sign(self, lines: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the indices, word counts, order-sensitive hashes and fingerprints of the lines that have words."""
        words = normalised_words(lines)
        line_indices = np.flatnonzero(words.counts())
        counts = words.counts()[line_indices]
        hashes = words.hashes()
        offsets = lengths_to_offsets(counts)
        sequence_hashes = reduce_lists(
            np.add,
            mix64(hashes + concat_ranges(0, counts).view(np.uint64) * GOLDEN_RATIO_64),
            offsets,
        )
        features, offsets = _extract_features(hashes, offsets)
        multipliers = generate_seeds(self.blocks, self.seed).astype(np.uint32) | 1
        sizes = np.diff(offsets)
        fingerprints = np.empty((len(line_indices), self.blocks // 2), np.uint64)
        for chunk in slice_by_size(sizes + _PANEL_SIZE, _WORDS_PER_BATCH):
            chunk_features = features[offsets[chunk.start] : offsets[chunk.stop]]
            fingerprints[chunk] = _compute_fingerprints(
                chunk_features, sizes[chunk], multipliers
            )
        return line_indices, counts, sequence_hashes.view(np.int64), fingerprints


def _extract_features(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each line's word hashes. Counting repeats would let common words make all long lines similar."""
    tagged_hashes = np.sort(
        list_parent_indices(offsets).view(np.uint64) << _FEATURE_BITS
        | hashes >> (64 - _FEATURE_BITS)
    )
    unique_indices = np.flatnonzero(changes(tagged_hashes))
    return tagged_hashes[unique_indices] & ((1 << _FEATURE_BITS) - 1), np.searchsorted(
        unique_indices, offsets
    )


def _compute_fingerprints(
    features: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each line's fingerprint: one block per multiplier, packed two per 64-bit integer.

    Features are grouped into zero-padded panels of 15, and arrays are indexed by (slot, block, panel).
    """
    panel_offsets = lengths_to_offsets(-(-sizes // _PANEL_SIZE))
    padded_hashes = np.zeros(panel_offsets[-1] * _PANEL_SIZE, np.uint64)
    padded_hashes[concat_ranges(panel_offsets[:-1] * _PANEL_SIZE, sizes)] = mix64(
        features
    )
    word_hashes, block_masks = np.ascontiguousarray(
        padded_hashes.view(np.uint32).reshape(-1, 1, _PANEL_SIZE, 2).T
    )

    is_active = block_masks >> np.arange(len(multipliers), dtype=np.uint32)[:, None]
    is_active &= 1
    feature_counts = np.add.reduceat(
        is_active.sum(axis=0, dtype=np.uint32),
        panel_offsets[:-1],
        axis=1,
        dtype=np.uint32,
    )
    use_all_features = feature_counts < _MIN_FEATURES
    is_active |= np.repeat(
        use_all_features.astype(np.uint32), np.diff(panel_offsets), axis=1
    )
    block_hashes = word_hashes * multipliers[:, None]
    block_hashes *= is_active
    return _bitwise_majority(
        block_hashes,
        panel_offsets[:-1],
        np.where(use_all_features, sizes, feature_counts).T,
    )


def _bitwise_majority(
    hashes: np.ndarray, panel_starts: np.ndarray, feature_counts: np.ndarray
) -> np.ndarray:
    """Return the bitwise majority of the hashes for each line and block, breaking ties by rehashing the largest.

    Bits are counted in parallel in lanes of one integer (SWAR): four bits wide within a panel, wider across panels.
    """
    lane_dtype = np.min_scalar_type(2 * feature_counts.max() + 1)
    max_hashes = np.maximum.reduceat(hashes.max(axis=0), panel_starts, axis=1)
    tie_breakers = np.ascontiguousarray(
        max_hashes.T * GOLDEN_RATIO_64.astype(np.uint32)
    ).view(np.uint8)
    thresholds = np.repeat(feature_counts.astype(lane_dtype), BLOCK_BITS // 8, axis=1)
    majority_bits = np.zeros(thresholds.shape, np.uint8)
    masked_bits = np.empty_like(hashes)
    for low_bit in range(4):
        np.right_shift(hashes, low_bit, out=masked_bits)
        masked_bits &= 0x11111111
        nibbles = np.ascontiguousarray(masked_bits.sum(axis=0, dtype=np.uint32).T).view(
            np.uint8
        )
        for bit, counts in ((low_bit, nibbles & 15), (low_bit + 4, nibbles >> 4)):
            totals = np.add.reduceat(
                counts.astype(lane_dtype).view(np.uint64), panel_starts
            ).view(lane_dtype)
            majority_bits |= (2 * totals + (tie_breakers >> bit & 1) > thresholds).view(
                np.uint8
            ) << bit
    return majority_bits.view(np.uint64)
