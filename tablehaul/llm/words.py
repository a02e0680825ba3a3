"""Vectorized tokenization and hashing of text columns, operating on UTF-8 bytes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablehaul.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

SPACE_BYTE = 0x20

# Byte translation tables for tokenization. Both lowercase A-Z and map every delimiter to a space.
# WHITESPACE_TRANSLATION splits on ASCII whitespace; PUNCTUATION_TRANSLATION on all non-alphanumeric ASCII.
WHITESPACE_TRANSLATION = bytes(
    SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()

_CHUNK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slice a column into chunks sized for the CPU cache, without splitting individual texts."""
    return slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, _CHUNK_BYTES
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` in chunks. The first input column must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[chunk] for column in columns))
                for chunk in iter_text_chunks(columns[0])
            ]
        )

    return arrow_udf(apply, return_type)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    blocks = sliding_uint64_windows(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    multi_block_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[multi_block_idx] - 1) // 8
    substring_idx = np.repeat(multi_block_idx, counts)
    offsets = concat_ranges(1, counts) * 8
    tail_blocks = (
        blocks[starts[substring_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[substring_idx] - offsets, 8)]
    )
    hashes[multi_block_idx] += np.add.reduceat(
        mix64(tail_blocks - offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(counts)[:-1],
    )
    return hashes


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of ``width`` bytes."""
    count = max(len(data) - width + 1, 0)
    block_hashes = mix64(sliding_uint64_windows(data) & _LOW_BYTE_MASKS[min(width, 8)])
    hashes = block_hashes[:count].copy()
    for offset in range(8, width, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += block_hashes[min(offset, width - 8) :][:count]
    return hashes


def hash_word_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash for each full sliding window of ``width`` words."""
    count = max(len(word_hashes) - width + 1, 0)
    window_hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += word_hashes[offset:][:count]
    return window_hashes


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with each word's range in the translated bytes and each text's offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_substrings(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Tokenize texts using ``WHITESPACE_TRANSLATION`` or ``PUNCTUATION_TRANSLATION``. Nulls produce no words."""
    raw, byte_offsets = get_text_buffers(texts)
    data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
    in_word = data != SPACE_BYTE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return TokenizedTexts(
        data,
        starts,
        inclusive_ends + 1 - starts,
        np.searchsorted(starts, byte_offsets),
        byte_offsets,
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(split_words(texts, WHITESPACE_TRANSLATION).counts()),
        "long",
    )(text)
