"""Comparing bit sketches inside tasks, to rule out pairs before their texts are fetched."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tablehaul.llm.arrays import (
    changes,
    from_list_array,
    list_parent_indices,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_offsets,
)

# The sides of a tile. Left members meet right ones; on a tile of the diagonal, all meet each other.
LEFT, BOTH, RIGHT = 0, 1, 2

_WORDS_PER_BATCH = 1 << 20

HammingThresholdFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Sketches:
    """A column of bit strings in 64-bit words. Their widths may differ if each divides all greater ones."""

    def __init__(self, column: pa.Array):
        values, offsets = from_list_array(column)
        self.widths = np.diff(offsets)
        self._folded = {}
        for width in np.unique(self.widths):
            wide = self.widths >= width
            parts = (
                values[np.repeat(wide, self.widths)].view(np.uint64).reshape(-1, width)
            )
            folded = np.bitwise_xor.reduceat(
                parts, lengths_to_offsets(self.widths[wide] // width)[:-1]
            )
            self._folded[width] = np.cumsum(wide) - 1, folded

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of bits in which each pair differs, once the wider is folded by XOR onto the narrower."""
        narrower = np.minimum(self.widths[left], self.widths[right])
        distances = np.empty(len(left), np.int64)
        for width, (line, folded) in self._folded.items():
            pairs = np.flatnonzero(narrower == width)
            differing = folded.take(line[left[pairs]], axis=0) ^ folded.take(
                line[right[pairs]], axis=0
            )
            distances[pairs] = np.bitwise_count(differing).sum(axis=1)
        return distances


def find_close_pairs(
    tiles: pa.RecordBatch, max_bits: HammingThresholdFn, partners: int | None
) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of different groups that meet on a tile and whose sketches are close, with the larger size.

    ``tiles`` holds whole tiles, sorted by tile and side, whose ``members`` have id, group, size and sketch. With
    ``partners``, each member names only so many of its closest, and ``more`` tells that it had others.
    """
    members = tiles["members"].flatten()
    block = np.asarray(tiles["members"].value_parent_indices())
    tile, side = (np.asarray(tiles[name])[block] for name in ("tile", "side"))
    ids, group, size = (
        np.asarray(members.field(name)) for name in ("id", "group", "size")
    )
    sketches = Sketches(members.field("sketch"))
    offsets = run_offsets(changes(tile))
    number = list_parent_indices(offsets)
    first_opposite = offsets[:-1] + np.bincount(
        number[side == LEFT], minlength=len(offsets) - 1
    )
    first = np.where(side == LEFT, first_opposite[number], np.arange(len(ids)) + 1)
    counts = np.where(side == RIGHT, 0, offsets[number + 1] - first)
    for part in slice_by_size(counts * sketches.widths, _WORDS_PER_BATCH):
        left = np.repeat(np.arange(part.start, part.stop), counts[part])
        right = concat_ranges(first[part], counts[part])
        limits = np.where(
            group[left] == group[right], -1, max_bits(size[left], size[right])
        )
        left = left[limits >= 0]
        right = right[limits >= 0]
        limits = limits[limits >= 0]
        margins = limits - sketches.distances(left, right)
        close = np.flatnonzero(margins >= 0)
        close = close[np.lexsort([-margins[close], left[close]])]
        found = np.diff(run_offsets(changes(left[close])))
        allowed = partners or len(close)
        named = concat_ranges(0, found) < allowed
        one = ids[left[close[named]]]
        other = ids[right[close[named]]]
        more = np.repeat(found > allowed, found)[named]
        larger = np.maximum(size[left[close[named]]], size[right[close[named]]])
        yield pa.record_batch(
            {
                "a": np.minimum(one, other),
                "b": np.maximum(one, other),
                "size": larger,
                "more": more,
            }
        )
