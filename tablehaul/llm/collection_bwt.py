"""External-memory suffix sorting for a string collection, column by column, using sequential I/O.

Implements the BCR algorithm (Bauer, Cox and Rosone 2013) with the longest common prefix (LCP) extension of Cox et al.
(2016). Pass ``j`` inserts every string's suffix of length ``j``. It scans the previous pass's file once, writes the
next one, and computes the insert positions for the following pass. Besides the strings, memory holds one block of
the file and a few integers per string. Both files are anonymous temporary files, deleted when the call ends.
"""

import io
import tempfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

MAX_LENGTH = 254

# One entry per suffix, in sorted order: the preceding symbol (the Burrows-Wheeler transform, BWT), the LCP length
# with the previous suffix, and the suffix's start offset in the collection.
ENTRY_DTYPE = np.dtype(
    {
        "names": ["symbol", "lcp", "start"],
        "formats": ["u1", "u1", "u4"],
        "offsets": [0, 1, 4],
    }
)
# Sentinel that precedes each string. This byte never occurs in UTF-8.
STRING_START = 0xFF

_NO_BOUND = 0xFF


class _PassUpdates(NamedTuple):
    """Updates for one pass, sorted by output row: the LCP to set and the index of the string to insert (-1 if none)."""

    rows: np.ndarray
    lcps: np.ndarray
    strings: np.ndarray


def iter_sorted_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    temp_dir: str | None,
    block_entries: int = 1 << 16,
) -> Iterator[np.ndarray]:
    """Yield blocks of ``ENTRY_DTYPE`` records for all suffixes in sorted order, breaking ties by string index.

    Empty suffixes sort first, and an LCP never extends past the end of a string. Temporary files are created in
    ``temp_dir``, or kept in memory if it is not set.
    """
    lengths = np.diff(offsets)
    num_strings = len(offsets) - 1
    if lengths.max(initial=0) > MAX_LENGTH:
        raise ValueError(f"strings may have at most {MAX_LENGTH} bytes")
    symbols = np.append(np.minimum(data, STRING_START - 1), np.uint8(STRING_START))
    updates = _PassUpdates(
        np.arange(num_strings), np.zeros(num_strings, np.uint8), np.arange(num_strings)
    )
    num_entries = 0
    with _open_temp_file(temp_dir) as in_file, _open_temp_file(temp_dir) as out_file:
        for suffix_len in range(lengths.max(initial=0) + 1):
            strings = updates.strings[updates.strings >= 0]
            entries, starts = (
                np.zeros(len(strings), ENTRY_DTYPE),
                offsets[strings + 1] - suffix_len,
            )
            entries["start"], entries["symbol"] = (
                starts,
                symbols[np.where(lengths[strings] > suffix_len, starts - 1, -1)],
            )
            num_entries += len(strings)
            ranker = _SuffixRanker()
            in_file.seek(0)
            out_file.seek(0)
            for block, inserted_rows, inserted_strings in _merge_updates(
                in_file, updates, entries, num_entries, block_entries
            ):
                out_file.write(block.view(np.uint64))
                ranker.read(block, inserted_rows, inserted_strings)
            updates, in_file, out_file = ranker.changes(num_strings), out_file, in_file
        in_file.seek(0)
        for start in range(0, num_entries, block_entries):
            yield np.frombuffer(
                in_file.read(
                    min(block_entries, num_entries - start) * ENTRY_DTYPE.itemsize
                ),
                ENTRY_DTYPE,
            )


def _open_temp_file(temp_dir: str | None) -> BinaryIO:
    return tempfile.TemporaryFile(dir=temp_dir) if temp_dir else io.BytesIO()


def _merge_updates(
    in_file: BinaryIO,
    updates: _PassUpdates,
    entries: np.ndarray,
    num_entries: int,
    block_entries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge updates with the previous pass's file, yielding each block with its inserted rows and their string indices."""
    num_inserted = 0
    for start in range(0, num_entries, block_entries):
        block = np.empty(min(block_entries, num_entries - start), np.uint64)
        update_slice = slice(
            *np.searchsorted(updates.rows, [start, start + len(block)])
        )
        rows = updates.rows[update_slice] - start
        strings = updates.strings[update_slice]
        inserted_rows = rows[strings >= 0]
        is_existing = np.ones(len(block), bool)
        is_existing[inserted_rows] = False
        block[is_existing] = np.frombuffer(
            in_file.read((len(block) - len(inserted_rows)) * ENTRY_DTYPE.itemsize),
            np.uint64,
        )
        block[inserted_rows] = entries[
            num_inserted : num_inserted + len(inserted_rows)
        ].view(np.uint64)
        block.view(ENTRY_DTYPE)["lcp"][rows] = updates.lcps[update_slice]
        num_inserted += len(inserted_rows)
        yield block.view(ENTRY_DTYPE), inserted_rows, strings[strings >= 0]


class _SuffixRanker:
    """Computes the next pass's updates from the current pass's blocks using LF mapping.

    Prepending the n-th ``c`` in the BWT to its row's suffix gives the n-th suffix that starts with ``c``. Its LCP
    with the previous suffix is 1 plus the minimum LCP between the rows of those two occurrences of ``c``.
    The LCP must be computed for each new suffix and for its successor in sorted order.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.zeros(256, np.uint8)
        self._last_was_new = np.zeros(256, bool)
        self._found: list[tuple[np.ndarray, ...]] = [
            (np.empty(0, np.uint8), *np.empty((3, 0), np.int32))
        ]

    def read(
        self, block: np.ndarray, inserted_rows: np.ndarray, inserted_strings: np.ndarray
    ) -> None:
        symbols = np.ascontiguousarray(block["symbol"])
        lcps = np.append(block["lcp"], np.uint8(_NO_BOUND))
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        order = order[: bounds[STRING_START]]
        present_symbols = np.flatnonzero(np.diff(bounds))
        first_indices = bounds[present_symbols]
        last_indices = bounds[present_symbols + 1] - 1

        row_to_string = np.full(len(block), -1, np.int32)
        row_to_string[inserted_rows] = inserted_strings
        is_new = (row_to_string >= 0).take(order)
        follows_new = np.roll(is_new, 1)
        follows_new[first_indices] = self._last_was_new[present_symbols]
        update_indices = np.flatnonzero(is_new | follows_new)

        rows = order[update_indices]
        row_symbols = symbols[rows]
        ranks = update_indices - bounds[row_symbols]
        min_lcps = _range_minima(
            lcps, np.where(ranks > 0, order[update_indices - 1] + 1, 0), rows + 1
        )
        min_lcps = np.where(
            ranks > 0, min_lcps, np.minimum(min_lcps, self._least_since[row_symbols])
        )
        ranks += self._seen[row_symbols]
        self._found.append(
            (
                row_symbols,
                ranks,
                np.where(ranks > 0, min_lcps + 1, 0),
                row_to_string[rows],
            )
        )

        np.minimum(self._least_since, lcps.min(), out=self._least_since)
        self._least_since[present_symbols] = _range_minima(
            lcps, order[last_indices] + 1, np.full(len(last_indices), len(block))
        )
        self._last_was_new[present_symbols] = is_new[last_indices]
        self._seen[:STRING_START] += np.diff(bounds)

    def changes(self, num_empty_suffixes: int) -> _PassUpdates:
        symbols, ranks, lcps, strings = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        rows = (num_empty_suffixes + np.cumsum(self._seen) - self._seen)[
            symbols
        ] + ranks
        order = np.argsort(symbols, kind="stable")
        return _PassUpdates(rows[order], lcps[order], strings[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are reversed so that ``reduceat`` does almost no work between them."""
    return np.minimum.reduceat(values, np.stack([starts, ends], axis=1)[::-1].ravel())[
        ::2
    ][::-1]
