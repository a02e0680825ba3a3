"""Partition the byte windows of a corpus into small buckets, so that identical windows always share a bucket.

A window's anchor is the minimum hash of its shorter substrings (a minimizer), so equal windows have equal anchors.
Consecutive windows usually share an anchor; such a range is a fragment. An anchor's bucket is determined by the
document region where it first occurs. The fragments of a duplicated passage therefore map to the same bucket and
are shuffled as one contiguous run of bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablehaul.llm.arrays import (
    changes,
    from_list_array,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from tablehaul.llm.shared_keys import PostingLists, KeyBatch
from tablehaul.llm.words import hash_byte_windows, get_text_buffers, iter_text_chunks

# Sentinel bucket for hot anchors, which have too many windows for a regular bucket.
HOT_BUCKET = 0

# A fragment's position packs its first window into the high bits and its window count into the low bits.
_COUNT_BITS = 32
_NEIGHBOURHOOD_BITS = 11


def extract_fragments(batch: pa.RecordBatch, width: int) -> Iterator[KeyBatch]:
    """Yield the anchor and position of each ``text`` fragment. Each ``width``-byte window belongs to exactly one."""
    anchor_bytes = max(width // 2 - 1, min(width, 8))
    for chunk in iter_text_chunks(batch["text"]):
        data, offsets = get_text_buffers(batch["text"][chunk])
        anchors = _compute_anchors(data, width, anchor_bytes)
        starts, n_windows, text_idx = _split_window_ranges(
            changes(anchors), offsets, width
        )
        yield KeyBatch(
            anchors[starts],
            text_idx + chunk.start,
            (starts - offsets[text_idx]) << _COUNT_BITS | n_windows,
        )


def assign_buckets(holders: PostingLists, crowd_windows: int) -> np.ndarray:
    """Return each shared anchor's bucket, or ``HOT_BUCKET`` if it is hot or has more than ``crowd_windows`` windows."""
    list_starts = holders.offsets[:-1]
    counts = np.diff(holders.offsets)
    starts, n_windows = np.divmod(holders.places, 1 << _COUNT_BITS)
    first_id = np.minimum.reduceat(holders.ids, list_starts)
    first_start = np.minimum.reduceat(
        np.where(holders.ids == np.repeat(first_id, counts), starts, 1 << 32),
        list_starts,
    )
    buckets = (
        mix64(
            mix64(first_id.view(np.uint64))
            + (first_start >> _NEIGHBOURHOOD_BITS).view(np.uint64)
        ).view(np.int64)
        | 1
    )
    return np.where(
        holders.hot | (np.add.reduceat(n_windows, list_starts) > crowd_windows),
        HOT_BUCKET,
        buckets,
    )


def extract_shared_runs(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Extract the shared fragments of each text, given their positions in ``places`` and buckets in ``labels``.

    Yields batches of ``key``, ``start``, ``home`` (the bucket) and ``bytes``. Adjacent fragments in the same bucket
    are merged into one run. Hot fragments are not merged, since on their own most are exact duplicates of others.
    """
    for chunk in iter_text_chunks(batch["text"]):
        (data, offsets), (positions, position_offsets) = get_text_buffers(
            batch["text"][chunk]
        ), from_list_array(batch["places"][chunk])
        buckets = from_list_array(batch["labels"][chunk])[0]
        text_idx = list_parent_indices(position_offsets)
        starts, n_windows = np.divmod(positions, 1 << _COUNT_BITS)
        after_gap = starts != np.roll(starts + n_windows, 1)
        bounds = run_offsets(
            changes(text_idx) | changes(buckets) | (buckets == HOT_BUCKET) | after_gap
        )
        ends = (starts + n_windows)[bounds[1:] - 1] + width - 1
        starts = starts[bounds[:-1]]
        buckets = buckets[bounds[:-1]]
        text_idx = text_idx[bounds[:-1]]
        # Texts with the same id also receive each other's positions. Extra runs of a text's own bytes are harmless.
        lengths = np.maximum(np.minimum(ends, np.diff(offsets)[text_idx]) - starts, 0)
        run_bytes = to_binary_array(
            data[concat_ranges(offsets[text_idx] + starts, lengths)],
            lengths_to_offsets(lengths),
        )
        columns = {
            "key": batch["key"][chunk].take(text_idx),
            "start": starts,
            "home": buckets,
            "bytes": run_bytes,
        }
        yield pa.record_batch(columns).filter(pa.array(lengths >= width))


def chunk_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, max_chunk_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split runs into overlapping chunks that cover each window once. Return their starts, lengths and run indices.

    Chunking is content-defined, so runs that contain the same passage at different offsets share most of its chunks.
    """
    stride = max_chunk_bytes - width + 1
    hashes = hash_byte_windows(data, min(width, 8))[: len(data) - width + 1]
    starts, n_windows, run_idx = _split_window_ranges(
        hashes < 2**63 // stride, offsets, width
    )
    counts = -(-n_windows // stride)
    chunk_offsets = stride * concat_ranges(0, counts)
    lengths = (
        np.minimum(np.repeat(n_windows, counts) - chunk_offsets, stride) + width - 1
    )
    return (
        np.repeat(starts, counts) + chunk_offsets,
        lengths,
        np.repeat(run_idx, counts),
    )


def find_candidate_ranges(
    data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the range in each string that shares anchors with a string of another id.

    Only these ranges need sorting. Within a bucket, extra anchors add no shuffle cost, so anchors can be longer
    and prune more candidates.
    """
    anchors = _compute_anchors(data, width, width - width // 8)
    starts, n_windows, text_idx = _split_window_ranges(changes(anchors), offsets, width)
    order = np.argsort(anchors[starts])
    doc_ids = ids[text_idx[order]]
    bounds = run_offsets(changes(anchors[starts[order]]))
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    shared_idx = order[np.repeat(is_shared, np.diff(bounds))]
    range_starts = offsets[1:].copy()
    range_ends = offsets[:-1].copy()
    np.minimum.at(range_starts, text_idx[shared_idx], starts[shared_idx])
    np.maximum.at(
        range_ends,
        text_idx[shared_idx],
        starts[shared_idx] + n_windows[shared_idx] + width - 1,
    )
    return range_starts, np.maximum(range_ends - range_starts, 0)


def _compute_anchors(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's minimum hash over ``anchor_bytes``-byte substrings. Each step roughly doubles the span."""
    anchors = hash_byte_windows(data, anchor_bytes)
    span = 1
    while step := min(span, width - anchor_bytes + 1 - span):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step
    return anchors


def _split_window_ranges(
    is_boundary: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split each text's windows before every boundary. Return each range's start, window count and text index."""
    ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    text_bounds = np.concatenate([offsets, ends])
    is_boundary[text_bounds[text_bounds < len(is_boundary)]] = True
    bounds = run_offsets(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < ends[text_idx]
    return bounds[:-1][in_text], np.diff(bounds)[in_text], text_idx[in_text]
