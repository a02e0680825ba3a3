"""Find the hash keys shared by multiple rows in a very large key set.

Deduplication generates dozens or hundreds of keys per document, and nearly all are unique. One Spark row per key
would cost more than the texts themselves, so keys are shuffled as arrays: each task hash-partitions its keys into
cells (logical sub-partitions) and emits one row per cell. Hot keys are detected up front and salted across all cells.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tablehaul.llm.arrays import (
    changes,
    from_list_array,
    list_parent_indices,
    mix64,
    concat_ranges,
    reduce_lists,
    run_offsets,
    to_binary_array,
    to_list_array,
    rebatch_by_key,
)
from tablehaul.llm.frames import get_shuffle_partitions
from tablehaul.llm.words import get_text_buffers

_SAMPLE_FRACTION = 1 / 128
_HOT_KEY_SAMPLE_THRESHOLD = 12
_MAX_HOT_KEYS = 1 << 18
_MIN_KEYS_PER_TASK = 1 << 14
_KEYS_PER_CELL = 1 << 19
_KEYS_PER_BATCH = 1 << 20
# A task that reads only two numeric columns can handle the rows of this many regular tasks.
_COALESCE_FACTOR = 16

# Each key is shuffled as a checksum: a hot-key flag bit plus 31 bits that identify it within its cell. The low id bits
# are delta-encoded, and the deltas' high bytes, nearly all zero, are stored separately so that they compress well. The
# high id bits are sent once per group of keys.
_CHECK_BITS, _ID_BITS = 32, 16
_HOT_KEY_FLAG = 1 << (_CHECK_BITS - 1)
_ID_MASK = (1 << _ID_BITS) - 1
_FILTER_BITS = 23
_HOT_FILTER_BITS = 18
_PACKED_SCHEMA = (
    "cell int, first_id long, checks binary, low_steps binary, high_steps binary"
)
# A label stores the log of its bucket's size above the hash bits, so labels sort from rare to frequent. When shuffled
# back to a row, it is packed into 64 bits with the low _SEAT_BITS of the row's id; the high id bits identify the cell.
_SEAT_BITS = 13
_LABEL_BITS = 51
_LABEL_HASH_BITS = 43
_MAX_LABEL = (1 << _LABEL_BITS) - 1


class KeyBatch(NamedTuple):
    """A chunk of a batch's 64-bit keys, each with its row index in the batch and its position within that row."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class PostingLists(NamedTuple):
    """Shared keys with the ids and positions where they occur; ``offsets`` delimits each key's postings.

    The posting list of a ``hot`` key is partial.
    """

    keys: np.ndarray
    hot: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


class Sample(NamedTuple):
    """A random sample of rows and its sampling fraction."""

    rows: DataFrame
    share: float


KeyExtractor = Callable[[pa.RecordBatch], Iterable[KeyBatch]]
Producer = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]]


def find_shared_keys(
    df: DataFrame,
    extract_keys: KeyExtractor,
    label_fn: Callable[[PostingLists], np.ndarray] = lambda postings: postings.keys,
) -> DataFrame:
    """Return the positions (``places``, ascending) and ``labels`` of the keys each ``id`` shares with another id.

    All occurrences of a key get the same label, by default the key itself. There are no false negatives. A hot key
    is reported even if all of its rows have the same id.
    """
    hot_keys, estimated_key_count = _sample_keys(Sample(df, 1), extract_keys)
    hot_keys_bc = df.sparkSession.sparkContext.broadcast(pd.Index(hot_keys))

    def route_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for keys, row_indices, positions in extract_keys(batch):
                keys = keys.view(np.int64)
                ids = np.asarray(batch["id"])[row_indices]
                yield keys + ids * (
                    hot_keys_bc.value.get_indexer(keys) >= 0
                ), keys, ids, positions

    def route_by_id(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for keys, ids, positions in _iter_cell_columns(batches):
            postings = _build_posting_lists(keys, ids, positions, hot_keys_bc.value)
            yield postings.ids, postings.ids, postings.places, np.repeat(
                label_fn(postings), np.diff(postings.offsets)
            )

    def aggregate_by_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, positions, labels in _iter_cell_columns(batches):
            order = np.lexsort([positions, ids])
            offsets = run_offsets(changes(ids[order]))
            list_columns = to_list_array(positions[order], offsets), to_list_array(
                labels[order], offsets
            )
            yield pa.record_batch(
                [ids[order][offsets[:-1]], *list_columns], ["id", "places", "labels"]
            )

    shuffled_df = _shuffle(
        _shuffle(df, route_by_key, estimated_key_count),
        route_by_id,
        estimated_key_count,
    )
    return shuffled_df.mapInArrow(
        aggregate_by_id, "id long, places array<long>, labels array<long>"
    )


def assign_key_buckets(
    df: DataFrame, extract_keys: KeyExtractor, sample: Sample | None = None
) -> DataFrame:
    """Assign bucket ``labels`` to ids so that two rows share a bucket if their key overlap meets both ``needed`` counts.

    Such rows collide on their rarest common key (prefix filtering). Each row therefore skips the buckets of its
    ``needed`` - 1 most frequent keys, and a row with no other shared keys is omitted.

    When ids are mostly consecutive, this shuffles less than half as many bytes as ``find_shared_keys``. The trade-off
    is occasional hash collisions between different keys, so the members of a bucket are only candidates.
    Passing a materialized ``sample`` saves one scan of the input.
    """
    hot_keys, estimated_key_count = _sample_keys(sample or Sample(df, 1), extract_keys)
    hot_keys_bc = df.sparkSession.sparkContext.broadcast(pd.Index(hot_keys))
    num_partitions, num_cells = _plan_partitions(df, estimated_key_count)

    def encode_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_filter = np.zeros(1 << _HOT_FILTER_BITS, bool)
        hot_filter[hot_keys_bc.value.to_numpy() & (len(hot_filter) - 1)] = True
        for first_id, runs in groupby(_split_by_id_range(batches), itemgetter(0)):
            chunks = (
                _pack_keys(run, keys, hot_keys_bc.value, hot_filter, num_cells)
                for _, run in runs
                for keys in extract_keys(run)
            )
            for key_cells, checksums, low_ids in _coalesce_batches(chunks):
                order, offsets, cell_ids = _group_by_cell(key_cells)
                deltas = np.diff(low_ids := low_ids[order], prepend=low_ids[:1])
                deltas[offsets[:-1]] = low_ids[offsets[:-1]]
                fields = (
                    checksums[order],
                    deltas.astype(np.uint8),
                    (deltas >> 8).astype(np.uint8),
                )
                columns = [
                    cell_ids,
                    np.full(len(cell_ids), first_id),
                    *(_as_bytes(field, offsets) for field in fields),
                ]
                yield pa.record_batch(
                    columns, ["cell", "first_id", "checks", "low_steps", "high_steps"]
                )

    def emit_labels(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        return (
            _label_shared_keys(*_unpack_keys(cell))
            for cell in _iter_cell_batches(batches)
        )

    def emit_min_overlaps(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        return (
            (np.asarray(batch["id"]), np.asarray(batch["needed"], np.int64))
            for batch in batches
        )

    def select_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_select_rarest_labels, _iter_cell_batches(batches))

    packed_df = _repartition_by_cell(
        df.mapInArrow(encode_keys, _PACKED_SCHEMA), num_partitions
    )
    min_overlap_df = df.select("id", "needed").coalesce(
        math.ceil(num_partitions / _COALESCE_FACTOR)
    )
    entries_df = (
        _route_labels_by_id(packed_df, emit_labels)
        .union(_route_labels_by_id(min_overlap_df, emit_min_overlaps))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return entries_df.mapInArrow(select_labels, "id long, labels array<long>")


def _as_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(values, offsets * values.itemsize)


def _route_labels_by_id(df: DataFrame, producer: Producer) -> DataFrame:
    """Pack the ids and labels from ``producer`` into rows of binary ``entries``, keyed by id range (``cell``)."""

    def pack_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels in _coalesce_batches(producer(batches)):
            cell_codes, cell_ids = pd.factorize(ids >> _SEAT_BITS)
            order, offsets, _ = _group_by_cell(
                cell_codes.astype(np.min_scalar_type(len(cell_ids)))
            )
            entries = ids.view(np.uint64) << _LABEL_BITS | labels.view(np.uint64)
            yield pa.record_batch(
                [cell_ids, _as_bytes(entries[order], offsets)], ["cell", "entries"]
            )

    return df.mapInArrow(pack_by_cell, "cell long, entries binary")


def _split_by_id_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the range's first id and the rows for each run of ids that differ only in their low ``_ID_BITS``."""
    for batch in batches:
        first_ids = np.asarray(batch["id"]) & ~_ID_MASK
        for start, end in pairwise(run_offsets(changes(first_ids)).tolist()):
            yield first_ids[start], batch[start:end]


def _pack_keys(
    batch: pa.RecordBatch,
    key_batch: KeyBatch,
    hot_keys: pd.Index,
    hot_filter: np.ndarray,
    num_cells: int,
) -> tuple[np.ndarray, ...]:
    """Return each key's cell, checksum and low id bits. Hot keys are encoded by their index and salted by id."""
    ids = np.asarray(batch["id"]).view(np.uint64)
    hashes = mix64(key_batch.keys.view(np.uint64))
    checksums = hashes.astype(np.uint32) & (_HOT_KEY_FLAG - 1)
    keys = key_batch.keys.view(np.int64)
    hot_indices = np.flatnonzero(hot_filter.take(keys & (len(hot_filter) - 1)))
    hot_codes = hot_keys.get_indexer(keys[hot_indices])
    hot_indices = hot_indices[hot_codes >= 0]
    checksums[hot_indices], hashes[hot_indices] = _HOT_KEY_FLAG + hot_codes[
        hot_codes >= 0
    ], mix64(hashes[hot_indices] + ids[key_batch.rows[hot_indices]])
    key_cells = ((hashes >> 32) * num_cells >> 32).astype(np.min_scalar_type(num_cells))
    return key_cells, checksums, ids.astype(np.uint16)[key_batch.rows]


def _unpack_keys(cell: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a cell into sorted key checksums and their ids, prefiltering most keys that occur only once."""
    (low_deltas, offsets), (high_deltas, _) = get_text_buffers(
        cell["low_steps"]
    ), get_text_buffers(cell["high_steps"])
    checksums = get_text_buffers(cell["checks"])[0].view(np.uint32)
    shift = _CHECK_BITS - _FILTER_BITS
    sorted_checksums = np.sort(checksums)
    shared_filter = np.zeros(1 << _FILTER_BITS, bool)
    shared_filter[
        sorted_checksums[
            ~changes(sorted_checksums) | (sorted_checksums >= _HOT_KEY_FLAG)
        ]
        >> shift
    ] = True
    candidates = np.flatnonzero(shared_filter[checksums >> shift])
    row_indices = list_parent_indices(np.searchsorted(candidates, offsets))
    prefix_sums = np.zeros(len(checksums) + 1, np.uint16)
    np.cumsum(
        high_deltas.astype(np.uint16) << 8 | low_deltas,
        dtype=np.uint16,
        out=prefix_sums[1:],
    )
    ids = np.asarray(cell["first_id"])[row_indices] | (
        prefix_sums[candidates + 1] - prefix_sums[offsets[row_indices]]
    )
    order = np.argsort(checksums := checksums[candidates])
    return checksums[order], ids[order]


def _label_shared_keys(
    checksums: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and bucket label for each occurrence of a shared key. ``checksums`` must be sorted.

    Keys that occur in the same set of rows get the same label, so near-duplicates collide once instead of per key.
    """
    offsets = run_offsets(changes(checksums))
    sizes = np.diff(offsets)
    hot_codes = checksums[offsets[:-1]].astype(np.int64) - _HOT_KEY_FLAG
    member_hashes = reduce_lists(np.add, mix64(ids.view(np.uint64) + 1), offsets) >> (
        64 - _LABEL_HASH_BITS
    )
    labels = (4 * np.log2(sizes)).astype(
        np.int64
    ) << _LABEL_HASH_BITS | member_hashes.view(np.int64)
    labels[hot_codes >= 0] = _MAX_LABEL - hot_codes[hot_codes >= 0]
    is_shared = (hot_codes >= 0) | (sizes > 1)
    return ids[np.repeat(is_shared, sizes)], np.repeat(
        labels[is_shared], sizes[is_shared]
    )


def _select_rarest_labels(cell: pa.RecordBatch) -> pa.RecordBatch:
    """Prefix-filter each id's labels. Each id has one extra entry, its ``needed`` count, which sorts first."""
    entries = np.sort(get_text_buffers(cell["entries"])[0].view(np.uint64))
    low_ids = (entries >> _LABEL_BITS).view(np.int64)
    labels = (entries & _MAX_LABEL).view(np.int64)
    offsets = run_offsets(changes(low_ids))
    prefix_lengths = np.diff(offsets) - labels[offsets[:-1]]
    starts = offsets[:-1][prefix_lengths > 0]
    selected = concat_ranges(starts + 1, prefix_lengths[prefix_lengths > 0])
    selected = selected[changes(entries[selected])]
    ids = cell["cell"][0].as_py() << _SEAT_BITS | low_ids[starts]
    return pa.record_batch(
        [ids, to_list_array(labels[selected], run_offsets(changes(low_ids[selected])))],
        ["id", "labels"],
    )


def _sample_keys(
    sample: Sample, extract_keys: KeyExtractor
) -> tuple[np.ndarray, float]:
    """Estimate the hot keys and total key count from a sample. Errors affect performance but never drop keys."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, row_indices, _ in extract_keys(batch):
                deduped_keys = pd.DataFrame(
                    {"key": keys.view(np.int64), "row": row_indices}
                ).drop_duplicates()["key"]
                yield pa.record_batch(
                    {
                        "key": deduped_keys.to_numpy(),
                        "count": np.ones(len(deduped_keys), np.int64),
                    }
                )
                yield pa.record_batch(
                    {"key": pa.nulls(1, pa.int64()), "count": [len(keys)]}
                )

    sampled_keys_df = sample.rows.sample(
        _SAMPLE_FRACTION / sample.share, seed=0
    ).mapInArrow(count_keys, "key long, count long")
    counts_df = (
        sampled_keys_df.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    top_keys = counts_df.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).toArrow()
    return (
        np.asarray(top_keys["key"].drop_null(), np.int64),
        max(top_keys["count"].to_pylist(), default=0) / _SAMPLE_FRACTION,
    )


def _build_posting_lists(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray, hot_keys: pd.Index
) -> PostingLists:
    order = np.argsort(keys)
    offsets = run_offsets(changes(keys[order]))
    min_ids, max_ids = (
        ufunc.reduceat(ids[order], offsets[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_hot = hot_keys.get_indexer(keys[order[offsets[:-1]]]) >= 0
    is_shared = is_hot | (min_ids != max_ids)
    order = order[np.repeat(is_shared, np.diff(offsets))]
    offsets = run_offsets(changes(keys[order]))
    return PostingLists(
        keys[order[offsets[:-1]]],
        is_hot[is_shared],
        ids[order],
        positions[order],
        offsets,
    )


def _plan_partitions(df: DataFrame, estimated_key_count: float) -> tuple[int, int]:
    """Return the number of partitions and cells for the estimated key count.

    Every partition gets the same number of cells, and no more than memory requires: fewer cells mean longer arrays.
    """
    target_partitions = max(
        math.ceil(estimated_key_count / _MIN_KEYS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(df))
    return num_partitions, num_partitions * max(
        math.ceil(estimated_key_count / num_partitions / _KEYS_PER_CELL), 1
    )


def _coalesce_batches(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small chunks column by column into batches large enough to partition efficiently."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= _KEYS_PER_BATCH:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _group_by_cell(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order that groups entries by cell, the group offsets, and each group's cell id."""
    order = np.argsort(cell, kind="stable")
    offsets = run_offsets(changes(cell[order]))
    return order, offsets, cell[order[offsets[:-1]]].astype(np.int32)


def _shuffle(
    df: DataFrame, producer: Producer, estimated_key_count: float
) -> DataFrame:
    """Hash-partition the entries from ``producer``, each a partition key and three values, into cells."""
    num_partitions, num_cells = _plan_partitions(df, estimated_key_count)

    def pack_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_keys, *columns in _coalesce_batches(producer(batches)):
            order, offsets, cell_ids = _group_by_cell(
                (mix64(partition_keys.view(np.uint64)) % num_cells).astype(
                    np.min_scalar_type(num_cells)
                )
            )
            list_columns = [to_list_array(column[order], offsets) for column in columns]
            yield pa.record_batch([cell_ids, *list_columns], ["cell", "a", "b", "c"])

    return _repartition_by_cell(
        df.mapInArrow(
            pack_by_cell, "cell int, a array<long>, b array<long>, c array<long>"
        ),
        num_partitions,
    )


def _repartition_by_cell(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.repartitionById(num_partitions, "cell").sortWithinPartitions("cell")


def _iter_cell_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per cell in this partition."""
    for batch in rebatch_by_key(batches, "cell"):
        for start, end in pairwise(
            run_offsets(changes(np.asarray(batch["cell"]))).tolist()
        ):
            yield batch[start:end]


def _iter_cell_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the three flattened value columns of each cell in this partition of the ``_shuffle`` output."""
    for cell in _iter_cell_batches(batches):
        yield [from_list_array(column)[0] for column in cell.columns[1:]]
