"""Exact substring deduplication across documents using suffix arrays (based on Lee et al. 2022).

Texts are processed as UTF-8 bytes. A byte is removed if it lies in a window of ``min_bytes`` that also occurs in a
document with a smaller doc_id. Windows never cross document boundaries and are matched against the original input,
not the deduplicated output.

A single corpus-wide suffix array would need one pass per byte of the longest document. Windows are therefore first
partitioned into collections by anchor (see ``anchors``); those whose anchor occurs in no other document cannot be
duplicates and are pruned. Each collection is sorted column by column (see ``collection_bwt``), and suffixes whose
common prefix covers a full window are duplicates. Windows of a hot anchor are instead compared individually,
distributed across all tasks. The result is exact.

Null text is treated as empty. Rows with the same id, identical or not, are never deduplicated against each other.
A row with a null id is left unchanged and does not affect other rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from tablehaul.llm import anchors
from tablehaul.llm.arrays import (
    changes,
    from_list_array,
    list_parent_indices,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
    to_struct_array,
    rebatch_by_key,
)
from tablehaul.llm.collection_bwt import MAX_LENGTH, iter_sorted_suffixes
from tablehaul.llm.frames import (
    document_key,
    join_documents,
    materialize,
    unwrap_documents,
    wrap_documents,
)
from tablehaul.llm.shared_keys import find_shared_keys
from tablehaul.llm.words import get_text_buffers, make_text_udf
from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.scratch import scratch_folder

MIN_BYTES = 50
HOT_WINDOW_THRESHOLD = 1 << 13

# A chunk of the maximum sortable length must still contain many windows.
_MAX_WINDOW_BYTES = 200
_COLLECTION_BYTES = 1 << 20
_SPAN_REMOVAL_TYPE = (
    "struct<n_bytes: long, spans: array<struct<start: long, end: long>>, kept: binary>"
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd_windows: int = HOT_WINDOW_THRESHOLD,
) -> DataFrame:
    """Return one row per input row: doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes.

    Spans are maximal, zero-based, end-exclusive byte ranges. An anchor with more than ``crowd_windows`` windows
    is treated as a hot key; this affects the execution plan but never the result.
    """
    return _apply_span_removal(
        docs.select("doc_id", "text"), min_bytes, crowd_windows
    ).select("row.doc_id", "cut.*")


def drop_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd_windows: int = HOT_WINDOW_THRESHOLD,
) -> DataFrame:
    """Return all rows with repeated spans removed from ``text``. Partially removed characters become U+FFFD."""
    text = when(
        col("row.text").isNotNull(), make_valid_utf8(col("cut.kept").cast("string"))
    )
    return unwrap_documents(_apply_span_removal(docs, min_bytes, crowd_windows), text)


def _apply_span_removal(docs: DataFrame, width: int, crowd_windows: int) -> DataFrame:
    if not 0 < width <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    runs = materialize(_find_shared_runs(docs, width, crowd_windows), "runs")
    # Identical runs are suffix-sorted once, for the earliest document, and removed entirely from later documents.
    agg_exprs = F.min("key.doc_id").alias("first_id"), first("bytes").alias("bytes")
    distinct_runs = (
        runs.groupBy("digest", "home")
        .agg(*agg_exprs)
        .withColumn("run", monotonically_increasing_id())
    )
    distinct_runs = materialize(distinct_runs, "distinct-runs")

    is_hot = col("home") == anchors.HOT_BUCKET
    repeats = _find_repeats_by_suffix_sort(distinct_runs.filter(~is_hot), width).union(
        _find_hot_repeats(distinct_runs.filter(is_hot), width)
    )
    repeats = materialize(
        repeats.groupBy("run").agg(collect_list(struct("from", "to")).alias("repeats")),
        "repeats",
    )
    run_repeats = distinct_runs.join(repeats, "run", "left").select(
        "digest", "home", "first_id", "repeats"
    )
    full_span = array(
        struct(lit(0).cast("long").alias("from"), col("length").alias("to"))
    )
    to_remove = when(col("key.doc_id") > col("first_id"), full_span).otherwise(
        col("repeats")
    )
    spans = skew_aware_join(
        runs, run_repeats, ["digest", "home"], ["key", "start"], "inner"
    ).select("key", "start", inline(to_remove))
    edges = flatten(
        collect_set(array(col("start") + col("from"), col("start") + col("to")))
    )
    removals = materialize(spans.groupBy("key").agg(edges.alias("edges")), "removals")
    removal_result = make_text_udf(_remove_spans, _SPAN_REMOVAL_TYPE)(
        "row.text", "edges"
    )
    return join_documents(wrap_documents(docs), removals, "left").select(
        "row", removal_result.alias("cut")
    )


def _find_shared_runs(docs: DataFrame, width: int, crowd_windows: int) -> DataFrame:
    """Return the byte runs of each document whose anchors also occur in another document."""
    texts = docs.select(
        document_key().alias("key"), col("doc_id").cast("long").alias("id"), "text"
    ).dropna()
    bucket_fn = partial(anchors.assign_buckets, crowd_windows=crowd_windows)
    shared_anchors = materialize(
        find_shared_keys(
            texts.drop("key"),
            partial(anchors.extract_fragments, width=width),
            bucket_fn,
        ),
        "anchors",
    )
    runs = texts.join(shared_anchors, "id").mapInArrow(
        lambda batches: (
            run_batch
            for batch in batches
            for run_batch in anchors.extract_shared_runs(batch, width)
        ),
        "key struct<doc_id: long, text_hash: long>, start long, home long, bytes binary",
    )
    digest = substring(unhex(sha2("bytes", 256)), 1, 16)
    return runs.withColumns({"digest": digest, "length": length("bytes").cast("long")})


def _find_repeats_by_suffix_sort(runs: DataFrame, width: int) -> DataFrame:
    """Find spans (run, from, to) whose windows occur in an earlier document by suffix-sorting batches of buckets."""
    # Sort passes spill to the shared scratch directory if it is mounted. Object stores are too slow for so many files.
    (scratch := scratch_folder(runs.sparkSession, "suffixes")).create()
    spill_dir = (
        scratch.uri.removeprefix("file:") if scratch.uri.startswith("file:") else None
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "home"):
            bounds = run_offsets(changes(np.asarray(batch["home"])))
            for buckets in slice_by_size(
                np.diff(get_text_buffers(batch["bytes"])[1][bounds]), _COLLECTION_BYTES
            ):
                yield _search_collection(
                    batch[bounds[buckets.start] : bounds[buckets.stop]],
                    width,
                    spill_dir,
                )

    partitioned = (
        runs.select("home", "run", "first_id", "bytes")
        .repartition("home")
        .sortWithinPartitions("home")
    )
    return partitioned.mapInArrow(search_partition, "run long, from long, to long")


def _search_collection(
    runs: pa.RecordBatch, width: int, spill_dir: str | None
) -> pa.RecordBatch:
    """Find repeats in one collection, sorting runs as short, overlapping, deduplicated chunks to limit passes."""
    data, offsets = get_text_buffers(runs["bytes"])
    starts, lengths, run_idx = anchors.chunk_runs(
        data, offsets, width, min(width * 8 // 5, MAX_LENGTH)
    )
    encoded = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    chunk_idx = np.asarray(encoded.indices)
    doc_ids = np.asarray(runs["first_id"])[run_idx]
    first_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(first_ids, chunk_idx, doc_ids)

    symbols, chunk_offsets = get_text_buffers(encoded.dictionary)
    range_starts, range_lengths = anchors.find_candidate_ranges(
        symbols, chunk_offsets, first_ids, width
    )
    positions = concat_ranges(range_starts, range_lengths)
    range_offsets = lengths_to_offsets(range_lengths)
    entries = iter_sorted_suffixes(symbols[positions], range_offsets, spill_dir)
    dup_starts = positions[
        _find_duplicate_windows(entries, range_offsets, first_ids, width)
    ]
    dup_offsets = np.searchsorted(dup_starts, chunk_offsets)
    is_dup_chunk = doc_ids > first_ids[chunk_idx]
    counts = np.diff(dup_offsets)[chunk_idx] * ~is_dup_chunk
    windows = dup_starts[concat_ranges(dup_offsets[chunk_idx], counts)] + np.repeat(
        starts - chunk_offsets[chunk_idx], counts
    )
    span_starts, span_ends, run_idx = _merge_spans(
        np.append(windows, starts[is_dup_chunk]),
        np.append(windows + width, (starts + lengths)[is_dup_chunk]),
        offsets,
    )
    return pa.record_batch(
        {
            "run": runs["run"].take(run_idx),
            "from": span_starts - offsets[run_idx],
            "to": span_ends - offsets[run_idx],
        }
    )


def _find_duplicate_windows(
    entries: Iterable[np.ndarray], offsets: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions of windows that also occur in a string with a smaller doc_id."""
    blocks = [(block["start"].copy(), block["lcp"] >= width) for block in entries]
    suffixes, matches_prev = map(np.concatenate, zip(*blocks, strict=True))
    is_repeated = matches_prev | np.roll(matches_prev, -1)
    windows = suffixes[is_repeated].astype(np.int64)
    groups = run_offsets(~matches_prev[is_repeated])
    doc_ids = doc_ids[np.searchsorted(offsets, windows, "right") - 1]
    return np.sort(
        windows[
            doc_ids
            > np.repeat(np.minimum.reduceat(doc_ids, groups[:-1]), np.diff(groups))
        ]
    )


def _find_hot_repeats(runs: DataFrame, width: int) -> DataFrame:
    """Find repeated spans (run, from, to) in hot-anchor fragments, grouping by window bytes to avoid task skew."""
    starts = explode(sequence(lit(0).cast("long"), length("bytes") - width)).alias(
        "from"
    )
    window = substring("bytes", col("from") + 1, width).alias("window")
    windows = runs.select("*", starts).select("run", "first_id", "from", window)
    id_bounds = windows.groupBy("window").agg(
        F.min("first_id").alias("owner"), F.max("first_id").alias("latest")
    )
    matched = skew_aware_join(
        windows, id_bounds.filter("owner < latest"), ["window"], ["run"], "inner"
    )
    # Windows starting less than one width apart overlap, so each bin merges into a single span.
    binned = matched.filter("first_id > owner").groupBy(
        "run", floor(col("from") / width).alias("near")
    )
    return binned.agg(
        F.min("from").alias("from"), (F.max("from") + width).alias("to")
    ).drop("near")


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. Return starts, ends and text indices, sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    bounds = run_offsets(changes(text_idx) | (starts > np.roll(max_ends, 1)))
    return starts[bounds[:-1]], max_ends[bounds[1:] - 1], text_idx[bounds[:-1]]


def _remove_spans(texts: pa.Array, edges: pa.Array) -> pa.StructArray:
    """Remove spans from each text, given as alternating start and end offsets in ``edges``."""
    (data, offsets), (positions, edge_offsets) = get_text_buffers(
        texts
    ), from_list_array(edges)
    positions = positions + offsets[list_parent_indices(edge_offsets)]
    starts, ends, text_idx = _merge_spans(positions[::2], positions[1::2], offsets)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(starts, offsets)
    return to_struct_array(
        n_bytes=np.diff(offsets),
        spans=to_list_array(
            to_struct_array(
                start=starts - offsets[text_idx], end=ends - offsets[text_idx]
            ),
            span_offsets,
        ),
        kept=to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    )
