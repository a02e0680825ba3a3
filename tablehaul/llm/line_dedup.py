"""Remove exact and near-duplicate lines across the corpus.

Texts are split on line feeds. Lines that are identical after normalisation are deduplicated before any join. The
rest are joined on their rarest n-grams, which finds every similar pair (see ``line_similarity``), verified by edit
similarity, and grouped into connected components. Only the first occurrence in each component is kept, ordered by
doc_id (nulls last) and line number.

Lines without words, such as blank lines and horizontal rules, are always kept. A null text stays null. Duplicate
rows are treated as one document and all get the same result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from tablehaul.llm.arrays import (
    from_list_array,
    list_parent_indices,
    lengths_to_offsets,
    reduce_lists,
    to_list_array,
    to_struct_array,
)
from tablehaul.llm.components import get_first_per_component
from tablehaul.llm.frames import (
    document_key,
    document_sort_key,
    join_documents,
    prefilter_by_id,
    materialize,
    materialize_temporarily,
    unwrap_documents,
    wrap_documents,
)
from tablehaul.llm.line_similarity import (
    LineSimilarity,
    compute_word_sketches,
    tokenize_normalised_lines,
    normalise_lines,
)
from tablehaul.llm.linking import MatchCriteria, link_groups
from tablehaul.llm.shared_keys import Sample, assign_key_buckets
from tablehaul.llm.words import (
    SPACE_BYTE,
    PUNCTUATION_TRANSLATION,
    get_text_buffers,
    make_text_udf,
    iter_text_chunks,
)

_SAMPLE_FRACTION = 1 / 64
_MAX_RANKED_WORDS = 1 << 17

_OCCURRENCE_SCHEMA = (
    "doc_id long, text_hash long, line int, size long, needed long, text string"
)
# Kept lines are encoded as bitmap pages: one low bit per line, with the page's first line number in the high bits.
_LINES_PER_PAGE = 32
_TRIMMED_TEXT_TYPE = "struct<text: string, n_lines: long, removed_lines: array<long>>"


def find_kept_lines(
    docs: DataFrame, method: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the document ``key`` and zero-based ``line`` number of the occurrence kept for each component."""
    pages = _group_kept_lines_by_document(docs, method).select(
        "key", explode("kept").alias("page")
    )
    set_bits = pages.withColumn(
        "bit", explode(lit(list(range(_LINES_PER_PAGE))))
    ).where("getbit(page, bit) = 1")
    return set_bits.select(
        "key",
        (shiftright("page", _LINES_PER_PAGE).cast("int") + col("bit")).alias("line"),
    )


def dedup_lines(
    docs: DataFrame, method: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, the original n_lines and ``removed_lines`` for each row of ``docs``."""
    return _trim_documents(docs.select("doc_id", "text"), method).select(
        "row.doc_id", "trimmed.*"
    )


def drop_repeated_lines(
    docs: DataFrame, method: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``text``, dropping documents that lose every line containing words."""
    rows = _trim_documents(docs, method).where(
        "kept IS NOT NULL OR size(trimmed.removed_lines) = 0"
    )
    return unwrap_documents(rows, col("trimmed.text"))


def _group_kept_lines_by_document(docs: DataFrame, method: LineSimilarity) -> DataFrame:
    """Return the ``kept`` bitmap pages per ``key``. The temporary lines table is dropped before documents are shuffled."""
    with materialize_temporarily(_get_distinct_lines(docs, method), "lines") as lines:
        candidates = _find_candidates(lines, method)
        components = link_groups(
            candidates, MatchCriteria(1, method.max_bits, method.verify)
        )
        duplicates = candidates.join(
            get_first_per_component(components, candidates, "earliest"), "id"
        ).where("first != earliest")
        positions = (
            lines.select("earliest")
            .union(duplicates.select("earliest"))
            .select("earliest.key.*", "earliest.line")
        )
        # A document's lines are spread across partitions, so partial aggregation before the shuffle would not help.
        by_page = positions.repartition("text_hash", "doc_id").groupBy(
            "text_hash",
            "doc_id",
            expr(
                f"shiftleft(bigint(line - line % {_LINES_PER_PAGE}), {_LINES_PER_PAGE}) AS start"
            ),
        )
        # Near-duplicate lines appear twice in the union, so the XOR clears their bits.
        pages = by_page.agg(
            expr(f"bit_xor(shiftleft(1L, line % {_LINES_PER_PAGE})) AS bits")
        ).where("bits != 0")
        kept = pages.groupBy("text_hash", "doc_id").agg(
            expr("collect_list(start | bits) AS kept")
        )
        return materialize(
            kept.select(struct("doc_id", "text_hash").alias("key"), "kept"),
            "kept-lines",
        )


def _get_distinct_lines(docs: DataFrame, method: LineSimilarity) -> DataFrame:
    """Return each distinct normalised line's id, text, word count, minimum shared keys (``needed``) and first occurrence."""

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, offsets = _split_lines(batch["text"])
        line_idx, sizes, normalised = normalise_lines(lines)
        doc_idx = list_parent_indices(offsets)[line_idx]
        location = (
            batch["doc_id"].take(doc_idx),
            batch["text_hash"].take(doc_idx),
            (line_idx - offsets[doc_idx]).astype(np.int32),
        )
        columns = [*location, sizes, method.fewest_shared(sizes), normalised]
        return pa.record_batch(
            columns, ["doc_id", "text_hash", "line", "size", "needed", "text"]
        )

    def deduplicate_within_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
            lines = pa.concat_batches(
                [
                    extract_occurrences(batch[chunk])
                    for chunk in iter_text_chunks(batch["text"])
                ]
            )
            yield lines.take(
                np.unique(lines["text"].dictionary_encode().indices, return_index=True)[
                    1
                ]
            )

    keyed = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    occurrences = keyed.mapInArrow(
        deduplicate_within_batches, _OCCURRENCE_SCHEMA
    ).withColumn("hash", xxhash64("text"))
    dedup_window = Window.partitionBy("hash", "text").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "line"
    )
    deduplicated = (
        occurrences.repartition("hash")
        .withColumn("before", lag("line").over(dedup_window))
        .where("before IS NULL")
    )
    lines = deduplicated.withColumn("key", struct("doc_id", "text_hash")).withColumn(
        "earliest", document_sort_key("line")
    )
    return lines.select(
        monotonically_increasing_id().alias("id"), "text", "size", "needed", "earliest"
    )


def _count_frequent_words(sample: DataFrame) -> pd.Series:
    """Count the most frequent words in a sample, indexed by hash. Sampling error affects performance, never matches."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_hashes = [
                tokenize_normalised_lines(batch["text"][chunk]).hashes()
                for chunk in iter_text_chunks(batch["text"])
            ]
            hashes = np.concatenate(chunk_hashes).view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "count"]
            )

    counts = (
        sample.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top_words = counts.orderBy(desc("count"), "word").limit(_MAX_RANKED_WORDS).toArrow()
    return pd.Series(
        np.asarray(top_words["count"], np.int64),
        np.asarray(top_words["word"], np.int64),
    )


def _find_candidates(lines: DataFrame, method: LineSimilarity) -> DataFrame:
    """Return the lines that share enough of their rarest n-grams with other lines, with their labels and sketches."""
    sampled_lines = materialize(
        lines.select("text").sample(_SAMPLE_FRACTION, seed=1).hint("rebalance"),
        "sample-lines",
    )
    counts = lines.sparkSession.sparkContext.broadcast(
        _count_frequent_words(sampled_lines)
    )
    rows = lines.select("id", "needed", "text")
    sample = Sample(sampled_lines, _SAMPLE_FRACTION)
    bucketed = materialize(
        assign_key_buckets(
            rows, lambda batch: method.keys(batch["text"], counts.value), sample
        ),
        "candidate-lines",
    )
    candidates = prefilter_by_id(lines, bucketed).join(bucketed, "id")
    sketch = make_text_udf(compute_word_sketches, "array<long>")("text").alias("sketch")
    return materialize(
        candidates.select("id", "size", sketch, "labels", "text", "earliest"),
        "candidate-texts",
    )


def _trim_documents(docs: DataFrame, method: LineSimilarity) -> DataFrame:
    kept = _group_kept_lines_by_document(docs, method)
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    trimmed = make_text_udf(_keep_lines, _TRIMMED_TEXT_TYPE).asNondeterministic()(
        "row.text", "kept"
    )
    return join_documents(wrap_documents(docs), kept, "left").withColumn(
        "trimmed", trimmed
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(
        np.asarray(pc.list_value_length(lines).fill_null(0))
    )


def _keep_lines(texts: pa.Array, kept: pa.Array) -> pa.Array:
    (lines, offsets), (pages, page_offsets) = _split_lines(texts), from_list_array(kept)
    page_idx, bit_idx = np.nonzero(pages[:, None] >> np.arange(_LINES_PER_PAGE) & 1)
    drop_mask = np.ones(len(lines), bool)
    drop_mask[
        (offsets[list_parent_indices(page_offsets)] + (pages >> _LINES_PER_PAGE))[
            page_idx
        ]
        + bit_idx
    ] = False
    data, byte_offsets = get_text_buffers(lines.filter(drop_mask))
    is_word_byte = (
        np.frombuffer(data.tobytes().translate(PUNCTUATION_TRANSLATION), np.uint8)
        != SPACE_BYTE
    )
    drop_mask[np.flatnonzero(drop_mask)] = reduce_lists(
        np.logical_or, is_word_byte, byte_offsets
    )
    removed = np.flatnonzero(drop_mask)
    removed_offsets = np.searchsorted(removed, offsets)
    remaining = pc.binary_join(
        to_list_array(lines.filter(~drop_mask), offsets - removed_offsets),
        pa.scalar("\n", lines.type),
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), remaining, None),
        n_lines=np.diff(offsets),
        removed_lines=to_list_array(
            removed - offsets[list_parent_indices(removed_offsets)], removed_offsets
        ),
    )
