"""Detect and remove benchmark contamination in training data.

The word windows (n-grams) of the ``benchmark`` (item_id, text) are broadcast as a hash set. Every document window
is looked up in it, and hits are verified byte for byte. Words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so matching ignores ASCII case, spacing and punctuation.

Rows are evaluated independently, regardless of id. Null text has no words. Benchmark items with a null id still
match but are omitted from ``item_ids``. An empty benchmark matches nothing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tablehaul.frames import union_all
from tablehaul.llm.frames import (
    broadcast_object,
    join_documents,
    materialize,
    unwrap_documents,
    wrap_documents,
)
from tablehaul.llm.window_set import SCAN_TYPE, SPAN_TYPE, WindowSet
from tablehaul.llm.words import make_text_udf

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, matched ``spans`` and sorted ``item_ids`` (as strings) for each row of ``docs``.

    Spans are zero-based, half-open ranges of words and UTF-8 bytes. Each broadcast holds the windows of about
    ``block_bytes`` of benchmark text; a larger benchmark requires one corpus scan per block.
    """
    hit_word_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    return scanned.select(
        "row.doc_id", "n_words", hit_word_count.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark window, leaving the rest unchanged."""
    return (
        _scan_documents(docs, benchmark, window_words, block_bytes)
        .filter(size("spans") == 0)
        .select("row.*")
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all rows of ``docs`` with contaminated spans removed from ``text``."""
    text_bytes = col("row.text").cast("binary")
    starts = array_prepend(col("spans.end_byte"), lit(0).cast("long"))
    ends = array_append(col("spans.first_byte"), length(text_bytes).cast("long"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    clean_text = when(text_bytes.isNotNull(), array_join(segments, ""))
    return unwrap_documents(
        _scan_documents(docs, benchmark, window_words, block_bytes), clean_text
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return wrapped documents with n_words, spans and item_ids. Blocks before the last materialize only their hits."""
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    scanned = _scan_block(docs, last_block, window_words)
    if earlier_blocks:
        hits = [
            _scan_block_for_hits(docs, block, window_words) for block in earlier_blocks
        ]
        agg_exprs = (
            flatten(collect_set(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        )
        scanned = join_documents(
            scanned, union_all(hits).groupBy("key").agg(*agg_exprs), "left"
        )
        for name in ("spans", "item_ids"):
            scanned = scanned.withColumn(
                name, concat(name, coalesce(f"more_{name}", array()))
            )
        scanned = scanned.withColumn("spans", _merge_spans(sort_array("spans")))
    return scanned.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, increasing the block count until every multi-item block fits in ``block_bytes``."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(length("text") > 0)
        .distinct()
    )
    total_bytes = F.sum(octet_length("text"))
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_stats = (
            items.groupBy(block_id.alias("number"))
            .agg(total_bytes.alias("size"), count("*").alias("items"))
            .collect()
        )
        largest_bytes = max(
            (block.size for block in block_stats if block["items"] > 1), default=0
        )
        if largest_bytes <= block_bytes:
            return [
                items.filter(block_id == block.number) for block in block_stats
            ] or [items]
        num_blocks = math.ceil(1.25 * num_blocks * largest_bytes / block_bytes)


def _scan_block(docs: DataFrame, block: DataFrame, window_words: int) -> DataFrame:
    items = block.toArrow()
    windows = WindowSet(
        items["item_id"].combine_chunks(), items["text"].combine_chunks(), window_words
    )
    broadcast_windows = broadcast_object(docs.sparkSession, windows)
    scan_udf = make_text_udf(
        lambda texts: broadcast_windows.value.scan(texts), SCAN_TYPE
    )
    return (
        wrap_documents(docs)
        .withColumn("found", scan_udf("row.text"))
        .select("key", "row", "found.*")
    )


def _scan_block_for_hits(
    docs: DataFrame, block: DataFrame, window_words: int
) -> DataFrame:
    # Use a generator instead of a filter: predicate pushdown would run the scan UDF twice on each text.
    hit = inline(when(size("spans") > 0, array(struct("spans", "item_ids"))))
    return materialize(
        _scan_block(docs, block, window_words).select("key", hit), "benchmark-hits"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span
        for end_field in ("end_word", "end_byte"):
            merged_span = merged_span.withField(
                end_field, greatest(last_span[end_field], span[end_field])
            )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span.first_word <= last_span.end_word, extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(spans, array().cast(f"array<{SPAN_TYPE}>"), merge_span)
