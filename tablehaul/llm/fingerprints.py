"""Document fingerprints that scale with document size (FracMinHash; Irber et al. 2022).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Each shingle is therefore sampled in
all documents or in none, so sketches merge by union and can detect a short text inside a much longer one, which a
fixed-size sketch would undersample. Shingles are UTF-8 byte n-grams, so they work for any script.

Rows are sketched independently. Null text and text shorter than a shingle produce an empty sketch. So does text with
n distinct shingles, with probability (1 - fraction) ** n: about 1% for 50-byte texts with the defaults.
Two empty sketches thus say nothing about similarity, so comparisons require a ``same_text`` flag.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    try_divide,
)

from tablehaul.llm.arrays import (
    sort_and_deduplicate_lists,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from tablehaul.llm.words import hash_byte_windows, get_text_buffers, make_text_udf
from tablehaul.operators.skew import skew_aware_join

SHINGLE_BYTES = 16
SKETCH_FRACTION = 1 / 8


def scaled_sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_bytes: int = SHINGLE_BYTES,
) -> Column:
    """Return the full text's sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    threshold = np.uint64(fraction * 2**63)

    def sketch(texts: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(texts)
        hashes = hash_byte_windows(data, shingle_bytes) >> 1
        positions = np.flatnonzero(hashes < threshold)
        positions = positions[
            positions + shingle_bytes
            <= offsets[np.searchsorted(offsets, positions, "right")]
        ]
        return to_list_array(
            *sort_and_deduplicate_lists(
                hashes[positions], np.searchsorted(positions, offsets)
            )
        )

    return make_text_udf(sketch, "array<long>")(text)


def fingerprint_documents(
    docs: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_bytes: int = SHINGLE_BYTES,
) -> DataFrame:
    """Return doc_id, ``sketch`` and ``shingles`` (the estimated distinct shingle count) for each row of ``docs``."""
    sketches = docs.select(
        "doc_id", scaled_sketch("text", fraction, shingle_bytes).alias("sketch")
    )
    return sketches.withColumn("shingles", size("sketch") / fraction)


def estimate_containment(query: Column, reference: Column, same_text: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``. An empty query gives 1 if ``same_text``, else 0."""
    intersection_size = size(array_intersect(query, reference))
    return coalesce(
        try_divide(intersection_size, size(query)), same_text.cast("double"), lit(0.0)
    )


def estimate_jaccard(left: Column, right: Column, same_text: Column) -> Column:
    """Estimate the Jaccard similarity of the shingle sets. Two empty sketches give 1 if ``same_text``, else 0."""
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(
        try_divide(intersection_size, union_size), same_text.cast("double"), lit(0.0)
    )


def sketch_union(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge the sketches in each group, returning one row per ``hash`` because a merged sketch is unbounded."""
    return sketches.select(*group_cols, explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each doc_id's containment in a ``corpus`` built by ``merge_sketches``, or null for an empty sketch."""
    doc_hashes = sketches.select(
        "doc_id", explode_outer("sketch").alias("hash")
    ).distinct()
    corpus_hashes = corpus.select("hash", lit(True).alias("known")).distinct()
    containment = try_divide(count("known"), count("hash"))
    return (
        skew_aware_join(doc_hashes, corpus_hashes, ["hash"], ["doc_id"])
        .groupBy("doc_id")
        .agg(containment.alias("containment"))
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""

    def encode_hex(sketches: pa.Array) -> pa.Array:
        hashes, offsets = from_list_array(sketches)
        return to_binary_array(
            hashes.astype(">i8").tobytes().hex().encode(), offsets * 16
        ).cast(pa.string())

    return arrow_udf(encode_hex, "string")(sketch)
