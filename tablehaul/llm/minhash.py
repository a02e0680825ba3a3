"""Find near-duplicate documents using MinHash with tensored banding (Andoni and Indyk 2006).

Each document is represented by its set of word shingles. Words are split on whitespace, with A-Z lower-cased. A text
shorter than the shingle size forms a single shingle. Documents match if their Jaccard similarity meets the
threshold, and matches are grouped into connected components.

Instead of computing minhashes for every hash table, a few short half keys are computed, and each pair of them forms
one table's key: 72 minhashes give 276 tables of 6, where standard banding needs 1,656. Every candidate is verified
on the full shingle sets, so there are no false positives; ``miss_chance`` gives the false negative probability.

Null texts and texts without words never match. Duplicate rows get the same result. Null ids sort
last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    size,
)

from tablehaul.llm.arrays import (
    sort_and_deduplicate_lists,
    from_list_array,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    generate_seeds,
    to_list_array,
    to_struct_array,
)
from tablehaul.llm.components import get_first_per_component
from tablehaul.llm.frames import (
    document_key,
    document_sort_key,
    join_documents,
    materialize,
    wrap_documents,
)
from tablehaul.llm.linking import MatchCriteria, link_groups
from tablehaul.llm.shared_keys import KeyBatch, find_shared_keys
from tablehaul.llm.words import (
    WHITESPACE_TRANSLATION,
    hash_word_windows,
    split_words,
    make_text_udf,
)
from tablehaul.operators.skew import skew_aware_join

_SIGNATURE_TYPE = (
    "struct<size: long, digest: struct<low: long, high: long>, half_keys: array<long>>"
)
_SKETCH_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold, LSH parameters and MinHash operations on Arrow arrays of texts."""

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 24
    hashes_per_half: int = 3
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no table key (below 1e-6 with the defaults)."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** self.half_keys + self.half_keys * p_match * (
            1 - p_match
        ) ** (self.half_keys - 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = split_words(texts, WHITESPACE_TRANSLATION)
        counts = words.counts()
        # Zero padding between texts completes the single shingle of a short text.
        padded_offsets = lengths_to_offsets(counts + self.shingle_words)
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
        shingle_counts = np.maximum(counts - self.shingle_words + 1, counts > 0)
        shingle_hashes = hash_word_windows(hashes, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        return sort_and_deduplicate_lists(
            mix64(shingle_hashes), lengths_to_offsets(shingle_counts)
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit digest (used to deduplicate identical sets) and half keys."""
        shingles, offsets = self.shingle_sets(texts)
        shingles32 = shingles.astype(np.uint32)
        multipliers = (
            generate_seeds(self.half_keys * self.hashes_per_half, self.seed).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.stack(
            [
                reduce_lists(np.minimum, shingles32 * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        keys = generate_seeds(self.half_keys)
        for minhash_slice in np.split(minhashes, self.hashes_per_half, axis=1):
            keys = mix64(keys + minhash_slice)
        low, high = (
            reduce_lists(np.add, values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        return to_struct_array(
            size=np.diff(offsets),
            digest=to_struct_array(low=low, high=high),
            half_keys=to_list_array(
                keys.ravel(), np.arange(len(offsets)) * self.half_keys
            ),
        )

    def parity_sketches(self, texts: pa.Array) -> pa.ListArray:
        """Compute parity sketches. Each shingle flips one bit, so Hamming distance is at most the symmetric difference size."""
        shingles, offsets = self.shingle_sets(texts)
        min_bits = np.maximum(np.diff(offsets) * _SKETCH_BITS_PER_SHINGLE, 64)
        widths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
        starts = lengths_to_offsets(widths)
        doc_idx = list_parent_indices(offsets)
        flips = np.bincount(
            starts[doc_idx] + ((shingles >> 32).view(np.int64) & (widths[doc_idx] - 1)),
            minlength=starts[-1],
        )
        return to_list_array(np.packbits(flips & 1).view(np.int64), starts // 64)

    def max_difference(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets, or -1 if their sizes rule out a match."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        limits = (
            (left_sizes + right_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return np.where(np.abs(left_sizes - right_sizes) <= limits, limits, -1)

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the full shingle sets of each pair of texts meet the Jaccard similarity threshold."""
        (left_sets, left_offsets), (right_sets, right_offsets) = self.shingle_sets(
            left
        ), self.shingle_sets(right)
        left_sizes = np.diff(left_offsets)
        right_sizes = np.diff(right_offsets)
        offsets = left_offsets + right_offsets
        combined = np.empty(offsets[-1], np.uint64)
        (
            combined[concat_ranges(offsets[:-1], left_sizes)],
            combined[concat_ranges(offsets[:-1] + left_sizes, right_sizes)],
        ) = (left_sets, right_sets)
        union_sizes = np.diff(sort_and_deduplicate_lists(combined, offsets)[1])
        return 2 * union_sizes - left_sizes - right_sizes <= self.max_difference(
            left_sizes, right_sizes
        )


def find_near_duplicates(
    docs: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return key, doc_id, n_shingles, component_id (the component's smallest doc_id) and kept for each row of ``docs``."""
    signature = make_text_udf(method.signatures, _SIGNATURE_TYPE)("text").alias(
        "signature"
    )
    signatures = materialize(
        docs.select(document_key().alias("key"), signature).select(
            "key", "signature.*"
        ),
        "signatures",
    )
    earliest = F.min(document_sort_key()).alias("earliest")
    shingle_sets = (
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(earliest, first("half_keys").alias("half_keys"))
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("id", monotonically_increasing_id()), "shingle-sets"
    )

    components = link_groups(
        _find_candidates(docs, shingle_sets, method),
        MatchCriteria(2, method.max_difference, method.verify),
    )
    representatives = shingle_sets.join(
        get_first_per_component(components, shingle_sets, "earliest"), "id", "left"
    )
    assignments = skew_aware_join(
        signatures,
        representatives.select("digest", "earliest", "first"),
        ["digest"],
        ["key"],
    )
    representative_key = coalesce("first.key", "earliest.key", "key")
    return assignments.select(
        "key",
        "key.doc_id",
        col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return the row with the smallest doc_id in each component, unchanged. Duplicate rows are returned only once."""
    kept = materialize(
        find_near_duplicates(docs, method).filter("kept").groupBy("key").count(),
        "kept-documents",
    )
    rows = join_documents(wrap_documents(docs), kept, "left_semi")
    return (
        rows if kept.filter("count > 1").isEmpty() else rows.dropDuplicates(["key"])
    ).select("row.*")


def _find_candidates(
    docs: DataFrame, shingle_sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return the shingle sets that may share a table key, with their texts. Sharing a key requires sharing both halves."""
    shared_keys = find_shared_keys(
        shingle_sets.select("id", "half_keys"), _extract_half_keys
    ).filter(size("labels") > 1)
    candidates = materialize(
        shared_keys.join(shingle_sets, "id").select(
            "earliest.key", "id", "size", "labels"
        ),
        "candidate-sets",
    )
    texts = join_documents(
        docs.select(document_key().alias("key"), "text"), candidates, "inner"
    ).dropDuplicates(["key"])
    sketch = make_text_udf(method.parity_sketches, "array<long>")("text").alias(
        "sketch"
    )
    return materialize(
        texts.select("id", "size", "labels", "text", sketch), "candidate-texts"
    )


def _extract_half_keys(batch: pa.RecordBatch) -> Iterator[KeyBatch]:
    keys, offsets = from_list_array(batch["half_keys"])
    yield KeyBatch(
        keys, list_parent_indices(offsets), concat_ranges(0, np.diff(offsets))
    )
