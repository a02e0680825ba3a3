"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import expr, lit

from tablehaul.frames import create_small_df
from tablehaul.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    containment_in_corpus,
    fingerprint_documents,
    merge_sketches,
    sketch_union,
    estimate_jaccard,
    scaled_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def shingles(text: str | None) -> set[bytes]:
    data = (text or "").encode()
    return {data[start : start + 16] for start in range(len(data) - 15)}


def test_sketch_contains_all_distinct_shingle_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 15,
        "a" * 16,
        "ab" * 500,
        TextGenerator().text(80),
        TextGenerator().text(60_000),
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    full, scaled = (
        collect_by_id(fingerprint_documents(docs_df, fraction))
        for fraction in (1, 1 / 8)
    )
    for doc_id, text in enumerate(texts):
        assert len(full[doc_id]["sketch"]) == len(shingles(text))
        assert scaled[doc_id]["sketch"] == sorted(
            value for value in full[doc_id]["sketch"] if value < 2**60
        )
    assert "Exchange" not in get_physical_plan(fingerprint_documents(docs_df))


def test_estimates_are_accurate_for_very_different_document_lengths(spark):
    generator = TextGenerator()
    page = generator.text(600)
    other_page = generator.text(600)
    book = generator.text(50_000)
    pairs = [
        (page, f"{book} {page}"),
        (f"{page} {other_page}", f"{page} {book}"),
        (page, book),
        (page, page),
    ]
    pairs_df = create_small_df(
        spark, [*pairs, ("", None), ("", page), (page, "")], "a string, b string"
    )
    left = scaled_sketch("a")
    right = scaled_sketch("b")
    texts_equal = expr("coalesce(a, '') = coalesce(b, '')")
    actual = pairs_df.select(
        estimate_containment(left, right, texts_equal),
        estimate_jaccard(left, right, texts_equal),
    ).collect()
    for (containment, jaccard), (shingles_a, shingles_b) in zip(
        actual, [map(shingles, pair) for pair in pairs]
    ):
        assert containment == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a), abs=0.08
        )
        assert jaccard == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.01
        )
    assert list(map(tuple, actual[len(pairs) :])) == [(1, 1), (0, 0), (0, 0)]


def test_empty_sketches_match_only_when_texts_are_equal(spark):
    pairs_df = create_small_df(
        spark,
        [("yes", "no"), ("yes", ""), ("yes", None), ("yes", "yes")],
        "a string, b string",
    )
    estimator_args = scaled_sketch("a"), scaled_sketch("b"), expr("a = b")
    actual = pairs_df.select(
        estimate_containment(*estimator_args), estimate_jaccard(*estimator_args)
    ).collect()
    assert list(map(tuple, actual)) == [(0, 0), (0, 0), (0, 0), (1, 1)]


def test_short_texts_rarely_have_empty_sketches(spark):
    generator = TextGenerator()
    sketches_df = fingerprint_documents(
        make_documents(spark, [generator.text(30)[:50] for _ in range(500)])
    )
    assert sketches_df.filter("size(sketch) = 0").count() < 15


def test_merges_sketches(spark, without_broadcast):
    text_a, text_b, text_c = (TextGenerator(seed).text(500) for seed in range(3))
    corpus_df = merge_sketches(
        fingerprint_documents(
            make_documents(spark, [(1, text_a), (1, text_a), (None, text_b)])
        )
    )
    union_col = sketch_union(scaled_sketch(lit(text_a)), scaled_sketch(lit(text_b)))
    sketch, sketch_hex = (
        spark.range(1).select(union_col, sketch_to_hex(union_col)).first()
    )
    assert sorted(row.hash for row in corpus_df.collect()) == sketch
    assert sketch_hex == "".join(f"{value:016x}" for value in sketch)
    probes_df = fingerprint_documents(
        make_documents(spark, [text_b, text_a + text_c, text_c, None])
    )
    containment_by_id = dict(containment_in_corpus(probes_df, corpus_df).collect())
    assert containment_by_id == {0: 1, 1: pytest.approx(0.5, abs=0.1), 2: 0, 3: None}


def test_handles_empty_input_and_rejects_invalid_fraction(spark):
    assert fingerprint_documents(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="fraction"):
        scaled_sketch("text", 0)
