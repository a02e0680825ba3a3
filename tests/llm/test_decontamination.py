"""Test benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from tablehaul.frames import create_small_df
from tablehaul.llm import window_set
from tablehaul.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tablehaul.llm.queries import contamination_report
from tablehaul.llm.query_sql import CONTAMINATION_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_columns_passed_through,
    collect_by_id,
    make_documents,
    tokenize_words,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, rows_of


def make_benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, block_bytes
):
    generator = TextGenerator(vocabulary=300)
    long_item = generator.text(30)
    items = [
        (2, long_item),
        (10, long_item[40:]),
        (3, "Short, item"),
        (4, ""),
        (5, None),
        (None, "nameless one"),
    ]
    items += [(6, generator.text(10)), (6, generator.text(12)), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.text(4)} {text} {generator.text(1)} {items[2][1]}"
            for _, text in items
        ),
        *(generator.edited(long_item, 1).replace(" ", " -\n") for _ in range(6)),
        *(
            "ends in short",
            "item starts",
            "SHORT ITEM short item",
            f"{generator.text(70_000)} {long_item}",
        ),
    ]
    actual = collect_by_id(
        find_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, items),
            block_bytes=block_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        words, hits, matched_ids = tokenize_words(text), set(), set()
        for item_id, item in items:
            width = min(len(item_words := tokenize_words(item)), 10)
            ngrams = {
                tuple(item_words[pos : pos + width])
                for pos in range(len(item_words) - width + 1)
            } - {()}
            for pos in (
                pos
                for pos in range(len(words))
                if tuple(words[pos : pos + width]) in ngrams
            ):
                hits.update(range(pos, pos + width))
                matched_ids.add(str(item_id))
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hits),
            sorted(matched_ids - {"None"}),
        )
        assert [span["first_word"] for span in row["spans"]] == sorted(
            pos for pos in hits if pos - 1 not in hits
        )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        window_set,
        "hash_word_windows",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    windows = window_set.WindowSet(
        pa.array(["1", "2"]), pa.array(["red fox", "old owl"]), 2
    )
    actual = windows.scan(pa.array(["red box", "an old owl"]))
    assert actual.field("item_ids").to_pylist() == [[], ["2"]]


def test_removes_documents_or_spans_without_shuffle(spark):
    rows = [
        (1, "Él said: the Secret-answer! Then left."),
        *[(2, "clean")] * 2,
        (None, "secret answer"),
        (3, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    benchmark_df = make_benchmark(spark, [(1, "secret answer")])
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    redacted_df = cut_contaminated_spans(docs_df, benchmark_df)
    assert rows_of(filtered_df.select("doc_id")) == [(2,), (2,), (3,)]
    assert rows_of(redacted_df.select("doc_id", "text")) == [
        *(
            (1, "Él said: the ! Then left."),
            (2, "clean"),
            (2, "clean"),
            (3, None),
            (None, ""),
        )
    ]
    for result_df in (filtered_df, redacted_df):
        assert_columns_passed_through(result_df, docs_df)
        assert (
            "Exchange" not in get_physical_plan(result_df)
            and get_physical_plan(result_df).count("ArrowEvalPython") == 1
        )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "x")])
        ).count()
        == 0
    )


def test_contamination_report_matches_sql(spark, medium_store):
    assert_matches_sql(
        contamination_report(spark, medium_store), CONTAMINATION_SQL, medium_store
    )
