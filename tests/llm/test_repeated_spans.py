"""Tests for repeated span removal against a brute-force index of all byte windows."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tablehaul.llm.queries import repeated_span_report
from tablehaul.llm.repeated_spans import drop_repeated_spans, find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_columns_passed_through,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support import rows_of


def reference_remove_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, byte length, removed spans, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize(
    ("width", "crowd_windows"), [(50, 10**9), (50, 60), (7, 200), (200, 1000)]
)
def test_spans_match_brute_force_regardless_of_anchor_skew(
    spark, without_broadcast, width, crowd_windows
):
    generator = TextGenerator(vocabulary=200)
    passage = generator.text(70)
    long_text = generator.text(50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generator.text(5)} {passage[generator.random.randrange(90) :]} {generator.text(5)}"
            for _ in range(40)
        ),
        *(generator.edited(passage, 3) for _ in range(10)),
        *(
            long_text,
            long_text,
            generator.edited(long_text, 300),
            f"{generator.text(20)} " * 3,
        ),
        *("a" * 49, "a" * 50, "a" * 3000, "b" + "a" * 51, "ab" * 400, "ba" * 30),
        *("".join(generator.random.choices("01", k=300)) for _ in range(5)),
    ]
    rows = list(zip(generator.random.sample(range(-50, 10**12), len(texts)), texts))
    rows += [
        rows[20],
        (rows[21][0], generator.edited(passage, 1)),
        (None, passage),
        (-(2**63), passage[:200]),
    ]
    spans_df = find_repeated_spans(make_documents(spark, rows), width, crowd_windows)
    assert rows_of(spans_df) == reference_remove_spans(rows, width)


def test_split_multibyte_character_is_replaced_and_other_columns_pass_through(spark):
    shared_span = "0123456789" * 5
    docs = with_clashing_columns(
        make_documents(spark, [f"{shared_span}é", f"<{shared_span}è>", None])
    )
    deduped_df = drop_repeated_spans(docs)
    assert_columns_passed_through(deduped_df, docs)
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        (0, f"{shared_span}é"),
        (1, "<\ufffd>"),
        (2, None),
    ]


def test_accepts_empty_input_and_rejects_oversized_window(spark):
    assert drop_repeated_spans(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        drop_repeated_spans(make_documents(spark, []), min_bytes=201)


def test_report_matches_reference_on_sample_tables(spark, small_store):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_store}/documents.parquet").to_pylist()
    ]
    report = collect_by_id(repeated_span_report(spark, small_store))
    for doc_id, size, spans, remaining_bytes in reference_remove_spans(rows, 50):
        expected = (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        assert tuple(report[doc_id].values()) == expected
