"""Test license name detection against a brute-force search, and notice detection on texts with injected notices."""

import random

from tablehaul.frames import create_small_df
from tablehaul.llm.license_notices import NAMES, NOTICES
from tablehaul.llm.licenses import scan_licenses
from tablehaul.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    tokenize_words,
    with_clashing_columns,
)

BSD = dict(NOTICES)["bsd"]


def test_name_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "GNU General",
        "public",
        "License",
        "license",
        "apache",
        "CC",
        "by",
        "MIT",
        "mİt",
        "é",
        "x",
    ]
    texts = [
        "".join(token + rng.choice(" -\n_é") for token in rng.choices(tokens, k=80))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "filler " * 100_000 + "mit license"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(license_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words, row = tokenize_words(text), report[doc_id]
        matches = [
            (pos, label)
            for name, label in NAMES.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + len(name.split())]) == name
        ]
        starts = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert tuple(row.values())[1:6] == (
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_detects_every_notice_with_correct_label_and_span(spark, without_broadcast):
    generator = TextGenerator()
    texts = [f"{generator.text(9)}\n{text}\n{generator.text(9)}" for _, text in NOTICES]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    for doc_id, (label, text) in enumerate(NOTICES):
        expected = {
            "first_word": 9,
            "end_word": 9 + len(tokenize_words(text)),
            "label": label,
            "score": 1.0,
        }
        assert actual[doc_id]["notices"] == [expected]


def test_merges_nearby_diagonals_and_ignores_partial_or_reordered_notices(spark):
    generator, words = TextGenerator(), BSD.split()
    chunks = [" ".join(words[start : start + 13]) for start in range(0, len(words), 13)]
    texts = [
        " ".join([*words[:12], "and", "also", "here", *words[12:24], *words[25:]]),
        f"{BSD} {generator.text(3)} {BSD}",
        f" {generator.text(40)} ".join(chunks),
        " ".join(reversed(chunks)),
        chunks[0],
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    labels = [
        [span["label"] for span in actual[doc_id]["notices"]] for doc_id in range(5)
    ]
    assert labels == [["bsd"], ["bsd"] * 2, [], [], []]
    assert 0.85 < actual[0]["notices"][0]["score"] < 1


def test_handles_edge_case_rows_and_custom_notices(spark):
    notices_df = create_small_df(
        spark,
        [("own", "do as you please"), ("own", None), ("short", "do")],
        "label string, text string",
    )
    rows = [*[(1, "Do as you please!")] * 2, (None, BSD), (2, None, None, None)]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    result_df = scan_licenses(docs_df, notices_df)
    assert_no_python_udfs(result_df)
    assert sorted(
        (row.doc_id or 0, len(row.notices)) for row in result_df.collect()
    ) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    assert scan_licenses(docs_df, notices_df.limit(0), names={}).count() == 4
    assert scan_licenses(make_documents(spark, [])).count() == 0


def test_handles_document_with_many_notices(spark):
    row = scan_licenses(
        make_documents(spark, ["Released under the MIT License. " * 10_000])
    ).first()
    assert len(row.mentions) == len(row.notices) == 10_000
    assert {notice.score for notice in row.notices} == {1.0}
