"""Tests for the five pipeline stages on a synthetic corpus with known cases. The toxic word is made up."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tablehaul.frames import create_small_df
from tablehaul.llm import line_dedup
from tablehaul.llm.frames import materialize
from tablehaul.llm.queries import read_table
from tests.llm.corpora import (
    TextGenerator,
    assert_columns_passed_through,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)

CLEAN = set(range(100))
TOXIC = set(range(100, 160))
COPY, WITH_FOOTER, REWRAPPED, LEAK, NULL_TEXT, EMPTY_TEXT = range(200, 206)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    generator = TextGenerator(vocabulary=400)
    texts, benchmark_text = {
        doc_id: f"{generator.text(60)}\n{generator.text(40)}" for doc_id in CLEAN
    }, generator.text(20)
    texts |= {
        doc_id: f"{generator.text(50)} grumph {generator.text(50)}" for doc_id in TOXIC
    }
    words = texts[2].split()
    texts |= {
        COPY: texts[0],
        WITH_FOOTER: f"{generator.text(50)}\n{texts[1].splitlines()[1]}",
        REWRAPPED: "\n".join(
            " ".join(words[start : start + 25]) for start in range(0, 100, 25)
        ),
        LEAK: f"{generator.text(50)} {benchmark_text}",
        NULL_TEXT: None,
        EMPTY_TEXT: "",
    }
    rows = [
        (doc_id, text, ("en", None)[doc_id % 2], ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs = make_documents(spark, [*rows, rows[5]]).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(20, 150)]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = input_df = read_table(spark, folder, "documents")
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = collect_by_id(docs)
        docs = materialize(stage(spark, docs, folder), name)
        assert_columns_passed_through(docs, input_df)
        removed[name] = set(before) - set(collect_by_id(docs))
    assert removed == {
        "toxicity": TOXIC,
        "line_dedup": {COPY},
        "near_dedup": {REWRAPPED},
        "decontamination": {LEAK},
    }

    cleaned = collect_by_id(docs)
    originals = collect_by_id(input_df)
    assert docs.count() == len(cleaned)
    assert {doc_id for doc_id, row in cleaned.items() if row != originals[doc_id]} == {
        WITH_FOOTER
    }
    assert cleaned[WITH_FOOTER]["n_chars"] == len(
        originals[WITH_FOOTER]["text"].splitlines()[0]
    )

    mixed = corpus_pipeline.run(spark, folder).toArrow().to_pylist()
    assert all(row == cleaned[row["doc_id"]] for row in mixed)
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    word_counts = [
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (mixed, cleaned.values())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.01)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_output_with_same_schema(spark, folder, stage):
    docs = read_table(spark, folder, "documents").limit(0)
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, materialize(docs, "nothing"), folder
    )
    assert result.dtypes == docs.dtypes and result.count() == 0


def test_shared_boilerplate_produces_no_candidate_lines(spark, folder, monkeypatch):
    generator = TextGenerator(vocabulary=60)
    original_link_groups = line_dedup.link_groups
    candidate_counts = []
    boilerplate = TextGenerator(seed=1).text(8)
    texts = [
        f"{generator.text(150)} {boilerplate} {generator.text(150)}" for _ in range(200)
    ]

    def spy_link_groups(items_df, criteria):
        candidate_counts.append(items_df.count())
        return original_link_groups(items_df, criteria)

    monkeypatch.setattr(line_dedup, "link_groups", spy_link_groups)
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_documents(spark, texts), folder
    )
    assert sorted(row.text for row in deduped_df.collect()) == sorted(texts)
    assert candidate_counts == [0]


def test_run_deletes_stage_output_after_next_stage_is_written(
    spark, folder, scratch_folders, monkeypatch
):
    def list_stages_on_disk() -> list[str]:
        return [
            name
            for name, scratch_dir in scratch_folders.items()
            if scratch_dir.data_files()
        ]

    def passthrough_stage(spark, docs, sf_dir):
        snapshots.append(list_stages_on_disk())
        return docs

    snapshots = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, passthrough_stage) for name in ("one", "two", "three")],
    )
    result = corpus_pipeline.run(spark, folder)
    assert [*snapshots, list_stages_on_disk()] == [[], ["one"], ["two"], ["three"]]
    assert result.count() == read_table(spark, folder, "documents").count() > 0
