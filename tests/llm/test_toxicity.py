"""Tests for the toxicity classifier, including accuracy on held-out documents. The toxic phrases are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablehaul.frames import create_small_df
from tablehaul.llm.queries import read_table, toxicity_report
from tablehaul.llm.text_cnn import CnnSettings, compute_gradients, hash_words, train
from tablehaul.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    sample_training_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_columns_passed_through,
    make_documents,
    with_clashing_columns,
)


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def make_examples(
    count: int, toxic: str, clean: str = ""
) -> tuple[list[str], np.ndarray]:
    generator = TextGenerator(vocabulary=150)
    labels = np.arange(count) % 2
    return [
        f"{generator.text(12)} {toxic if label else clean} {generator.text(12)}"
        for label in labels
    ], labels


def test_held_out_precision_and_recall_on_sample_tables(spark, large_store):
    predictions_df = toxicity_report(spark, large_store).join(
        read_table(spark, large_store, "labels"), "doc_id"
    )
    counts_df = predictions_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.85
    )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    texts, labels = make_examples(700, toxic="get lost", clean="lost get")
    model = train(pa.array(texts[:500]), labels[:500], CnnSettings())
    assert ((model.score(pa.array(texts[500:])) >= 0.5) == labels[500:]).mean() > 0.95


def test_gradients_match_finite_differences():
    texts, labels = make_examples(8, toxic="grumph")
    model = train(pa.array(texts), labels, CnnSettings(epochs=1, min_steps=1))
    param_names = ["filters", "filter_bias", "output", "output_bias", "embeddings"]
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(np.float64))
    hashes, offsets = hash_words(pa.array(texts), model.settings)
    grads, embedding_rows, row_grads = compute_gradients(
        model, model.rows_of(hashes), offsets, 1 - labels
    )
    np.add.at(
        embedding_grad := np.zeros_like(model.embeddings), embedding_rows, row_grads
    )

    def compute_loss() -> float:
        return -np.log(np.abs(labels - model.score(pa.array(texts)))).sum()

    for name, grad in zip(param_names, [*grads, embedding_grad]):
        index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        getattr(model, name)[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad[index], rel=1e-3
        )


def test_score_uses_full_text_and_is_independent_of_batch():
    texts, labels = make_examples(200, toxic="grumph")
    model = train(pa.array(texts), labels, CnnSettings())
    long_text = TextGenerator(vocabulary=150).text(100_000)
    eval_texts = [long_text, f"{long_text} GRUMPH!", *EDGE_CASE_TEXTS, "grumph", "x"]
    batch_scores = model.score(pa.array(eval_texts))
    assert batch_scores == pytest.approx(
        [model.score(pa.array([text], pa.string()))[0] for text in eval_texts], abs=1e-5
    )
    assert np.flatnonzero(batch_scores >= 0.5).tolist() == [1, len(eval_texts) - 2]


def test_thresholds_are_calibrated_per_language(spark):
    class_scores = [
        ("de", 0, 0.05),
        ("de", 1, 0.2),
        (None, 0, 0.705),
        (None, 1, 0.9),
        ("en", 0, 0.1),
        ("en", 1, 0.9),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            class_scores * 20 + [("fr", 0, 0.1), ("fr", 1, 0.2)]
        )
    ]
    df = create_small_df(
        spark, rows, "doc_id long, lang string, toxic int, score double"
    )
    thresholds = calibrate_thresholds(df.drop("toxic"), df)
    assert dict(thresholds.collect()) == {"de": 0.2, None: 0.71, "en": 0.5}


def test_edge_case_rows_are_classified_and_other_columns_pass_through(
    spark, without_broadcast
):
    texts, labels = make_examples(120, toxic="grumph")
    edge_case_rows = [
        (None, "you grumph", None, None),
        (200, None, None, None),
        *[(201, "")] * 2,
        (202, "grumph"),
        (202, "fine"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), *edge_case_rows])
    )
    labels_df = make_labels(
        spark,
        [
            *enumerate(labels.tolist()),
            (1, 0),
            (200, None),
            (None, 1),
            (999, 1),
            (201, 0),
        ],
    )
    filtered_df = drop_toxic(docs, labels_df)
    assert_columns_passed_through(filtered_df, docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(0, 120, 2),
        200,
        201,
        201,
        202,
    ]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(spark, ["123456789"] * 100)
    labels_df = docs.select("doc_id", (col("doc_id") < 30).cast("int").alias("toxic"))
    assert (
        sorted(row.toxic for row in sample_training_data(docs, labels_df, 10).collect())
        == [0] * 5 + [1] * 5
    )
    assert sample_training_data(docs, labels_df, sample_bytes=60).count() == 6


def test_empty_tables(spark):
    predictions_df = classify_toxicity(
        make_documents(spark, EDGE_CASE_TEXTS), make_labels(spark, [])
    )
    assert predictions_df.filter("NOT rejected").count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_toxic(make_documents(spark, []), make_labels(spark, [(1, 1)])).count() == 0
    )
