"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1) and may cover any fraction of the documents. Label rows with a null
or an unknown id are ignored, and a document with conflicting labels counts as toxic. Scores depend only on the text;
null and empty texts score the same as a text with no words. If either class is missing, nothing is rejected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from tablehaul.frames import create_small_df, union_all
from tablehaul.llm.frames import (
    broadcast_object,
    document_key,
    join_documents,
    materialize,
    wrap_documents,
)
from tablehaul.llm.text_cnn import CnnSettings, TextCnn, train
from tablehaul.llm.words import make_text_udf
from tablehaul.operators.skew import skew_aware_join

DEFAULT_THRESHOLD = 0.5

_SAMPLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()}
)
_THRESHOLD_STEPS = 100


def sample_training_data(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_documents: int = 20_000,
    sample_bytes: int = 24 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return a seeded sample of whole labelled documents (doc_id, text, toxic), each class capped at half of each limit."""
    sizes_df = docs_df.groupBy("doc_id").agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("bytes")
    )
    labelled_df = sizes_df.join(_deduplicate_labels(labels_df), "doc_id").filter(
        col("bytes") <= sample_bytes // 2
    )
    sort_keys = xxhash64("doc_id", lit(seed)), "doc_id"
    class_samples = [
        labelled_df.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(sample_documents // 2)
        for label in (0, 1)
    ]
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    sample_df = (
        union_all(class_samples)
        .withColumn("filled", cumulative_bytes)
        .filter(col("filled") <= sample_bytes // 2)
    )
    ids_df = create_small_df(
        docs_df.sparkSession,
        sample_df.select("doc_id", "toxic").collect(),
        "doc_id long, toxic int",
    )
    return docs_df.select("doc_id", "text").join(broadcast(ids_df), "doc_id")


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: CnnSettings = CnnSettings(),
    **sample_limits: int,
) -> TextCnn:
    """Train on ``sample_training_data`` with these limits. Runs on an executor, so only the weights are collected."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        )
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = train(
            table["text"].combine_chunks(), np.asarray(table["toxic"]), settings
        )
        yield pa.record_batch({"weights": [model.to_bytes()]})

    sample_df = sample_training_data(
        docs_df, labels_df, seed=settings.seed, **sample_limits
    )
    model_row = sample_df.repartition(1).mapInArrow(fit, "weights binary").first()
    return (
        TextCnn.from_bytes(model_row.weights, settings)
        if model_row
        else train(pa.array([]), np.empty(0), settings)
    )


def toxicity_score(docs_df: DataFrame, model: TextCnn) -> Column:
    """Score each full ``text`` from 0 to 1. The broadcast model's size is bounded by that of its training sample."""
    model_bc = broadcast_object(docs_df.sparkSession, model)
    return make_text_udf(lambda texts: pa.array(model_bc.value.score(texts)), "double")(
        docs_df["text"]
    )


def calibrate_thresholds(
    scores_df: DataFrame, labels_df: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` with the best F1 on all labelled scores; ties go to the one closest to 0.5.

    Null is treated as a separate language. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram_df = (
        scores_df.join(_deduplicate_labels(labels_df), "doc_id")
        .groupBy("lang", score_bin, "toxic")
        .count()
    )
    is_rejected = col("step") >= col("cut")
    is_toxic = col("toxic") == 1
    conditions = {
        "toxic": is_toxic,
        "clean": ~is_toxic,
        "rejected": is_rejected,
        "caught": is_rejected & is_toxic,
    }
    candidates_df = (
        histogram_df.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            *(
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(least("toxic", "clean") >= max(min_examples, 1))
    )
    threshold = col("cut") / _THRESHOLD_STEPS
    f1 = 2 * col("caught") / (col("toxic") + col("rejected"))
    ranking_key = struct(f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return candidates_df.groupBy("lang").agg(
        max_by(threshold, ranking_key).alias("threshold")
    )


def classify_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return key, doc_id, lang, score, threshold and rejected for each row of ``docs_df``, which must have ``lang``.

    If no ``model`` is given, one is trained on the labels. Texts are scored map-side, without a shuffle.
    """
    score = toxicity_score(docs_df, model or fit_classifier(docs_df, labels_df))
    scores_df = materialize(
        docs_df.select(
            document_key().alias("key"), "doc_id", "lang", score.alias("score")
        ),
        "toxicity",
    )
    # Wrap the join key in a struct to make the join null-safe, so a null language also matches its threshold.
    join_key = struct("lang").alias("language")
    thresholds_df = materialize(
        calibrate_thresholds(scores_df, labels_df).select(join_key, "threshold"),
        "thresholds",
    )
    joined_df = skew_aware_join(
        scores_df.select("*", join_key), thresholds_df, ["language"], ["key"]
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.select(
        *scores_df.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs_df: DataFrame, labels_df: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the rows that ``classify_toxicity`` rejects. Other rows, including duplicates, are returned unchanged."""
    rejected_df = materialize(
        classify_toxicity(docs_df, labels_df, model).filter("rejected").select("key"),
        "toxic-documents",
    )
    return join_documents(wrap_documents(docs_df), rejected_df, "left_anti").select(
        "row.*"
    )


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    non_null_df = labels_df.select("doc_id", "toxic").dropna()
    return non_null_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
