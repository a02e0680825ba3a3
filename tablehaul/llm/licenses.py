"""Detect license notices, including slightly reworded ones, by diagonal voting. Implemented entirely in Spark SQL.

Each word n-gram of a document is joined on its hash to its occurrences in the notices. N-grams from a copied notice
all vote for the same diagonal: the document position minus the notice position. An inserted or deleted word shifts
the diagonal slightly, so neighbouring diagonals are merged. A span matches if the words it actually shares with the
notice, in order, cover enough of both the span and the notice.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are indexed from 0.
A null text has no words. Duplicate rows get the same result.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablehaul.frames import create_small_df
from tablehaul.llm.frames import (
    document_key,
    join_documents,
    join_model,
    lower_ascii,
    sliding_windows,
    materialize,
)
from tablehaul.llm.license_notices import NAMES, NOTICES

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MENTIONS_TYPE = "array<struct<word: long, label: string>>"


@dataclass(frozen=True)
class VotingConfig:
    """N-gram size, maximum shift between merged diagonals, maximum gap within a span, and minimum match score."""

    run_words: int = 3
    max_shift: int = 8
    max_gap: int = 20
    min_score: float = 0.65


def scan_licenses(
    docs: DataFrame,
    notices: DataFrame | None = None,
    names: Mapping[str, str] = NAMES,
    config: VotingConfig = VotingConfig(),
) -> DataFrame:
    """Return doc_id, n_words, ``mentions`` and ``notices`` for each row of ``docs``, with both arrays sorted by position.

    ``mentions`` (word, label) lists exact matches of ``names``. ``notices`` (first_word, end_word, label, score)
    lists the verified spans; where spans overlap, only the best is kept. The ``notices`` argument holds the
    reference notices, with columns label and text. A notice shorter than one n-gram is never matched.
    """
    if notices is None:
        notices = create_small_df(
            docs.sparkSession, NOTICES, "label string, text string"
        )
    tokenized = docs.select(
        document_key().alias("key"), _tokenize("text").alias("words")
    )
    ngrams = tokenized.select(
        "key",
        "words",
        struct(
            size("words").cast("long").alias("n_words"),
            _find_mentions(names).alias("mentions"),
        ).alias("summary"),
    ).select(
        "key",
        "summary",
        posexplode_outer(sliding_windows(col("words"), config.run_words)).alias(
            "word", "run"
        ),
    )
    # Attach each document's summary to its first n-gram so the corpus is read and tokenized only once.
    is_first_ngram = coalesce("word", lit(0)) == 0
    ngrams = ngrams.withColumns(
        {"summary": when(is_first_ngram, col("summary")), "hash": xxhash64("run")}
    )
    joined = join_model(
        ngrams, _build_notice_index(notices, config), "hash", ["key", "word"], "left"
    )
    matches = materialize(
        joined.filter(is_first_ngram | col("places").isNotNull()).drop("hash"),
        "license-votes",
    )

    votes = matches.select("key", "word", "run", inline("places")).filter(
        col("run") == col("notice_run")
    )
    # Repartition by document once; all later steps reuse this partitioning.
    spans = _score_spans(
        votes.drop("run", "notice_run").distinct().repartition("key"), config
    )
    span = struct("first_word", "end_word", "label", "score")
    spans_by_doc = (
        _resolve_overlaps(spans)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    summaries = join_documents(
        matches.filter(is_first_ngram).select("key", "summary.*"), spans_by_doc, "left"
    )
    return summaries.select(
        "key.doc_id", "n_words", "mentions", coalesce("spans", array()).alias("notices")
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0
    )


def _find_mentions(names: Mapping[str, str]) -> Column:
    """Find the positions of ``names`` in ``words``. Only texts containing a name's first word are searched for the rest."""
    words = col("words")
    mentions = [array().cast(_MENTIONS_TYPE)]

    def match_name(name_words: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(1), size(words)),
            lambda pos: F.slice(words, pos, len(name_words)) == lit(name_words),
        )
        matches = transform(starts, lambda pos: struct(pos - 1, lit(label))).cast(
            _MENTIONS_TYPE
        )
        return when(array_contains(words, name_words[0]), matches).otherwise(array())

    return sort_array(
        concat(
            *mentions,
            *(match_name(name.split(), label) for name, label in names.items())
        )
    )


def _build_notice_index(notices: DataFrame, config: VotingConfig) -> DataFrame:
    """Build an inverted index from each n-gram hash to its occurrences in the notices (``places``)."""
    tokenized = notices.select("label", _tokenize("text").alias("words")).distinct()
    ngrams = tokenized.select(
        struct(
            "label", xxhash64("words").alias("wording"), size("words").alias("length")
        ).alias("notice"),
        posexplode(sliding_windows(col("words"), config.run_words)).alias(
            "notice_word", "notice_run"
        ),
    )
    postings = collect_list(struct("notice", "notice_word", "notice_run")).alias(
        "places"
    )
    return materialize(
        ngrams.groupBy(xxhash64("notice_run").alias("hash")).agg(postings),
        "license-index",
    )


def _score_spans(votes: DataFrame, config: VotingConfig) -> DataFrame:
    """Count votes per diagonal, merge neighbouring diagonals into bands, and score the resulting spans."""
    ngram_size = config.run_words
    votes = votes.withColumn("diagonal", col("word") - col("notice_word"))
    # The collected list is bounded: a diagonal has at most one vote per word of its notice.
    diagonals = votes.groupBy("key", "notice", "diagonal").agg(
        collect_list("word").alias("words")
    )
    diagonal_window = Window.partitionBy("key", "notice").orderBy("diagonal")
    is_band_start = (
        col("diagonal") - lag("diagonal").over(diagonal_window) > config.max_shift
    )
    bands = diagonals.withColumn("apart", is_band_start).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )

    # Within a band, a long gap or a non-increasing notice position starts a new span, so each span's words are in order.
    position_window = Window.partitionBy("key", "notice", "band").orderBy(
        "word", "notice_word"
    )
    step, notice_step = (
        col(name) - lag(name).over(position_window) for name in ("word", "notice_word")
    )
    is_span_start = coalesce((step > config.max_gap) | (notice_step <= 0), lit(True))
    new_words = when(is_span_start, ngram_size).otherwise(
        least(step, notice_step, lit(ngram_size))
    )
    vote_rank_window = Window.partitionBy("key", "notice", "band", "word").orderBy(
        desc("votes"), "diagonal"
    )
    spans = (
        bands.select("*", size("words").alias("votes"), explode("words").alias("word"))
        .withColumns(
            {
                "notice_word": col("word") - col("diagonal"),
                "choice": row_number().over(vote_rank_window),
            }
        )
        .filter("choice = 1")
        .withColumns({"opens": is_span_start, "new_words": new_words})
        .withColumn("span", count_if("opens").over(position_window))
        .groupBy("key", "notice", "band", "span")
        .agg(
            F.min("word").cast("long").alias("first_word"),
            (F.max("word") + ngram_size).cast("long").alias("end_word"),
            F.sum("new_words").alias("shared"),
        )
    )
    score = col("shared") / greatest(
        "notice.length", col("end_word") - col("first_word")
    )
    scored = spans.select(
        "key", "notice.label", "first_word", "end_word", score.alias("score")
    )
    return scored.filter(col("score") >= config.min_score)


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Drop spans that overlap a higher-scoring span, or a longer span with the same score."""
    priority = struct("score", col("end_word") - col("first_word"))
    words = spans.withColumn(
        "word", explode(sequence("first_word", col("end_word") - 1))
    )
    ranked = words.withColumn(
        "is_best", priority == F.max(priority).over(Window.partitionBy("key", "word"))
    )
    return (
        ranked.groupBy(spans.columns)
        .agg(bool_and("is_best").alias("is_best"))
        .filter("is_best")
    )
