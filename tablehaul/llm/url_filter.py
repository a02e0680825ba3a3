"""Allow or block URLs by rule, falling back to two character n-gram models when no rule matches.

One variable-order Markov model is trained on the URLs the rules allow and another on those they block, both with
Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio; higher means more similar to
blocked URLs. The threshold is calibrated on held-out URLs labelled by the rules. Everything runs in Spark SQL.

A null URL is treated as empty. Unless the rules label URLs of both classes, there is nothing to discriminate and all
unmatched URLs are allowed. Duplicate URLs are counted once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    lead,
    left,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    right,
    sort_array,
    split,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tablehaul.llm.frames import lower_ascii, sliding_windows, materialize
from tablehaul.operators.skew import skew_aware_join

ALLOW, BLOCK = "allow", "block"

# Control characters that mark the start and end of each URL.
_BEFORE, _AFTER = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null. Block rules win ties."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    order: int = 3,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Return page_id, url, host, path, rule, score, threshold and verdict for each (page_id, url) input row."""
    classified_df = _add_verdicts(
        pages_df.select("page_id", "url"), rules, order, holdout_fraction
    )
    return classified_df.select(
        "row.*",
        "host",
        "path",
        col("rule.name").alias("rule"),
        "score",
        "threshold",
        "verdict",
    )


def drop_blocked(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    order: int = 3,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Return the rows of ``pages_df`` whose ``url`` is allowed, unchanged."""
    return (
        _add_verdicts(pages_df, rules, order, holdout_fraction)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def score_urls(urls_df: DataFrame, order: int = 3) -> DataFrame:
    """Score distinct URLs, given ``url`` and ``lesson``: the training label (allow or block), or null to only score.

    Each n-gram is a character plus the ``order`` characters before it. Its log-likelihood ratio is computed once,
    however many URLs contain it. Returns url_hash and score.
    """
    characters = split(concat(lit(_BEFORE * order), "url", lit(_AFTER)), "")
    ngrams_df = urls_df.select(
        _url_hash("url"), "lesson", characters.alias("characters")
    )
    ngrams_df = ngrams_df.select(
        "url_hash",
        "lesson",
        explode(sliding_windows(col("characters"), order + 1)).alias("gram"),
    )
    ngrams_df = ngrams_df.withColumn(
        "gram", concat(*(col("gram")[str(position)] for position in range(order + 1)))
    )
    count_exprs = (
        count_if(col("lesson") == verdict).alias(verdict) for verdict in (ALLOW, BLOCK)
    )
    ratios_df = materialize(
        _compute_log_likelihood_ratios(
            materialize(ngrams_df.groupBy("gram").agg(*count_exprs), "url-grams"), order
        ),
        "url-model",
    )
    # Decimal sums are order-independent, so a rerun cannot move a URL across the threshold.
    mean_log_ratio = avg(col("log_ratio").cast("decimal(18, 12)")).cast("double")
    return (
        skew_aware_join(ngrams_df, ratios_df, ["gram"], ["url_hash"], "inner")
        .groupBy("url_hash")
        .agg(mean_log_ratio.alias("score"))
    )


def calibrate_threshold(scores_df: DataFrame) -> float | None:
    """Return the blocking threshold with the best balanced accuracy on rows of ``score`` and ``verdict``.

    The threshold is the midpoint between adjacent scores. Returns None if a class is missing or scores do not differ.
    """
    score_bin = floor(col("score") / _SCORE_STEP).alias("step")
    # Scores are a few nats at most, which bounds the number of bins.
    histogram_df = scores_df.groupBy(score_bin).agg(
        *(count_if(col("verdict") == name).alias(name) for name in (ALLOW, BLOCK))
    )
    running_window = Window.orderBy("step")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_negative_rate, false_negative_rate = (
        try_divide(F.sum(name).over(running_window), F.sum(name).over(full_window))
        for name in (ALLOW, BLOCK)
    )
    threshold = (col("step") + 1 + lead("step").over(running_window)) / 2 * _SCORE_STEP
    candidates_df = histogram_df.select(
        (true_negative_rate - false_negative_rate).alias("merit"),
        threshold.alias("threshold"),
    ).dropna()
    best = candidates_df.orderBy(desc("merit"), F.abs("threshold"), "threshold").first()
    return best and best.threshold


def _add_verdicts(
    pages_df: DataFrame, rules: Sequence[Rule], order: int, holdout_fraction: float
) -> DataFrame:
    host, path = split_url(col("url"))
    url = coalesce("url", lit("")).alias("url")
    parsed_df = pages_df.select(
        struct("*").alias("row"), url, host.alias("host"), path.alias("path")
    )
    parsed_df = parsed_df.select(
        "*", _url_hash("url"), match_rule(col("host"), col("path"), rules).alias("rule")
    )

    urls_df = materialize(
        parsed_df.select("url", "url_hash", "rule.verdict").distinct(), "urls"
    )
    is_held_out = pmod(xxhash64("url_hash"), lit(1000)) < 1000 * holdout_fraction
    labelled_df = urls_df.select(
        "url", when(~is_held_out, col("verdict")).alias("lesson")
    )
    scores_df = materialize(score_urls(labelled_df, order), "url-scores")
    threshold = lit(
        calibrate_threshold(
            urls_df.filter(is_held_out).dropna().join(scores_df, "url_hash")
        )
    ).cast("double")

    verdict = coalesce(
        "rule.verdict", when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return parsed_df.join(scores_df, "url_hash", "left").withColumns(
        {"threshold": threshold, "verdict": verdict}
    )


def _url_hash(url_col: str) -> Column:
    return unhex(md5(url_col)).alias("url_hash")


def _compute_log_likelihood_ratios(ngram_counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each n-gram's last character from its counts in both models."""
    suffixes = array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    suffixes_df = ngram_counts_df.select(
        "*", posexplode(suffixes).alias("order", "ending")
    )
    suffix_counts_df = suffixes_df.groupBy("order", "ending").agg(
        *(F.sum(name).alias(name) for name in (ALLOW, BLOCK))
    )
    # Each window partition is bounded by the number of distinct characters.
    context_window = Window.partitionBy(left("ending", "order"))
    context_stats = [
        struct(
            col(name).alias("seen"),
            F.sum(name).over(context_window).alias("total"),
            count_if(col(name) > 0).over(context_window).alias("kinds"),
        ).alias(name)
        for name in (ALLOW, BLOCK)
    ]
    levels_df = suffix_counts_df.select(
        "ending", struct("order", *context_stats).alias("level")
    )
    ngram_levels_df = skew_aware_join(
        suffixes_df.select("gram", "ending"), levels_df, ["ending"], ["gram"], "inner"
    )
    ngram_levels_df = ngram_levels_df.groupBy("gram").agg(
        sort_array(collect_list("level")).alias("levels")
    )

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        return coalesce(
            try_divide(
                level.seen + level.kinds * lower_order_prob, level.total + level.kinds
            ),
            lower_order_prob,
        )

    allow_prob, block_prob = (
        aggregate(f"levels.{name}", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
        for name in (ALLOW, BLOCK)
    )
    return ngram_levels_df.select(
        "gram", log(block_prob / allow_prob).alias("log_ratio")
    )
