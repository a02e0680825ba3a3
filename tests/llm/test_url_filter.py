"""Tests for URL filtering: rule matching, scores against a reference Markov model, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tablehaul.frames import create_small_df
from tablehaul.llm.queries import URL_RULES, url_verdicts
from tablehaul.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    calibrate_threshold,
    drop_blocked,
    classify_urls,
    score_urls,
)
from tests.llm.corpora import (
    assert_columns_passed_through,
    assert_no_python_udfs,
    with_clashing_columns,
)


def make_pages(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id long, url string")


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def get_transitions(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for context, character in (
        pair for training_url in training_urls for pair in get_transitions(training_url)
    ):
        for size in range(order + 1):
            transition_counts[context[order - size :]][character] += 1
    total = 0.0
    for context, character in get_transitions(url):
        probability = 1 / 256
        for counts in filter(
            None,
            (transition_counts[context[order - size :]] for size in range(order + 1)),
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/x://y\nz": ("net", "/fr/x://y\nz", "net/fr/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified_df = classify_urls(make_pages(spark, cases), URL_RULES)
    assert_no_python_udfs(classified_df)
    actual = {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    }
    assert {
        url: actual[url][: len(expected)] for url, expected in cases.items()
    } == cases


@pytest.mark.parametrize("order", [0, 3])
def test_scores_match_reference_markov_model(spark, without_broadcast, order):
    rng = random.Random(0)
    urls = ["".join(rng.choices("ab/é𝒳", k=rng.randint(0, 12))) for _ in range(60)]
    labels = {url: rng.choice([ALLOW, BLOCK, None]) for url in urls}
    allowed, blocked = (
        [url for url, label in labels.items() if label == verdict]
        for verdict in (ALLOW, BLOCK)
    )
    scores = score_urls(
        create_small_df(spark, labels.items(), "url string, lesson string"), order
    )
    expected = sorted(
        log_likelihood(url, blocked, order) - log_likelihood(url, allowed, order)
        for url in labels
    )
    assert sorted(row.score for row in scores.collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_urls_without_matching_rule_are_classified_by_model(spark):
    rng = random.Random(1)
    benign_words = ["news", "science", "history", "garden"]
    spam_words = ["casino", "jackpot", "pills", "xxx"]
    sites = [
        ("one.good", benign_words),
        ("two.bad", spam_words),
        ("new.org", benign_words),
        ("new.org", spam_words),
    ]
    urls = [
        f"https://{host}/" + "-".join(rng.choices(words, k=6))
        for host, words in sites * 100
    ]
    unmatched_rows = (
        classify_urls(
            make_pages(spark, urls), [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
        )
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 200 and all(
        row.verdict == (ALLOW, BLOCK)[row.page_id % 2] for row in unmatched_rows
    )


def test_threshold_calibration_weights_classes_equally(spark):
    rows = [(1.0, ALLOW)] * 90 + [(3.0, ALLOW)] * 10 + [(2.0, BLOCK)] * 3
    scores = create_small_df(spark, rows, "score double, verdict string")
    assert calibrate_threshold(scores) == pytest.approx(1.5, abs=0.002)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "http://a.com/")] * 2,
        (None, "http://a.net/es/"),
        (2, None),
        (3, "http://a.com/" + "é" * 100_000),
    ]
    input_df = with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    filtered_df = drop_blocked(input_df, URL_RULES)
    assert_columns_passed_through(filtered_df, input_df)
    assert sorted(row.page_id for row in filtered_df.collect()) == [1, 1, 2, 3]
    assert drop_blocked(input_df, []).count() == len(rows)
    assert classify_urls(make_pages(spark, []), URL_RULES).count() == 0


def test_model_predictions_agree_with_rules_on_sample_tables(spark, large_store):
    matched_df = url_verdicts(spark, large_store).filter("rule IS NOT NULL")
    assert (
        matched_df.selectExpr(
            "avg(int((score >= threshold) = (verdict = 'block')))"
        ).first()[0]
        > 0.9
    )
