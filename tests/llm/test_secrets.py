"""Tests for secret scanning against reference Python regexes. All credentials in this file are fake."""

import hashlib
import random
import re

from tablehaul.llm.queries import secret_report
from tablehaul.llm.secrets import (
    BASE_PATTERNS,
    EXTENDED_PATTERNS,
    find_candidates,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{name}:{match.start()}:{match.end()}")
        for pattern_index, (name, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "QZ7QZ7",
        "0123abcd" * 2,
    ]
    fragments += [" ", "𝒳é", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
        "token=secret: abcdefghij",
    ]
    texts.append("é token=a1b2c3d4e5 " * 3000 + "f" * 100_000)
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, spans = report[doc_id], reference_spans(text)
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == spans
        for name, *_ in REFERENCE_PATTERNS:
            assert row[f"n_{name}"] == sum(span.startswith(name) for span in spans)


def test_span_covers_whole_assignment_but_owners_are_counted_by_value(spark):
    rows = [
        (0, "é token = 'q8Zr3kLp'", "en", "one"),
        (1, "secret:q8Zr3kLp, password = q8Zr3kL", "en", "another"),
    ]
    actual = collect_by_id(scan_secrets(make_documents(spark, rows)))
    spans = [
        [
            (secret["kind"], secret["start"], secret["end"], secret["owners"])
            for secret in actual[n]["secrets"]
        ]
        for n in (0, 1)
    ]
    assert spans == [[("assign", 2, 19, 2)], [("assign", 0, 15, 2)]]


def test_owner_count_distinguishes_examples_from_live_credentials(
    spark, without_broadcast
):
    rows = [
        *(
            (n, "token = q8Zr3kLp and Zq8r3kLpW2x9Tn4Vb7Ym1Hc5", "en", f"owner{n % 5}")
            for n in range(30)
        ),
        *((100 + n, "password: w7Hs2Xn9", "en", "one owner") for n in range(30)),
        *(
            (200 + n, "secret=k3Jd8Qw1", "en", owner)
            for n, owner in enumerate(["one owner", None])
        ),
        *[(300, "passwd=changeme_now", "en", None)] * 2,
        (None, "Bv6Nc1Xz8Lk3Jh7Gf2Ds9Ap4", None, None),
    ]
    scanned_df = scan_secrets(with_clashing_columns(make_documents(spark, rows)))
    assert scanned_df.count() == len(rows)
    actual = {
        doc_id: [
            (
                secret["kind"],
                secret["verdict"],
                secret["repositories"],
                secret["owners"],
            )
            for secret in row["secrets"]
        ]
        for doc_id, row in collect_by_id(scanned_df).items()
    }
    assert actual[0] == [("assign", "example", 30, 5)]
    assert actual[100] == [("assign", "live", 30, 1)]
    assert actual[200] == [("assign", "shared", 2, 2)]
    assert actual[300] == [("assign", "placeholder", 1, 1)]
    assert actual[None] == [("random", "live", 1, 1)]


def test_extended_pattern_spans_cover_only_the_secret(spark):
    cases = {
        "service": ("see ", "glpat-" + "made-up-1" * 3, "."),
        "jwt": ("Bearer ", ".".join(["eyJmade_up_1"] * 3), " "),
        "private_key": (
            "-----BEGIN TEST PRIVATE KEY-----\n",
            "made0up1\n" * 4 + "==",
            "\n-----END",
        ),
        "url_password": ("ftp://me:", "made-up-1", "@host.example"),
    }
    actual = collect_by_id(
        scan_secrets(
            make_documents(spark, ["".join(parts) for parts in cases.values()])
        )
    )
    for doc_id, (kind, (prefix, value, _)) in enumerate(cases.items()):
        spans = [
            (secret["kind"], secret["start"], secret["end"])
            for secret in actual[doc_id]["secrets"]
        ]
        assert spans == [(kind, len(prefix), len(prefix + value))]


def test_accepts_empty_input_and_uses_no_python_udfs(spark):
    assert scan_secrets(make_documents(spark, [])).count() == 0
    assert_no_python_udfs(
        find_candidates(
            make_documents(spark, ["x"]),
            "source",
            "doc_id",
            BASE_PATTERNS + EXTENDED_PATTERNS,
        )
    )
    assert_no_python_udfs(scan_secrets(make_documents(spark, ["x"])))
