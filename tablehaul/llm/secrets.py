"""Detect credentials in text and distinguish widely copied examples from likely live secrets.

Candidates are extracted with regex patterns. For each candidate's SHA-256, distinct repositories and owners are then
counted across the corpus: a value shared by many owners is a documentation example, while a random-looking value
with a single owner is probably real. The scan outputs only hashes and positions, never the raw values. It is
implemented entirely in Spark SQL.

Null text is treated as empty. A null owner or repository counts as one distinct value. Duplicate rows get the same
result and are counted once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from tablehaul.llm.frames import document_key, join_documents, materialize
from tablehaul.operators.skew import skew_aware_join


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches end with the secret: either the full match or its last capture ``group``.

    Matches are leftmost and non-overlapping; those whose secret is shorter than ``min_length`` are dropped.
    A ``weak`` pattern is low-confidence on its own, so its matches are reported only if classified as live.
    The reported span covers the secret, or the full match if ``spans_match`` is set.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    spans_match: bool = False


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        spans_match=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Published token formats of common services, followed by a catch-all for long mixed-case strings containing digits.
EXTENDED_PATTERNS = (
    SecretPattern(
        "service",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[A-Za-z0-9_-]{20,}",
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
    SecretPattern("url_password", r"://[^\s/:@]{1,64}:([^\s/@]{1,256})(?=@)", 1, 6),
    SecretPattern(
        "random",
        r"(?<![A-Za-z\d])(?=[A-Za-z\d]{24})(?=[A-Za-z]*\d)(?=[a-z\d]*[A-Z])(?=[A-Z\d]*[a-z])[A-Za-z\d]+",
        weak=True,
    ),
)

# Common placeholders used in place of real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}|12345678|abcdefgh"
_MIN_DISTINCT_CHARACTERS = 6


def find_candidates(
    docs: DataFrame, owner: str, repository: str, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Return one row per match: key, owner, repository, kind (``patterns`` index), start, end, value_hash, plausible.

    Positions are zero-based, end-exclusive code point offsets. Spark does not expose match positions, so they are
    computed as a cumulative sum of the lengths of the matches and the gaps between them.
    """
    id_cols = [
        document_key().alias("key"),
        struct(owner).alias("owner"),
        struct(repository).alias("repository"),
    ]
    match_cols = [
        regexp_extract_all("text", lit(p.pattern), 0).alias(f"found_{i}")
        for i, p in enumerate(patterns)
    ]
    texts = docs.select(*id_cols, "text", *match_cols)
    matches_by_pattern = array(
        *(_extract_matches(p, col(f"found_{i}")) for i, p in enumerate(patterns))
    )
    value = col("match.value")
    spans_match = lit([p.spans_match for p in patterns])[col("kind")]
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    matches = (
        texts.select(
            "key",
            "owner",
            "repository",
            posexplode(matches_by_pattern).alias("kind", "matches"),
        )
        .select("*", posexplode("matches").alias("number", "match"))
        .select(
            *("key", "owner", "repository", "kind", "number"),
            (length("match.gap") + length("match.whole")).alias("step"),
            length(value).alias("length"),
            length(when(spans_match, col("match.whole")).otherwise(value)).alias(
                "width"
            ),
            unhex(sha2(value, 256)).alias("value_hash"),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "plausible"
            ),
        )
        .distinct()
    )
    end = F.sum("step").over(
        Window.partitionBy("key", "owner", "repository", "kind").orderBy("number")
    )
    with_offsets = matches.withColumns({"start": end - col("width"), "end": end})
    meets_min_length = (
        col("length") >= lit([p.min_length for p in patterns])[col("kind")]
    )
    return with_offsets.filter(meets_min_length).drop(
        "number", "step", "length", "width"
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per value_hash."""
    per_owner = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    return per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    patterns: Sequence[SecretPattern] = BASE_PATTERNS + EXTENDED_PATTERNS,
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return one row per secret: key, kind, kind_order, start, end, value_hash, repositories, owners, verdict.

    ``owner`` and ``repository`` are column names in ``docs``. The verdict is one of:

    - ``example``: has at least ``example_owners`` owners, or multiple owners and at least ``example_repositories``
      repositories;
    - ``placeholder``: below those thresholds, but contains placeholder text or too few distinct characters;
    - ``shared``: plausible, with a few owners;
    - ``live``: plausible, with a single owner and any number of repositories.
    """
    candidates = materialize(
        find_candidates(docs, owner, repository, patterns), "secret-candidates"
    )
    with_counts = skew_aware_join(
        candidates,
        count_ownership(candidates),
        ["value_hash"],
        ["key", "start"],
        "inner",
    )
    n_owners = col("owners")
    verdict = (
        when(
            (n_owners >= example_owners)
            | (n_owners > 1) & (col("repositories") >= example_repositories),
            "example",
        )
        .when(~col("plausible"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    name, is_weak = (
        lit([getattr(p, field) for p in patterns])[col("kind")]
        for field in ("name", "weak")
    )
    return with_counts.filter(~is_weak | (verdict == "live")).select(
        *("key", name.alias("kind"), col("kind").alias("kind_order"), "start", "end"),
        *("value_hash", "repositories", "owners", verdict.alias("verdict")),
    )


def scan_secrets(docs: DataFrame, **kwargs: object) -> DataFrame:
    """Return doc_id and ``secrets`` (sorted by start, then kind) per input row. Forward kwargs to ``find_secrets``."""
    secret = struct(
        "start", "kind_order", "end", "kind", "verdict", "repositories", "owners"
    )
    doc_secrets = (
        find_secrets(docs, **kwargs)
        .groupBy("key")
        .agg(sort_array(collect_set(secret)).alias("secrets"))
    )
    joined = join_documents(
        docs.select(document_key().alias("key")), doc_secrets, "left"
    )
    return joined.select("key.doc_id", coalesce("secrets", array()).alias("secrets"))


def _extract_matches(pattern: SecretPattern, matches: Column) -> Column:
    """Zip each match with its secret value and the preceding gap. Texts with no match are scanned only once."""
    gaps = F.slice(split("text", pattern.pattern), 1, size(matches))
    values = (
        regexp_extract_all("text", lit(pattern.pattern), pattern.group)
        if pattern.group
        else matches
    )
    return when(
        size(matches) > 0,
        arrays_zip(gaps.alias("gap"), matches.alias("whole"), values.alias("value")),
    )
