"""Builders for small test corpora, and reference implementations shared by operator tests. All text is synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablehaul.frames import create_small_df

COLUMNS = "doc_id long, text string, lang string, source string"

# Names that the operators use for intermediate columns, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "id",
        "size",
        "count",
        "kept",
        "score",
        "spans",
        "copies",
        "rows",
        "cut",
        "edges",
        "trimmed",
    ),
    *("found", "verdict", "host", "rule", "words", "sketch", "a.b", "two words"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "?!",
    "\x00",
    "É \u212a İ ß 𝒳 漢字",
    "two words",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generates reproducible random text from a seed."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        self.random = random.Random(seed)
        letters = "abdefghiklmnoprstuvwéß"
        word_lengths = (self.random.randint(2, 11) for _ in range(vocabulary))
        self.vocabulary = [
            "".join(self.random.choices(letters, k=length)) for length in word_lengths
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Replace ``num_edits`` randomly chosen words with random words from the vocabulary."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from texts (assigned IDs from 0) or from tuples of doc_id, text and optional lang and source."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :]) for row in rows_with_ids
    ]
    return create_small_df(spark, rows_with_defaults, COLUMNS).coalesce(partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_passed_through(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {tuple(row[-len(CLASHING_NAMES) :]) for row in result_df.collect()} == {
        CLASHING_NAMES
    }


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def connected_components(nodes: Iterable[Hashable], edges: Sequence[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
