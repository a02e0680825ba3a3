"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

A stage takes a session, the documents, and the directory of the other tables (``labels`` and ``benchmark``), and
returns documents with the same columns. Extra columns pass through regardless of name, and empty input gives empty
output. Null and empty texts are never flagged as toxic, duplicate or contaminated, so they reach the mixing stage
with size 0.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablehaul.llm.decontamination import drop_contaminated
from tablehaul.llm.frames import materialize, materialize_temporarily
from tablehaul.llm.line_dedup import drop_repeated_lines
from tablehaul.llm.minhash import drop_near_duplicates
from tablehaul.llm.mixing import mix_sources
from tablehaul.llm.queries import MIX_CONFIG, read_table, read_training_labels
from tablehaul.llm.toxicity import drop_toxic


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold. Duplicate rows get the same result."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents left without words and update ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, with source weights cycling 5, 2, 1 and a budget of 150% of the word count."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is kept as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialize_temporarily(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
