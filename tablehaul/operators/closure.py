"""Transitive closure of membership edges from a set of root nodes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablehaul.frames import create_empty_df
from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.scratch import materialize, scratch_folder


def find_reachable_nodes(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``roots`` (column ``node``) along ``edges`` (``node`` to ``member``).

    Returns each reachable ``node``, its ``depth`` (the shortest distance from any root) and ``nearest_root``,
    the smallest root at that distance. Each node is expanded once, even in a cyclic graph, and tracks a
    single root rather than a list. Each level is written to shared storage exactly once, so query plans
    stay short and an executor failure requires recomputing at most one level.
    """
    spark = roots.sparkSession
    levels_dir = scratch_folder(roots.sparkSession, "levels")
    # The shuffle from distinct() also distributes the members of a very large group across many files.
    edges = materialize(edges.select("node", "member").distinct())
    frontier = roots.selectExpr("node", "node AS nearest_root", "0 AS depth").distinct()
    schema = frontier.schema
    visited_df = create_empty_df(spark, schema)
    for depth in count():
        frontier.write.mode("append").partitionBy("depth").parquet(levels_dir.uri)
        if not (levels_dir / f"depth={depth}").exists():
            return visited_df.select("node", "depth", "nearest_root")
        visited_df = spark.read.schema(schema).parquet(levels_dir.uri)
        frontier = (
            skew_aware_join(
                edges,
                visited_df.filter(f"depth = {depth}"),
                ["node"],
                ["member"],
                "inner",
            )
            .groupBy(col("member").alias("node"))
            .agg(
                F.min("nearest_root").alias("nearest_root"),
                (F.min("depth") + 1).alias("depth"),
            )
            .join(visited_df.select("node"), "node", "left_anti")
        )
