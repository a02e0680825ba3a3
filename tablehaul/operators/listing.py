"""Reports on a listing of staged files with columns ``site``, ``object_path``, ``size_bytes`` and ``modified_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    substring_index,
    when,
)

from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.folders import SUCCESS_MARKER
from tablehaul.storage.scratch import materialize_with_stats

# Run folders are named <id>_<epoch milliseconds>, with a 13-digit timestamp.
_RUN_PATH_PATTERN = r"(?s)\A([^/]+)_([0-9]{13})/(.*)"


def _is_data_file(path_column: str) -> Column:
    """Check that no path segment starts with ``_`` or ``.`` (markers, checksum files and temporary folders)."""
    return ~col(path_column).rlike(r"(?:\A|/)[_.]")


def build_inventory(listing: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes per site under every ``prefix``, including the empty root prefix.

    Files are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    folder = left(
        "object_path",
        length("object_path") - length(substring_index("object_path", "/", -1)),
    )
    files = listing.select(
        "site",
        folder.alias("prefix"),
        lit(1).alias("file_count"),
        col("size_bytes").alias("total_bytes"),
        col("size_bytes").alias("largest_bytes"),
        _is_data_file("object_path").cast("long").alias("data_files"),
        when(_is_data_file("object_path"), col("size_bytes"))
        .otherwise(0)
        .alias("data_bytes"),
        col("modified_at").alias("last_modified"),
    )
    max_columns = ("largest_bytes", "last_modified")
    agg_exprs = [
        (F.max if name in max_columns else F.sum)(name).alias(name)
        for name in files.columns[2:]
    ]

    depth = explode(sequence(lit(0), regexp_count("prefix", lit("/"))))
    ancestor = expr(
        "if(depth = 0, '', substring_index(prefix, '/', depth) || '/') AS prefix"
    )
    folders = files.groupBy("site", "prefix").agg(*agg_exprs)
    return folders.withColumn("depth", depth).groupBy("site", ancestor).agg(*agg_exprs)


def get_run_status(listing: DataFrame) -> DataFrame:
    """Summarize each run folder's data files, leftover temporary files and ``finished`` status.

    ``is_latest`` flags the most recent finished run per site and export ID.
    """
    files = listing.filter(col("object_path").rlike(_RUN_PATH_PATTERN)).select(
        "site",
        "size_bytes",
        regexp_extract("object_path", _RUN_PATH_PATTERN, 1).alias("export_id"),
        regexp_extract("object_path", _RUN_PATH_PATTERN, 2)
        .try_cast("long")
        .alias("run_ms"),
        regexp_extract("object_path", _RUN_PATH_PATTERN, 3).alias("inner_path"),
    )
    runs = materialize_with_stats(
        files.withColumn("is_data", _is_data_file("inner_path"))
        .groupBy("site", "export_id", "run_ms")
        .agg(
            expr("count_if(is_data) AS data_files"),
            expr("sum(if(is_data, size_bytes, 0)) AS data_bytes"),
            expr("count_if(startswith(inner_path, '_temporary/')) AS leftover_files"),
            expr(f"bool_or(inner_path = '{SUCCESS_MARKER}') AS finished"),
        )
    )
    latest_runs = (
        runs.filter("finished")
        .groupBy("site", "export_id")
        .agg(F.max("run_ms").alias("latest_ms"))
    )
    return skew_aware_join(
        runs, latest_runs, ["site", "export_id"], spread_by=["run_ms"]
    ).selectExpr(*runs.columns, "run_ms <=> latest_ms AS is_latest")


def find_copy_mismatches(
    listing: DataFrame, source_site: str, target_site: str
) -> DataFrame:
    """Find paths that differ between two sites after a copy. ``problem`` is 'missing', 'extra' or 'size'."""

    def get_file_sizes(site: str, alias: str) -> DataFrame:
        return listing.filter(col("site") == site).selectExpr(
            "object_path", f"size_bytes AS {alias}"
        )

    joined_df = get_file_sizes(source_site, "source_bytes").join(
        get_file_sizes(target_site, "target_bytes"), "object_path", "full"
    )
    return joined_df.filter("NOT source_bytes <=> target_bytes").selectExpr(
        "object_path",
        "if(contains(object_path, '/'), substring_index(object_path, '/', 1), '') AS folder",
        "if(target_bytes IS NULL, 'missing', if(source_bytes IS NULL, 'extra', 'size')) AS problem",
        "source_bytes",
        "target_bytes",
    )
