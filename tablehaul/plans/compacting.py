"""Compaction of overlapping exports, to reduce the files transferred and the writes to the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, size

from tablehaul.functions.rows import has_null, columns_except, quote_columns
from tablehaul.operators.merge import deduplicate_by_key
from tablehaul.sources.exports import Export
from tablehaul.sources.formats import FileFormat
from tablehaul.storage.folders import Folder


def compact_runs(
    staged_df: DataFrame,
    key: Sequence[str],
    output_folder: Folder,
    quarantine_folder: Folder,
) -> Export:
    """Write the latest row per key, by ``run_ms``, to a new export in ``output_folder``.

    Importing it is equivalent to importing all runs from oldest to newest. Each row has the metadata columns
    ``run_ms``, ``run_count`` (runs containing its key) and ``copy_count`` (rows with its key), which are
    dropped on import. Rows with a null key column are written to ``quarantine_folder``.
    """
    # A distinct count would shuffle the rows twice. The collected set is bounded by the number of runs.
    aggregations = {
        "run_count": size(collect_set("run_ms")).cast("long"),
        "copy_count": count("*"),
    }
    metadata_columns = ["run_ms", *aggregations]
    latest_df = deduplicate_by_key(
        staged_df.filter(~has_null(key)), key, newest_by=["run_ms"], totals=aggregations
    )

    export = Export(output_folder)
    export.refuse_existing()
    staged_df.filter(has_null(key)).write.parquet(quarantine_folder.uri)
    columns = quote_columns(
        [*columns_except(latest_df, metadata_columns), *metadata_columns]
    )
    export.create(latest_df.select(columns), FileFormat(), key, metadata_columns)
    return export
