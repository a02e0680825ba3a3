"""List the files in staging locations as a DataFrame."""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import StorageError
from tablehaul.frames import create_small_df, union_all
from tablehaul.sources.arrow_tasks import list_folders
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import is_local_mode, materialize, scratch_folder

_ENTRY_SCHEMA = "site string, root string, object_path string, is_folder boolean, size_bytes bigint, modified_at timestamp"


def list_files(spark: SparkSession, site_roots: Mapping[str, str]) -> DataFrame:
    """Recursively list the files under each site's root: ``object_path``, ``site``, ``size_bytes``, ``modified_at``.

    Spark's file sources skip marker, hidden and empty files, which are needed to distinguish a finished export
    from a broken one. Tasks therefore list the folders directly, breadth-first.
    """
    roots = [
        (site, Folder(spark, root).uri, "", True, None, None)
        for site, root in site_roots.items()
    ]
    folders_df = create_small_df(spark, roots, _ENTRY_SCHEMA)
    level_dfs = []
    scratch = scratch_folder(spark, "listing")
    for depth in count():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "site", "object_path"
        )
        level_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(list_folders, _ENTRY_SCHEMA),
                scratch / str(depth),
            )
        )
        folders_df = level_dfs[-1].filter("is_folder")
        if folders_df.isEmpty():
            return (
                union_all(level_dfs)
                .filter("NOT is_folder")
                .select("object_path", "site", "size_bytes", "modified_at")
            )


def require_shared_storage(folder: Folder) -> None:
    """On a cluster, raise ``StorageError`` if a task sees no entries in a ``file:`` folder known to be non-empty."""
    spark = folder.spark
    if is_local_mode(spark) or not folder.uri.startswith("file:"):
        return
    num_tasks = spark.sparkContext.defaultParallelism
    probes_df = create_small_df(
        spark,
        [(str(task), folder.uri, "", True, None, None) for task in range(num_tasks)],
        _ENTRY_SCHEMA,
    )
    if (
        probes_df.repartition(num_tasks)
        .mapInArrow(list_folders, _ENTRY_SCHEMA)
        .select("site")
        .distinct()
        .count()
        < num_tasks
    ):
        raise StorageError(
            f"not every executor sees {folder}; mount the volume everywhere, or name a shared workRoot"
        )
