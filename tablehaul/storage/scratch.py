"""Intermediate tables, persisted to shared storage so they survive executor loss."""

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablehaul.errors import StorageError
from tablehaul.frames import create_empty_df
from tablehaul.input_size import can_broadcast
from tablehaul.storage.folders import Folder, unique_name

QUARANTINE_COLUMN = "set_aside"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Name a new folder below ``spark.checkpoint.dir``.

    A cluster must set it. Only a local session, which is a single process, may leave it out; it then uses
    the folder that Spark keeps for the application and removes at its end. No setting is changed.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{SparkFiles.getRootDirectory()}"
    return Folder(spark, root) / unique_name(f"tablehaul-{purpose}")


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back to truncate lineage."""
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark, "table")
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def materialize_with_stats(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of a large table so join planning uses its actual size."""
    return summary_df if can_broadcast(summary_df) else materialize(summary_df)


def quarantine_rows(rows: DataFrame, condition: Column, folder: Folder) -> DataFrame:
    """Write rows matching ``condition`` to the ``quarantine_folder`` and return the remaining rows.

    Both partitions are written in one pass, so an expensive condition is evaluated only once per row.
    """
    rows.withColumn(QUARANTINE_COLUMN, condition.eqNullSafe(True)).write.partitionBy(
        QUARANTINE_COLUMN
    ).parquet(folder.uri)
    return read_quarantine(folder, rows.schema, aside=False)


def quarantine_folder(folder: Folder, aside: bool = True) -> Folder:
    """Return the partition folder for quarantined rows, or accepted rows if not ``aside``. Exists only if non-empty."""
    return folder / f"{QUARANTINE_COLUMN}={str(aside).lower()}"


def read_quarantine(
    folder: Folder, schema: StructType, aside: bool = True
) -> DataFrame:
    """Read the rows quarantined by ``quarantine_rows``, or the accepted rows if ``aside`` is false."""
    partition = quarantine_folder(folder, aside)
    return (
        folder.spark.read.schema(schema).parquet(partition.uri)
        if partition.exists()
        else create_empty_df(folder.spark, schema)
    )
