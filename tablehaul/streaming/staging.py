"""Streaming queries that write to staging folders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablehaul.errors import StorageError
from tablehaul.operators.selection import select_rows
from tablehaul.operators.slicing import SlicingStrategy
from tablehaul.sources.exports import SLICE_COLUMN
from tablehaul.sources.formats import FileFormat
from tablehaul.storage.folders import Folder, unique_name
from tablehaul.streaming.arrivals import start

_BATCH_COLUMN = "micro_batch"


def stage_batch(df: DataFrame, folder: Folder, batch_id: int) -> None:
    """Atomically write a micro-batch to its own subfolder, skipping batches that are already committed."""
    if not (batch_folder := folder / f"{_BATCH_COLUMN}={batch_id}").exists():
        FileFormat().write(df, temp_folder := folder / unique_name("_draft"))
        temp_folder.rename(batch_folder)


def read_staged_batches(folder: Folder) -> DataFrame:
    """Read all micro-batches that ``stage_batch`` has written to a folder."""
    if not folder.count(f"{_BATCH_COLUMN}=*"):
        raise StorageError(f"no batch has been stored in {folder}")
    return folder.spark.read.parquet(folder.uri).drop(_BATCH_COLUMN)


def export_continuously(
    source_df: DataFrame,
    filter_text: str | None,
    slicing: SlicingStrategy,
    folder: Folder,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append rows that match the filter, including late arrivals, to a Parquet folder partitioned by slice.

    Spark's file sink logs the files of every committed batch, so reading ``folder`` returns each row exactly once.
    Rebalancing avoids small files within each batch while still spreading a skewed slice across many tasks.
    """
    df = (
        select_rows(source_df, filter_text)
        .withColumn(SLICE_COLUMN, slicing.name_of_row())
        .hint("rebalance", SLICE_COLUMN)
    )
    return start(
        df.writeStream.format("parquet")
        .partitionBy(SLICE_COLUMN)
        .option("path", folder.uri),
        checkpoint,
        trigger_interval,
    )
