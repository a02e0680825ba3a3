"""Helpers for reading file streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablehaul.session import create_job_session
from tablehaul.storage.folders import Folder

# State can exceed executor memory, so use RocksDB, with changelog checkpointing to upload only the changes.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a job session configured for streaming queries with large state."""
    return create_job_session(spark, _STREAM_SETTINGS)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, which may be a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Folder(spark, path)
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    return reader.parquet(
        source.uri.removesuffix(source.name) + "{" + source.name + "}"
        if source.is_file()
        else source.uri
    )


def start(
    writer: DataStreamWriter, checkpoint: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that processes available data or, given an interval such as '1 minute', runs until stopped."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint.uri).trigger(**trigger).start()
    )
