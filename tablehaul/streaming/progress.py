"""Track migration progress from the stream of files arriving in its staging locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tablehaul.functions.periods import to_utc_date
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.storage.folders import SUCCESS_MARKER, Folder
from tablehaul.storage.scratch import materialize
from tablehaul.streaming.arrivals import start


def track_landed_files(
    listing_df: DataFrame,
    totals_table: KeyedTable,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of ``file_count``, ``total_bytes`` and ``finished_exports`` per site and UTC day.

    The table is created if it does not exist. Late files are never dropped, and the state is one row per site
    and day. Each batch upserts full totals for the affected days rather than increments, so writes are idempotent.
    """
    daily_df = listing_df.groupBy("site", to_utc_date("modified_at").alias("day")).agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if(col("object_path").endswith(f"/{SUCCESS_MARKER}")).alias(
            "finished_exports"
        ),
    )
    if not totals_table.exists():
        totals_table.create(daily_df.schema, ["site", "day"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.write(materialize(batch_df), label=f"batch-{batch_id}")

    return start(
        daily_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        trigger_interval,
    )


def add_cumulative_bytes(daily_df: DataFrame) -> DataFrame:
    """Add ``bytes_so_far`` to daily totals: the running total of bytes per site, including the current day."""
    return daily_df.withColumn(
        "bytes_so_far",
        F.sum("total_bytes").over(Window.partitionBy("site").orderBy("day")),
    )
