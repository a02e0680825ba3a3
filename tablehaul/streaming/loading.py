"""Streaming queries that load data into target tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tablehaul.functions.rows import has_null, quote_columns
from tablehaul.operators.merge import (
    OUTDATED,
    conform,
    flag_outdated,
    deduplicate_by_key,
)
from tablehaul.sources.arrow_tasks import is_first_in_chunk
from tablehaul.sources.exports import SLICE_COLUMN
from tablehaul.sources.pacing import WriteTuning
from tablehaul.sources.tables import Table
from tablehaul.storage.folders import Folder
from tablehaul.streaming.arrivals import start
from tablehaul.streaming.staging import stage_batch


def import_continuously(
    staged_df: DataFrame,
    target: Table,
    key_columns: Sequence[str],
    version_column: str,
    rejected_folder: Folder,
    checkpoint: Folder,
    tuning: WriteTuning | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream into the target, keeping the row with the highest ``version_column`` for each key.

    The target also stores the version and is the only state, so out-of-order rows and replayed batches do
    not change the result. A target created with this ``version_column`` resolves version conflicts itself.
    Any other target is read first to filter out stale rows. Rows with a null key go to ``rejected_folder``.
    """
    schema = target.schema
    resolves_versions = target.version == version_column

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = conform(batch_df.drop(SLICE_COLUMN), schema, key_columns)
        stage_batch(df.filter(has_null(key_columns)), rejected_folder, batch_id)
        df = deduplicate_by_key(
            df.filter(~has_null(key_columns)), key_columns, newest_by=[version_column]
        )
        if not resolves_versions:
            df = (
                flag_outdated(df, target.read(), key_columns, version_column)
                .filter(f"NOT {OUTDATED}")
                .drop(OUTDATED)
            )
        target.write(df, tuning, label=f"batch-{batch_id}")

    return start(
        staged_df.writeStream.foreachBatch(upsert_batch), checkpoint, trigger_interval
    )


def append_deduplicated(
    df: DataFrame,
    key_columns: Sequence[str],
    folder: Folder,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream on ``key_columns`` and append it to a Parquet table.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store retains every key,
    but no other columns. Use a session from ``create_stream_session``, which keeps that state on disk.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the one task that holds its state,
    so duplicates that arrive close together are first dropped map-side.
    """
    is_first = arrow_udf(is_first_in_chunk, BooleanType()).asNondeterministic()
    deduplicated_df = df.filter(
        is_first(struct(*quote_columns(key_columns)))
    ).dropDuplicates(list(key_columns))
    return start(
        deduplicated_df.writeStream.format("parquet").option("path", folder.uri),
        checkpoint,
        trigger_interval,
    )
