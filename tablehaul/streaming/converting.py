"""Streaming conversion of raw CSV exports to typed Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablehaul.operators.csv_records import LINEAGE_COLUMNS, validate_records
from tablehaul.storage.folders import Folder
from tablehaul.streaming.arrivals import start
from tablehaul.streaming.staging import stage_batch, read_staged_batches


def convert_csv_continuously(
    records_df: DataFrame,
    landing_path: str,
    schema: StructType,
    key: Sequence[str],
    output: Folder,
    checkpoint: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming CSV records using ``schema``, keeping malformed ones with their raw text and failure reason.

    Each micro-batch is parsed once and written in one pass. Records are validated against their own file's header.
    If a CSV file spans batches, its header is looked up in ``landing_path``, so any batch size works.
    """

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        headerless_files_df = (
            batch_df.groupBy("csv_id")
            .agg(expr("bool_or(record_no = 0) AS whole"))
            .filter("NOT whole")
        )
        if not headerless_files_df.isEmpty():
            headers_df = (
                batch_df.sparkSession.read.schema(batch_df.schema)
                .parquet(landing_path)
                .filter("record_no = 0")
            )
            batch_df = batch_df.unionByName(
                headers_df.join(headerless_files_df, "csv_id", "left_semi")
            )
        parsed_df = validate_records(batch_df, schema, key).selectExpr(
            *LINEAGE_COLUMNS,
            "`row`.*",
            "if(reason IS NULL, NULL, struct(reason, record_text)) AS _damage"
        )
        stage_batch(parsed_df, output, batch_id)

    return start(
        records_df.writeStream.foreachBatch(convert_batch), checkpoint, trigger_interval
    )


def read_typed_rows(output: Folder) -> DataFrame:
    """Read the rows converted so far, with the lineage columns ``csv_id``, ``record_no`` and ``run_ms``."""
    return read_staged_batches(output).filter("_damage IS NULL").drop("_damage")


def read_malformed_records(output: Folder) -> DataFrame:
    """Read the records quarantined so far, each with its ``reason`` and ``record_text``."""
    return (
        read_staged_batches(output)
        .filter("_damage IS NOT NULL")
        .select(*LINEAGE_COLUMNS, "_damage.*")
    )
