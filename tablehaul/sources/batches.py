"""Batched writes with strict size limits and a receipt for every row.

Connectors receive the batch limits as options and apply them in their own way. For throttled Parquet targets, the
library does the batching itself.
"""

import json
import re
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct
from pyspark.sql.types import StructField, StructType

from tablehaul.functions.rows import quote_column, raw_bytes
from tablehaul.sources.arrow_tasks import BatchSink, BatchWriter, ParquetRowGroupSink
from tablehaul.sources.pacing import Rescan, Writer, WriteTuning, write_paced
from tablehaul.storage.folders import unique_name
from tablehaul.storage.scratch import materialize, scratch_folder

# Bytes that each row adds to a batch on top of its values.
ROW_OVERHEAD = 64

_YEAR_MONTH_INTERVAL = re.compile(r'(?<=[Tt]ype":")interval (year|month)[^"]*')


def write_in_batches(
    df: DataFrame,
    tuning: WriteTuning,
    sink: BatchSink,
    key: Sequence[str] = (),
    row_bytes: Column | None = None,
    rescan: Rescan | None = None,
) -> DataFrame:
    """Write ``df`` to ``sink`` in batches, using as many concurrent writers as ``tuning`` allows.

    Every batch respects the row and byte limits unless it is a single oversized row, and no two consecutive batches
    from a writer would fit into one. Row size is ``row_bytes``, which defaults to the uncompressed size of the values
    plus ``ROW_OVERHEAD``. Returns one receipt per row with its ``key``, ``row_bytes``, ``writer_no`` (0-based),
    ``batch_no`` (1-based per writer) and the ``seconds`` that the sink took to write its batch.
    """
    receipts_folder = scratch_folder(df.sparkSession, "receipts")
    load_id = unique_name("load")
    receipts_folder.create()
    make_batch_writer = partial(
        BatchWriter,
        sink,
        ParquetRowGroupSink(receipts_folder.uri),
        tuning.batch_rows,
        tuning.batch_bytes,
    )
    row_size = (
        (raw_bytes(df.schema) + ROW_OVERHEAD if row_bytes is None else row_bytes)
        .cast("long")
        .alias("row_bytes")
    )
    columns = {field.name: _to_arrow_compatible(field) for field in df.schema}
    struct_columns = [
        struct(*map(columns.get, key), row_size).alias("receipt"),
        struct(*columns.values()).alias("row"),
    ]

    def build_writer_input(split_df: DataFrame, writer_index: int) -> DataFrame:
        """Project the rows into the input schema that ``BatchWriter`` expects."""
        writer_no = "spark_partition_id()" if tuning.per_task else writer_index
        placeholders = "bigint(NULL) AS batch_no", "double(NULL) AS seconds"
        return split_df.select(struct_columns).selectExpr(
            "*", "receipt.row_bytes", f"{writer_no} AS writer_no", *placeholders
        )

    schema = build_writer_input(df, 0).schema.toNullable()

    def write_splits(writer: Writer) -> None:
        carryover_df = None
        for split_no, (split_df, next_split_df) in enumerate(
            pairwise(chain(writer.splits, [None])), 1
        ):
            input_df = build_writer_input(split_df, writer.number)
            if carryover_df is not None:
                input_df = (
                    carryover_df.union(input_df)
                    .coalesce(1)
                    .sortWithinPartitions(asc_nulls_last("batch_no"))
                )
            unsent_df = input_df.mapInArrow(
                make_batch_writer(
                    f"{split_no:05d}-{load_id}", is_last_turn=next_split_df is None
                ),
                schema,
            )
            if next_split_df is None:
                unsent_df.write.mode("append").format("noop").save()
            else:
                carryover_df = materialize(unsent_df)

    write_paced(df, tuning, write_splits, rescan)
    return (
        df.sparkSession.read.schema(schema)
        .parquet(receipts_folder.uri)
        .select("receipt.*", "writer_no", "batch_no", "seconds")
    )


def _to_arrow_compatible(field: StructField) -> Column | str:
    """Cast year-month intervals to integer months, as Parquet stores them. PySpark cannot convert them to Arrow."""
    schema_json = StructType([field]).toNullable().json()
    if not _YEAR_MONTH_INTERVAL.search(schema_json):
        return quote_column(field.name)
    column = col(quote_column(field.name))
    for target_type in ("interval month", "integer"):
        column = column.cast(
            StructType.fromJson(
                json.loads(_YEAR_MONTH_INTERVAL.sub(target_type, schema_json))
            )[0].dataType
        )
    return column.alias(field.name)
