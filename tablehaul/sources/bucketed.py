"""Parquet folders in Spark's native bucketed layout, which can be joined on the key without a shuffle.

Spark only reads bucketing metadata from its catalog, so the folders are registered as an external table while they
are written or joined. Dropping an external table leaves its files in place.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablehaul.functions.rows import quote_columns
from tablehaul.storage.folders import Folder

BUCKET_COLUMN = "key_bucket"


def can_bucket(schema: StructType, key: Sequence[str]) -> bool:
    """Return whether Spark can bucket by the key columns. It does not support bucketing by collated strings."""
    return not any(" collate " in schema[name].dataType.simpleString() for name in key)


def write_bucketed(
    writer: DataFrameWriter, folder: Folder, key: Sequence[str], count: int
) -> None:
    """Write Parquet files bucketed by ``key`` to a new folder. Each file name contains its bucket ID."""
    with _temporary_table(folder.spark) as table:
        writer.bucketBy(count, *key).saveAsTable(
            table, format="parquet", path=folder.uri
        )


@contextmanager
def read_bucketed(
    root: Folder,
    paths: Mapping[int, str],
    schema: StructType,
    key: Sequence[str],
    count: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame over the given bucket folders under ``root``. It is only valid inside the ``with`` block."""
    spark = root.spark
    partition_specs = " ".join(
        f"PARTITION ({BUCKET_COLUMN} = {bucket}) LOCATION {_sql_string_literal(path)}"
        for bucket, path in paths.items()
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}, {BUCKET_COLUMN} INT) USING parquet PARTITIONED BY ({BUCKET_COLUMN}) "
            f"CLUSTERED BY ({', '.join(quote_columns(key))}) INTO {count} BUCKETS LOCATION {_sql_string_literal(root.uri)}"
        )
        spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
        yield spark.table(table).drop(BUCKET_COLUMN)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.tablehaul_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
