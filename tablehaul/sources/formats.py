"""The Parquet and CSV staging formats. Both round-trip rows losslessly."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tablehaul.functions import csv_codec
from tablehaul.functions.rows import raw_bytes
from tablehaul.input_size import task_bytes
from tablehaul.storage.folders import Folder

PARQUET = "parquet"
CSV = "csv"
FILE_FORMATS = (PARQUET, CSV)
COMPRESSIONS = {PARQUET: ("none", "snappy", "gzip", "zstd"), CSV: ("none", "gzip")}

SOURCE_FILE_COLUMN = "_source_file"

# Multiline CSV is not splittable (one task reads each file), so the file size must be capped.
_MAX_CSV_ROWS_PER_FILE = 1_000_000
_CSV_FILES_PER_TASK = 2
_SAMPLE_FRACTION = 0.02
# Zstandard is as fast as Snappy here and produces about a third less data to store and transfer.
_DEFAULT_COMPRESSION = {PARQUET: "zstd", CSV: "none"}


@dataclass(frozen=True)
class FileFormat:
    """A staging format. ``max_rows_per_file=0`` and ``compression=None`` select the format's defaults."""

    name: str = PARQUET
    max_rows_per_file: int = 0
    compression: str | None = None

    def write(
        self, df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the folder as new files."""
        rows_per_file = self.max_rows_per_file
        if self.name == CSV and not rows_per_file:
            df, rows_per_file = _plan_csv_files(df)
        writer = (
            csv_codec.encode(df).write.options(**csv_codec.WRITE_OPTIONS)
            if self.name == CSV
            else df.write
        )
        writer = writer.options(
            maxRecordsPerFile=rows_per_file,
            compression=self.compression or _DEFAULT_COMPRESSION[self.name],
        )
        # Use a unique attempt directory so that this write cannot commit task output left over from a failed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.save(
            folder.uri,
            format=self.name,
            mode="append",
            partitionBy=list(partition_by) or None,
        )

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[Folder | str],
        schema: StructType,
        with_file: bool = False,
        **options: str,
    ) -> DataFrame:
        """Read folders or files in one scan. ``with_file`` adds the file path and size as ``SOURCE_FILE_COLUMN``."""
        reader = spark.read.options(**options)
        if self.name == CSV:
            reader = reader.options(**csv_codec.READ_OPTIONS).schema(
                csv_codec.get_encoded_schema(schema)
            )
        else:
            reader = reader.schema(schema)
        df = reader.load([str(path) for path in paths], format=self.name)
        if with_file:
            df = df.withColumn(
                SOURCE_FILE_COLUMN, struct("_metadata.file_path", "_metadata.file_size")
            )
        return csv_codec.decode(df, schema) if self.name == CSV else df


def _plan_csv_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the DataFrame to write as CSV and a row limit that keeps each file small enough for one task to read.

    Spark splits output files by row count, not bytes, so the data is repartitioned evenly first if a run of wide rows
    would produce an oversized file. Sampling only affects file sizes, never which rows are written.
    """
    sample_df = csv_codec.encode(df.sample(_SAMPLE_FRACTION, seed=0))
    max_bytes = task_bytes(df)
    row_sizes_df = sample_df.select(
        monotonically_increasing_id().alias("place"),
        raw_bytes(sample_df.schema).alias("bytes"),
    )
    try:
        avg_row_bytes, total_bytes = (
            row_sizes_df.persist()
            .agg(avg("bytes"), F.sum("bytes") / _SAMPLE_FRACTION)
            .first()
        )
        rows_per_file = min(
            math.ceil(max_bytes / _CSV_FILES_PER_TASK / (avg_row_bytes or 1)),
            _MAX_CSV_ROWS_PER_FILE,
        )
        file_sizes_df = row_sizes_df.groupBy(
            floor(col("place") / (rows_per_file * _SAMPLE_FRACTION))
        ).agg(F.sum("bytes").alias("bytes"))
        if (total_bytes or 0) > max_bytes and not file_sizes_df.filter(
            col("bytes") > max_bytes * _SAMPLE_FRACTION
        ).isEmpty():
            return (
                df.repartition(
                    math.ceil(total_bytes / max_bytes * _CSV_FILES_PER_TASK)
                ),
                _MAX_CSV_ROWS_PER_FILE,
            )
        return df, rows_per_file
    finally:
        row_sizes_df.unpersist()
