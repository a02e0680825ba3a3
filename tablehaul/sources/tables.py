"""Tables backed by a Spark data source."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablehaul.frames import create_empty_df, conform_to_schema
from tablehaul.sources.arrow_tasks import ParquetRowGroupSink
from tablehaul.sources.batches import write_in_batches
from tablehaul.sources.pacing import Rescan, Writer, WriteTuning, write_paced
from tablehaul.storage.folders import Folder


class Table(Protocol):
    """Interface for source and target tables."""

    upserts: bool
    """Whether a write replaces the existing row with the same key."""

    @property
    def schema(self) -> StructType:
        """The table schema. Fails if the table does not exist."""

    @property
    def key(self) -> Sequence[str]:
        """The key columns, if the table exposes them."""

    @property
    def version(self) -> str | None:
        """The version column the table uses to prevent stale rows from overwriting newer ones, if any."""

    def create(self, schema: StructType, key: Sequence[str]) -> object:
        """Create an empty table. Fails if it already exists."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def write(
        self,
        df: DataFrame,
        tuning: WriteTuning | None = None,
        label: str = "",
        rescan: Rescan | None = None,
    ) -> DataFrame | None:
        """Write rows with some or all of the table's columns, throttled by ``tuning`` if given.

        Returns the batch receipts from ``write_in_batches`` if the library handled the batching.
        """


class PlainTable:
    """An unkeyed table in any Spark format. Writes append without deduplicating."""

    upserts = False
    key: Sequence[str] = ()
    version = None

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self._spark = spark
        self._format = source_format
        self._options = dict(options)

    @cached_property
    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self._spark.read.format(self._format).options(**self._options).load()

    def write(
        self,
        df: DataFrame,
        tuning: WriteTuning | None = None,
        label: str = "",
        rescan: Rescan | None = None,
    ) -> DataFrame | None:
        df = conform_to_schema(df, self.schema)
        conformed_rescan = rescan and (
            lambda files: conform_to_schema(rescan(files), self.schema)
        )
        if tuning is None:
            return self.append(df)
        if self._format == "parquet":
            sink = ParquetRowGroupSink(
                Folder(self._spark, self._options["path"]).uri, self.schema.json()
            )
            return write_in_batches(df, tuning, sink, rescan=conformed_rescan)
        return self._append_paced(df, tuning, conformed_rescan)

    def exists(self) -> bool:
        """Return whether the table's folder exists. Only applies to file-based tables."""
        return Folder(self._spark, self._options["path"]).exists()

    def create(self, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table. Fails if it already exists."""
        create_empty_df(self._spark, schema).write.format(self._format).options(
            **self._options
        ).save()

    def append(self, df: DataFrame, tuning: WriteTuning | None = None) -> None:
        """Append the DataFrame unchanged in a single write."""
        options = self._options | (self._tuning_options(tuning) if tuning else {})
        df.write.format(self._format).options(**options).mode("append").save()

    def _append_paced(
        self, df: DataFrame, tuning: WriteTuning, rescan: Rescan | None
    ) -> None:
        def write_splits(writer: Writer) -> None:
            for split in writer.splits:
                self.append(
                    split, replace(tuning, concurrent_writes=writer.concurrent_writes)
                )

        # Concurrent Spark writes to the same folder would delete each other's temporary files.
        write_paced(
            df,
            replace(tuning, concurrent_writes=1) if "path" in self._options else tuning,
            write_splits,
            rescan,
        )

    def _tuning_options(self, tuning: WriteTuning) -> dict[str, object]:
        """Map the batch limits to format-specific write options."""
        return {"batchsize": tuning.batch_rows} if self._format == "jdbc" else {}
