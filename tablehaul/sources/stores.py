"""Data stores that provide a job's source and target tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.sources.tables import PlainTable, Table
from tablehaul.sources.wide_column import WideColumnTable
from tablehaul.storage.folders import Folder

WIDE_COLUMN = "wide-column"
KEYED_PARQUET = "keyed-parquet"


@dataclass(frozen=True)
class Store:
    """A wide-column cluster, a folder of keyed Parquet tables, or any other Spark data source.

    The path and option values support ``{keyspace}`` and ``{table}`` placeholders. Options may
    contain passwords and are never printed. If ``throttled`` is false, writes run at the
    cluster's full speed.
    """

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    throttled: bool = True

    def table(self, spark: SparkSession, keyspace: str, name: str) -> Table:
        """Return a table handle without reading any data."""

        def render_template(template: str) -> str:
            return template.replace("{keyspace}", keyspace).replace("{table}", name)

        if self.format == WIDE_COLUMN:
            return WideColumnTable(spark, keyspace, name, self.options)
        if self.format == KEYED_PARQUET:
            return KeyedTable(Folder(spark, render_template(self.path)))
        options = {**self.options, "path": self.path} if self.path else self.options
        return PlainTable(
            spark,
            self.format,
            {option: render_template(value) for option, value in options.items()},
        )
