"""Test environment with a source, a staging root and a target in one temporary directory."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablehaul import JobSpec, parse_job
from tablehaul.frames import create_small_df
from tablehaul.sources.exports import Export
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.storage.folders import Folder

ITEM_SCHEMA = "id bigint, name string, made timestamp"


def utc_time(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def table_entry(table: str = "items", **overrides: object) -> dict:
    """Build a table entry for a job config."""
    return {
        "keyspace": "shop",
        "table": table,
        "tempView": table,
        "id": table,
        **overrides,
    }


class Site:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.staging = self.folder("staging")

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, str(self.root / name))

    def frame(self, rows: Iterable[Sequence], schema: str = ITEM_SCHEMA) -> DataFrame:
        return create_small_df(self.spark, rows, schema).coalesce(1)

    def put_source(
        self, rows: Iterable[Sequence], table: str = "items", schema: str = ITEM_SCHEMA
    ) -> None:
        self.frame(rows, schema).write.mode("overwrite").parquet(
            str(self.root / "source" / table)
        )

    def put_run(
        self, path: str, rows: Iterable[Sequence], schema: str = ITEM_SCHEMA
    ) -> None:
        """Stage plain Parquet files to simulate an export from an external tool."""
        self.frame(rows, schema).write.parquet((self.staging / path).uri)

    def put_csv_run(self, path: str, *file_contents: str) -> None:
        """Stage CSV files without a schema to simulate an export from an external tool."""
        run_dir = self.root / "staging" / path
        run_dir.mkdir(parents=True)
        for index, content in enumerate(file_contents):
            (run_dir / f"part-{index}.csv").write_bytes(content.encode())
        (run_dir / "_SUCCESS").touch()

    def put_target(
        self,
        rows: Iterable[Sequence] = (),
        table: str = "items",
        schema: str = ITEM_SCHEMA,
        version: str | None = None,
    ) -> KeyedTable:
        """Create a target table with its first column as the primary key."""
        seed_df = self.frame(rows, schema)
        seed_path = str(self.root / "starting_rows" / table)
        seed_df.write.parquet(seed_path)
        return self.target(table).create(
            seed_df.schema, seed_df.columns[:1], seed_path, version
        )

    def target(self, table: str = "items") -> KeyedTable:
        return KeyedTable(self.folder("target") / table)

    def shared_export(self, table: str = "items") -> Export:
        return Export(self.staging / "shop" / table)

    def document(self, *tables: dict, **overrides: object) -> dict:
        return {
            "name": "move",
            "source": {"path": f"{self.root}/source/{{table}}"},
            "target": {
                "format": "keyed-parquet",
                "path": f"{self.root}/target/{{table}}",
            },
            "stagingRoot": self.staging.uri,
            "sharedStorage": True,
            "tables": list(tables) or [table_entry()],
            **overrides,
        }

    def job(self, *tables: dict, **overrides: object) -> JobSpec:
        return parse_job(self.document(*tables, **overrides))
