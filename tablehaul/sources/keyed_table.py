"""A Parquet table with a primary key, for file-based targets.

Rows are bucketed by a hash of their key. Each write (a *load*) merges its rows into the affected buckets, rewrites
them, and then commits their locations to the journal. Reads are therefore plain scans, other buckets keep their
files, and a failed load is never visible. ``compact`` produces plain Parquet files for cutover.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, expr, struct
from pyspark.sql.types import StructType

from tablehaul.errors import SchemaError, StorageError, TransferError
from tablehaul.frames import create_empty_df
from tablehaul.functions.rows import (
    to_comparable,
    has_null,
    columns_except,
    quote_column,
    quote_columns,
)
from tablehaul.operators.merge import ACTION, DELETE, conform, deduplicate_by_key
from tablehaul.sources.arrow_tasks import ParquetRowGroupSink
from tablehaul.sources.batches import write_in_batches
from tablehaul.sources.bucketed import (
    BUCKET_COLUMN,
    read_bucketed,
    can_bucket,
    write_bucketed,
)
from tablehaul.sources.pacing import Rescan, WriteTuning
from tablehaul.storage.folders import Folder, Journal, unique_name

# Per-row metadata: the load that last wrote the row and the load that first inserted its key; 0 for base rows.
LOAD_NO = "_load_no"
FIRST_LOAD_NO = "_first_load_no"

# The SQL condition under which a key counts towards each load metric.
LOAD_METRIC_CONDITIONS = {
    "written_rows": "_writes",
    "inserted_rows": "_writes AND _old IS NULL",
    "replaced_rows": "_writes AND _old IS NOT NULL",
    "changed_rows": "_writes AND _old IS NOT NULL AND NOT _same",
    "unchanged_rows": "_writes AND _old IS NOT NULL AND _same",
    "deleted_rows": "_deletes AND _old IS NOT NULL",
}


@dataclass(frozen=True)
class TableState:
    """A snapshot of a keyed table's metadata.

    Rows are read from ``base``, the path of the initial data, until a load distributes them into ``buckets``, which
    maps each bucket to its folder. ``version`` names a column whose highest value takes precedence over load order.
    ``loads`` holds each load's ``load_no``, ``label``, ``LOAD_METRIC_CONDITIONS`` counts and resulting ``target_rows``.
    A ``clustered`` table uses Spark's native bucketing, so a merge shuffles only the incoming rows.
    """

    columns: dict
    key: list[str]
    bucket_count: int
    version: str | None = None
    base: str | None = None
    buckets: dict[int, str] = field(default_factory=dict)
    loads: tuple[dict, ...] = ()
    clustered: bool = False

    @classmethod
    def after(cls, before: TableState | None, record: dict) -> TableState:
        """Return the state after applying a journal record, which either redefines the table or describes a load."""
        if "table" in record:
            return cls(**record["table"])
        unchanged_buckets = {
            bucket: before.buckets[bucket]
            for bucket in before.buckets.keys() - record["merged"]
        }
        buckets = unchanged_buckets | dict.fromkeys(record["written"], record["folder"])
        return replace(
            before, base=None, buckets=buckets, loads=(*before.loads, record["load"])
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def stored_schema(self) -> StructType:
        return self.schema.add(LOAD_NO, "integer").add(FIRST_LOAD_NO, "integer")


class KeyedTable:
    """A keyed table stored in a folder. Reads return snapshots that remain valid and unchanged after later loads."""

    upserts = True

    def __init__(self, folder: Folder):
        self.folder = folder
        self._spark = folder.spark
        self._journal = Journal(folder / "_journal", TableState.after)

    def create(
        self,
        schema: StructType,
        key: Sequence[str],
        base_path: str | None = None,
        version: str | None = None,
        buckets: int | None = None,
    ) -> KeyedTable:
        """Create the table, either empty or seeded from Parquet files with unique keys at ``base_path``.

        The base files are never modified, and columns missing from them start as null. With a ``version`` column, an
        incoming row only replaces a row whose version is null or no greater than its own. ``buckets`` defaults to the
        number of shuffle partitions, so that each merge task writes one file.
        """
        if not key or set(key) - set(schema.names):
            raise SchemaError(
                f"the key {list(key)} must be one or more of the columns {schema.names}"
            )
        if version and (version in key or version not in schema.names):
            raise SchemaError(f"the version {version} must be a column outside the key")
        base = base_path and Folder(self._spark, base_path)
        if base and not base.exists():
            raise StorageError(f"there are no starting rows at {base}")
        bucket_count = buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        state = TableState(
            schema.toNullable().jsonValue(),
            list(key),
            bucket_count,
            version,
            base and base.uri,
        )
        self._journal.record(
            1, {"table": asdict(replace(state, clustered=can_bucket(schema, key)))}
        )
        return self

    def exists(self) -> bool:
        return self._journal.latest()[0] > 0

    def state(self) -> TableState:
        return self._latest()[1]

    @property
    def schema(self) -> StructType:
        return self.state().schema

    @property
    def key(self) -> list[str]:
        return self.state().key

    @property
    def version(self) -> str | None:
        return self.state().version

    def load_labels(self) -> dict[int, str]:
        """Return the label of each load since the last compaction, keyed by load number, oldest first."""
        return {load["load_no"]: load["label"] for load in self.state().loads}

    def read(self, with_loads: bool = False) -> DataFrame:
        """Return the current rows, optionally with the ``LOAD_NO`` and ``FIRST_LOAD_NO`` columns."""
        df = self._stored(self.state())
        return df if with_loads else df.drop(LOAD_NO, FIRST_LOAD_NO)

    def write(
        self,
        rows: DataFrame,
        tuning: WriteTuning | None = None,
        label: str = "",
        rescan: Rescan | None = None,
        row_bytes: Column | None = None,
    ) -> DataFrame | None:
        """Upsert rows by key. Columns missing from ``rows`` keep their stored values.

        Rows are deduplicated by key deterministically, and a null in any key column fails the load. With ``tuning``,
        the rows are staged in size-limited batches before the merge, and their receipts are returned.
        """
        number, state = self._latest()
        receipts_df = None
        if tuning:
            staging_folder = self.folder / unique_name(f"received-{number}")
            staging_folder.create()
            receipts_df = write_in_batches(
                rows,
                tuning,
                ParquetRowGroupSink(staging_folder.uri),
                state.key,
                row_bytes,
                rescan,
            )
            rows = rows.sparkSession.read.schema(rows.schema).parquet(
                staging_folder.uri
            )
        self._journal.record(number + 1, self._merge(rows, state, number, label))
        return receipts_df

    def apply(
        self, changes_df: DataFrame, tuning: WriteTuning | None = None, label: str = ""
    ) -> None:
        """Atomically apply full rows with an ``ACTION`` column: deletes remove their key, the rest are upserted."""
        if version := self.version:
            raise TransferError(
                f"{self.folder} only moves forward by {version}; it takes no change sets"
            )
        self.write(changes_df, tuning, label)

    def compact(self) -> Folder:
        """Rewrite the current rows to a single plain Parquet folder, which becomes the table's new base."""
        number, state = self._latest()
        folder = self.folder / unique_name("base")
        self.read().write.parquet(folder.uri)
        self._journal.record(
            number + 1,
            {"table": asdict(replace(state, base=folder.uri, buckets={}, loads=()))},
        )
        return folder

    def superseded(self) -> list[str]:
        """Return the paths in the table folder that are no longer referenced, for the storage owner to delete."""
        state, paths = self.state(), []
        live_paths = {
            state.base,
            self._journal.folder.uri,
            *self._bucket_paths(state).values(),
        }
        for folder in (self.folder / name for name in self.folder.folders()):
            subfolders = (
                folder.folders() if folder.name in state.buckets.values() else [""]
            )
            paths += [(folder / subfolder).uri for subfolder in subfolders]
        return [path for path in paths if path not in live_paths]

    def _latest(self) -> tuple[int, TableState]:
        number, state = self._journal.latest()
        if state is None:
            raise StorageError(f"there is no table at {self.folder}")
        return number, state

    def _bucket_paths(
        self, state: TableState, buckets: Collection[int] | None = None
    ) -> dict[int, str]:
        selected = (
            state.buckets.keys() if buckets is None else state.buckets.keys() & buckets
        )
        return {
            bucket: f"{self.folder}/{state.buckets[bucket]}/{BUCKET_COLUMN}={bucket}"
            for bucket in sorted(selected)
        }

    def _stored(
        self, state: TableState, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if state.base:
            base_df = self._spark.read.schema(state.schema).parquet(state.base)
            return base_df.selectExpr(
                *quote_columns(state.schema.names),
                f"0 AS {LOAD_NO}",
                f"0 AS {FIRST_LOAD_NO}",
            )
        schema = state.stored_schema
        paths = self._bucket_paths(state, buckets).values()
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _stored_for_join(
        self, state: TableState, buckets: Collection[int]
    ) -> AbstractContextManager[DataFrame]:
        if state.clustered and (paths := self._bucket_paths(state, buckets)):
            return read_bucketed(
                self.folder, paths, state.stored_schema, state.key, state.bucket_count
            )
        return nullcontext(self._stored(state, buckets))

    def _merge(
        self, rows: DataFrame, state: TableState, number: int, label: str
    ) -> dict:
        """Rewrite the buckets affected by ``rows`` and return the journal record that commits the load."""
        rows = conform(rows, state.schema.add(ACTION, "string"), state.key)
        # Use the same hash as Spark's shuffle partitioning on the key.
        bucket_expr = expr(
            f"pmod(hash({', '.join(quote_columns(state.key))}), {state.bucket_count}) AS {BUCKET_COLUMN}"
        )
        affected_buckets = (
            {bucket for (bucket,) in rows.select(bucket_expr).distinct().collect()}
            if state.buckets
            else set()
        )

        observation = Observation()
        metric_conditions = LOAD_METRIC_CONDITIONS | {"old_rows": "_old IS NOT NULL"}
        folder = self.folder / unique_name(f"load-{number}")
        with self._stored_for_join(state, affected_buckets) as stored_df:
            joined_df = _join_with_stored(
                deduplicate_by_key(rows, state.key), stored_df, state
            ).observe(
                observation,
                count_if(expr("_new IS NOT NULL") & has_null(state.key)).alias(
                    "null_keys"
                ),
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in metric_conditions.items()
                ),
            )
            _write_buckets(
                _resolved(joined_df, state, number).select("*", bucket_expr),
                folder,
                state,
            )

        metrics = dict.fromkeys([*metric_conditions, "null_keys"], 0) | observation.get
        written_buckets = {
            int(name.removeprefix(f"{BUCKET_COLUMN}="))
            for name in folder.folders()
            if name.startswith(BUCKET_COLUMN)
        }
        if null_key_count := metrics.pop("null_keys"):
            raise TransferError(
                f"{null_key_count} rows have a null in the key {state.key}; nothing was loaded"
            )
        if written_buckets & state.buckets.keys() - affected_buckets:
            raise TransferError(
                "the rows changed while they were being read; nothing was loaded"
            )
        old_row_count = metrics.pop("old_rows")
        row_count = (
            state.loads[-1]["target_rows"] if state.loads else old_row_count
        ) + metrics["inserted_rows"]
        load = {
            "load_no": number,
            "label": label,
            **metrics,
            "target_rows": row_count - metrics["deleted_rows"],
        }
        return {
            "folder": folder.name,
            "merged": sorted(affected_buckets),
            "written": sorted(written_buckets),
            "load": load,
        }


def _write_buckets(rows: DataFrame, folder: Folder, state: TableState) -> None:
    writer = rows.write.partitionBy(BUCKET_COLUMN).option("compression", "zstd")
    if state.clustered:
        write_bucketed(writer, folder, state.key, state.bucket_count)
    else:
        writer.parquet(folder.uri)


def _join_with_stored(
    rows: DataFrame, stored_df: DataFrame, state: TableState
) -> DataFrame:
    """Full outer join ``_new`` and ``_old`` values on the key, adding ``_writes``, ``_deletes`` and ``_same`` flags."""
    input_columns = columns_except(rows, [*state.key, ACTION])
    delete_condition = f"{ACTION} <=> '{DELETE}'" if ACTION in rows.columns else "false"
    new_df = rows.select(
        *quote_columns(state.key),
        struct(
            *quote_columns(input_columns), expr(f"{delete_condition} AS _deletes")
        ).alias("_new"),
    )
    old_df = stored_df.select(
        *quote_columns(state.key),
        struct(*quote_columns(columns_except(stored_df, state.key))).alias("_old"),
    )

    write_condition = "_new._deletes IS FALSE"
    if state.version in input_columns:
        version = quote_column(state.version)
        write_condition += f" AND (_old.{version} IS NULL OR (_new.{version} >= _old.{version}) IS TRUE)"
    value_schema = StructType([state.schema[name] for name in input_columns])
    row_images = [
        to_comparable(
            struct(*(f"{side}.{name}" for name in quote_columns(input_columns))),
            value_schema,
        )
        for side in ("_new", "_old")
    ]
    return new_df.join(old_df, state.key, "full").withColumns(
        {
            "_writes": expr(write_condition),
            "_deletes": expr("_new._deletes IS TRUE"),
            "_same": row_images[0] == row_images[1],
        }
    )


def _resolved(pairs: DataFrame, state: TableState, number: int) -> DataFrame:
    """Apply the upserts and deletes in ``pairs`` and return the new contents of the buckets."""
    input_columns = pairs.schema["_new"].dataType.names

    def build_merge_expr(name: str) -> str:
        column = quote_column(name)
        if name in state.key:
            return column
        return (
            f"if(_writes, _new.{column}, _old.{column}) AS {column}"
            if name in input_columns
            else f"_old.{column}"
        )

    return pairs.filter("NOT _deletes").selectExpr(
        *map(build_merge_expr, state.schema.names),
        f"if(_writes, {number}, _old.{LOAD_NO}) AS {LOAD_NO}",
        f"coalesce(_old.{FIRST_LOAD_NO}, {number}) AS {FIRST_LOAD_NO}",
    )
