"""Executor-side Arrow code for batching rows, tracking CSV quote state, and listing and copying files.

This module has no other library imports and is pickled by value, so executors do not need the library installed.
"""

import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchSink = Callable[
    [str, pa.Schema], AbstractContextManager[Callable[[pa.Table], None]]
]
"""Opens a connection for a writer name and table schema, and yields a callable that writes one batch per call.

A retried task reopens the same name and sends the same batches.
"""

_ARROW_SCHEMES = {"s3a": "s3", "abfss": "abfs"}


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")


@dataclass(frozen=True)
class ParquetRowGroupSink:
    """A ``BatchSink`` that writes one row group per batch and one file per connection to ``folder``.

    If set, ``spark_schema`` (a JSON schema) is stored in the file metadata so that Spark infers those types on read.
    """

    folder: str
    spark_schema: str | None = None

    @contextmanager
    def __call__(
        self, name: str, schema: pa.Schema
    ) -> Iterator[Callable[[pa.Table], None]]:
        filesystem, folder = file_system(self.folder)
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with pq.ParquetWriter(
            temp_path, schema, filesystem=filesystem, store_schema=False
        ) as writer:
            if self.spark_schema:
                writer.add_key_value_metadata(
                    {"org.apache.spark.sql.parquet.row.metadata": self.spark_schema}
                )

            def write_batch(batch: pa.Table) -> None:
                columns = [
                    _fill_null_variants(column.combine_chunks()) for column in batch
                ]
                writer.write_table(
                    pa.table(columns, schema=schema), row_group_size=len(batch)
                )

            yield write_batch
        filesystem.move(temp_path, f"{folder}/{name}.parquet")


def _fill_null_variants(values: pa.Array) -> pa.Array:
    """Fill the two required fields of null variants. Spark leaves them null, which Arrow's Parquet writer rejects."""
    data_type = values.type
    if "binary not null" not in str(data_type):
        return values
    if pa.types.is_struct(data_type):
        children = [
            (field, values.field(index)) for index, field in enumerate(data_type)
        ]
        filled = [
            (
                child.fill_null(b"")
                if _is_required_binary(field)
                else _fill_null_variants(child)
            )
            for field, child in children
        ]
        return pa.StructArray.from_arrays(
            filled, fields=list(data_type), mask=values.is_null()
        )
    offsets = pa.array(values.offsets.to_numpy())
    mask = values.is_null()
    if pa.types.is_map(data_type):
        return pa.MapArray.from_arrays(
            offsets,
            values.keys,
            _fill_null_variants(values.items),
            data_type,
            mask=mask,
        )
    return pa.ListArray.from_arrays(
        offsets, _fill_null_variants(values.values), data_type, mask=mask
    )


def _is_required_binary(field: pa.Field) -> bool:
    return not field.nullable and pa.types.is_binary(field.type)


def compute_batch_ends(
    row_sizes: np.ndarray, max_rows: int, max_bytes: int
) -> list[int]:
    """Fill batches greedily and return their exclusive end offsets. A row over the byte limit gets its own batch."""
    cumulative_bytes = np.concatenate(([0], np.cumsum(row_sizes)))
    ends = [0]
    while (start := ends[-1]) < len(row_sizes):
        byte_limit_end = (
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        ends.append(max(start + 1, min(byte_limit_end, start + max_rows)))
    return ends[1:]


@dataclass(frozen=True)
class BatchWriter:
    """Writes one writer's rows from one split in batches, holding only one batch and one input chunk in memory.

    The input columns are ``receipt``, ``row``, ``row_bytes``, ``writer_no``, ``batch_no`` and ``seconds``. ``row``
    is written to ``sink``; the rest are populated and written to ``receipts``. The final batch may be partial, so
    unless this is the writer's last split, it is returned unsent with its batch number and carried into the next one.
    """

    sink: BatchSink
    receipts: BatchSink
    max_rows: int
    max_bytes: int
    turn: str
    is_last_turn: bool

    def __call__(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = self._batches(chunks)
        if (first_batch := next(batches, None)) is None:
            return
        name = f"writer-{first_batch['writer_no'][0].as_py():05d}-{self.turn}"
        first_batch_no = first_batch["batch_no"][0].as_py() or 1
        with (
            self.receipts(
                name, first_batch.drop_columns("row").schema
            ) as write_receipts,
            self.sink(name, pa.schema(first_batch["row"].type)) as write_batch,
        ):
            for batch_no, (batch, next_batch) in enumerate(
                pairwise(chain([first_batch], batches, [None])), first_batch_no
            ):
                numbered = _with_constant_column(batch, "batch_no", batch_no)
                if next_batch is None and not self.is_last_turn:
                    yield from numbered.to_batches()
                else:
                    start_time = time.perf_counter()
                    write_batch(pa.Table.from_struct_array(batch["row"]))
                    write_receipts(
                        _with_constant_column(
                            numbered, "seconds", time.perf_counter() - start_time
                        ).drop_columns("row")
                    )

    def _batches(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Regroup chunks into full batches, buffering each chunk's last batch so that the next chunk can fill it."""
        pending = []
        for chunk in filter(len, chunks):
            table = pa.concat_tables([*pending, pa.Table.from_batches([chunk])])
            ends = compute_batch_ends(
                table["row_bytes"].to_numpy(), self.max_rows, self.max_bytes
            )
            batches = [table[start:end] for start, end in pairwise([0, *ends])]
            yield from batches[:-1]
            pending = batches[-1:]
        yield from pending


def _with_constant_column(table: pa.Table, name: str, value: object) -> pa.Table:
    field = table.schema.field(name)
    values = pa.repeat(pa.scalar(value, field.type), len(table))
    return table.set_column(table.schema.get_field_index(name), field, values)


def is_first_in_chunk(identities: pa.Array) -> pa.Array:
    """Return a mask marking the first occurrence of each distinct struct in a chunk. Nulls compare equal."""
    names = [str(index) for index in range(identities.type.num_fields)]
    indexed_table = pa.table(
        [*identities.flatten(), np.arange(len(identities))], names=[*names, "place"]
    )
    first_indices = indexed_table.group_by(names, use_threads=False).aggregate(
        [("place", "min")]
    )["place_min"]
    is_first = np.zeros(len(identities), bool)
    is_first[first_indices.to_numpy()] = True
    return pa.array(is_first)


# A line's position in its block and, for each initial state of the block (outside or inside quotes): whether the line
# ends inside quotes, and the position where its record starts (null if it starts before the block).
QUOTE_STATE_SCHEMA = "place long, open_if_out boolean, start_if_out long, open_if_in boolean, start_if_in long"


def track_quote_states(
    chunks: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield ``QUOTE_STATE_SCHEMA`` structs for CSV lines, given their block and open/continue/close quote flags."""
    current_block = None
    for chunk in chunks:
        blocks, *flags = map(np.asarray, chunk)
        segments, bounds = [], [
            0,
            *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1),
            len(blocks),
        ]
        for start, end in pairwise(bounds):
            if blocks[start] != current_block:
                current_block, line_offset, prev_states = (
                    blocks[start],
                    0,
                    [(False, -1), (True, -1)],
                )
            positions, line_flags = line_offset + np.arange(end - start), [
                flag[start:end] for flag in flags
            ]
            states = [
                _compute_quote_state(positions, *line_flags, *prev_state)
                for prev_state in prev_states
            ]
            segments.append((positions, *chain.from_iterable(states)))
            line_offset, prev_states = positions[-1] + 1, [
                (is_open[-1], starts[-1]) for is_open, starts in states
            ]
        columns = [
            pa.array(column, mask=column < 0)
            for column in map(np.concatenate, zip(*segments, strict=True))
        ]
        yield pa.StructArray.from_arrays(
            columns, [field.split()[0] for field in QUOTE_STATE_SCHEMA.split(",")]
        )


def _compute_quote_state(
    positions: np.ndarray,
    opens: np.ndarray,
    continues: np.ndarray,
    closes: np.ndarray,
    was_open: bool,
    prev_start: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes and the position where its record starts.

    A line whose end state is independent of its start state resets the state; any other toggles it if it opens quotes.
    A line that can neither continue nor close a quoted field always starts a new record.
    """
    resets = opens == (continues | opens & ~closes)
    open_counts = np.cumsum(opens)
    is_open = (
        open_counts
        - np.maximum.accumulate(np.where(resets, open_counts - opens, -int(was_open)))
    ) % 2 == 1
    is_record_start = ~np.append(was_open, is_open[:-1]) | ~(continues | closes)
    return is_open, np.maximum.accumulate(
        np.where(is_record_start, positions, prev_start)
    )


def copy_files(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each row's ``source`` file to ``copy``, verify its size against ``bytes``, and yield the rows unchanged."""
    for chunk in chunks:
        for file in chunk.to_pylist():
            (source_fs, source_path), (dest_fs, dest_path) = file_system(
                file["source"]
            ), file_system(file["copy"])
            temp_path = f"{dest_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
            fs.copy_files(
                source_path,
                temp_path,
                source_filesystem=source_fs,
                destination_filesystem=dest_fs,
            )
            if dest_fs.get_file_info(temp_path).size != file["bytes"]:
                raise OSError(f"{file['source']} changed while it was being copied")
            dest_fs.move(temp_path, dest_path)
        yield chunk


def list_folders(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per direct child of each folder identified by ``site``, ``root`` and ``object_path``."""
    for chunk in chunks:
        for parent in chunk.to_pylist():
            filesystem, root = file_system(parent["root"])
            selector = fs.FileSelector(
                f"{root}/{parent['object_path']}", allow_not_found=True
            )
            entries = [
                {
                    **parent,
                    "object_path": entry.path[len(root) :].lstrip("/"),
                    "is_folder": not entry.is_file,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                }
                for entry in filesystem.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, chunk.schema)
