"""Write throttling to limit the load that an import puts on its target."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablehaul.input_size import list_input_files, estimate_read_tasks
from tablehaul.session import run_concurrently
from tablehaul.storage.scratch import materialize

Rescan = Callable[[Sequence[str]], DataFrame]
"""Callback that reads a subset of a file-backed DataFrame's input files, with all columns."""


@dataclass(frozen=True)
class WriteTuning:
    """Per-table write settings.

    ``concurrent_writes`` limits in-flight writes across the whole job, so adding executors never increases load
    on the target. With ``per_task``, the limit applies to each task and the whole cluster writes in parallel.
    """

    consistency: str = "QUORUM"
    batch_rows: int = 2000
    batch_bytes: int = 10485760
    concurrent_writes: int = 50
    per_task: bool = False


class Writer(NamedTuple):
    """A parallel writer's zero-based index, per-task limit on in-flight writes, and input splits."""

    number: int
    concurrent_writes: int
    splits: Iterator[DataFrame]


def write_paced(
    df: DataFrame,
    tuning: WriteTuning,
    write_fn: Callable[[Writer], None],
    rescan: Rescan | None = None,
) -> None:
    """Run as many independent writers as ``tuning`` allows, each pulling splits from a shared queue.

    A split is a small group of input files written by one task, so retries after executor loss are cheap and
    writers never block each other. Without ``rescan``, the input is first materialized by the whole cluster,
    regardless of size, so upstream joins keep their parallelism.
    If there are too few large files to give every writer one, they are first repartitioned into smaller files.
    """
    if tuning.per_task:
        write_fn(Writer(0, tuning.concurrent_writes, iter([df])))
        return
    if rescan is None:
        df = materialize(df)
        rescan = _make_parquet_rescan(df)
    files, num_tasks = list_input_files(df), estimate_read_tasks(df)
    target_splits = max(num_tasks, tuning.concurrent_writes)
    if len(files) < min(num_tasks, tuning.concurrent_writes):
        df = materialize(df.repartition(target_splits))
        files, rescan = list_input_files(df), _make_parquet_rescan(df)
    num_splits = min(len(files), target_splits)
    splits = [files[start::num_splits] for start in range(num_splits)]
    num_writers = min(num_splits, tuning.concurrent_writes)
    pending_splits = deque(splits[num_writers:])

    def iter_splits(writer_index: int) -> Iterator[Sequence[str]]:
        yield splits[writer_index]
        with suppress(IndexError):
            while True:
                yield pending_splits.popleft()

    def run_writer(writer_index: int) -> None:
        split_dfs = (rescan(split).coalesce(1) for split in iter_splits(writer_index))
        try:
            write_fn(
                Writer(writer_index, tuning.concurrent_writes // num_writers, split_dfs)
            )
        except BaseException:
            pending_splits.clear()
            raise

    run_concurrently(
        df.sparkSession, run_writer, range(num_writers), at_once=num_writers
    )


def _make_parquet_rescan(materialized_df: DataFrame) -> Rescan:
    return lambda files: materialized_df.sparkSession.read.schema(
        materialized_df.schema
    ).parquet(*files)
