"""Tests for batched writes: batch limits, concurrent writers and write tuning."""

import threading
import time
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import astuple
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tablehaul.plans.tuning import tune_writes
from tablehaul.runbook import write_tuning
from tablehaul.runbook.store import read_table, with_header_entries
from tablehaul.sources.arrow_tasks import ParquetRowGroupSink, compute_batch_ends
from tablehaul.sources.batches import write_in_batches
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.sources.pacing import WriteTuning, write_paced
from tablehaul.storage.scratch import materialize
from tests.support import assert_same, local_path

TUNING = WriteTuning(batch_rows=40, batch_bytes=3000, concurrent_writes=3)


def assert_valid_batches(receipts_df, tuning):
    """Assert that batches respect the row and byte limits and are numbered consecutively.

    No two adjacent batches may be small enough to merge into one.
    """
    batches_by_writer = defaultdict(dict)
    totals_df = receipts_df.groupBy("writer_no", "batch_no").agg(
        count("*"), F.sum("row_bytes")
    )
    for writer_no, batch_no, num_rows, num_bytes in totals_df.collect():
        assert num_rows <= tuning.batch_rows and (
            num_bytes <= tuning.batch_bytes or num_rows == 1
        )
        batches_by_writer[writer_no][batch_no] = num_rows, num_bytes
    assert set(batches_by_writer) <= set(range(tuning.concurrent_writes))
    for batches in batches_by_writer.values():
        assert sorted(batches) == list(range(1, len(batches) + 1))
        for first, second in pairwise(batches[number] for number in sorted(batches)):
            assert (
                first[0] + second[0] > tuning.batch_rows
                or first[1] + second[1] > tuning.batch_bytes
            )


@pytest.fixture(scope="module")
def uneven_rows(spark):
    text_expr = "repeat('x', CASE WHEN id % 97 = 0 THEN 5000 WHEN id % 50 = 0 THEN 1400 ELSE int(id % 30) END) AS text"
    return materialize(
        spark.range(0, 3000, 1, 10).selectExpr(
            "id", text_expr, "if(id % 2 = 0, map('k', id), NULL) AS tags"
        )
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 5), st.integers(1, 20))
def test_batch_ends_match_greedy_row_by_row_batching(sizes, max_rows, max_bytes):
    batches = []
    for size in sizes:
        if (
            batches
            and len(batches[-1]) < max_rows
            and sum(batches[-1]) + size <= max_bytes
        ):
            batches[-1].append(size)
        else:
            batches.append([size])
    assert (
        compute_batch_ends(np.array(sizes), max_rows, max_bytes)
        == np.cumsum([len(batch) for batch in batches]).tolist()
    )


@pytest.mark.parametrize(
    "task_bytes", ["128m", "4k"], ids=["one split each", "several splits each"]
)
def test_parquet_row_groups_match_reported_batches(
    site, uneven_rows, configure, task_bytes
):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    table = KeyedTable(site.folder("target")).create(uneven_rows.schema, ["id"])
    receipts_df = table.write(uneven_rows, TUNING, row_bytes=octet_length("text"))
    configure("spark.sql.files.maxPartitionBytes", "128m")

    assert_same(table.read(), uneven_rows)
    assert_valid_batches(receipts_df, TUNING)
    for writer_no in range(TUNING.concurrent_writes):
        footers = [
            pq.read_metadata(path)
            for path in sorted(
                local_path(table.folder).glob(f"*/writer-{writer_no:05d}-*")
            )
        ]
        row_counts = [
            footer.row_group(i).num_rows
            for footer in footers
            for i in range(footer.num_row_groups)
        ]
        reported_df = (
            receipts_df.filter(col("writer_no") == writer_no)
            .groupBy("batch_no")
            .count()
            .orderBy("batch_no")
        )
        assert row_counts == [row["count"] for row in reported_df.collect()]
        assert (len(footers) > 1) == (task_bytes == "4k")
        assert sum(row_counts) < 1500


def test_open_writers_do_not_exceed_concurrency_limit(uneven_rows, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4k")

    @contextmanager
    def open_timed_sink(name, schema):
        opened_at = time.time()
        yield lambda batch: time.sleep(0.005)
        (tmp_path / name).write_text(f"{opened_at} {time.time()}")

    write_in_batches(uneven_rows, TUNING, open_timed_sink)
    intervals = [
        tuple(map(float, path.read_text().split())) for path in tmp_path.iterdir()
    ]
    assert len(intervals) > TUNING.concurrent_writes
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= TUNING.concurrent_writes
    )


def test_task_retry_after_partial_write_does_not_lose_or_duplicate_rows(
    spark, uneven_rows, tmp_path
):
    parquet_sink = ParquetRowGroupSink(f"file:{tmp_path}")

    @contextmanager
    def open_flaky_sink(name, schema):
        with parquet_sink(name, schema) as send:

            def send_then_fail_first_attempt(batch):
                send(batch)
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("lost")

            yield send_then_fail_first_attempt

    receipts_df = write_in_batches(uneven_rows, TUNING, open_flaky_sink, ["id"])
    assert len(list(tmp_path.glob(".draft-*"))) == TUNING.concurrent_writes
    assert_same(spark.read.parquet(str(tmp_path)), uneven_rows)
    assert_same(receipts_df.select("id"), uneven_rows.select("id"))


def test_slow_writer_does_not_block_others_and_rows_are_written_once(
    uneven_rows, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    written_ids = defaultdict(list)
    other_writer_done = threading.Event()

    def write(writer):
        for split in writer.splits:
            written_ids[writer.number].append([row.id for row in split.collect()])
            assert writer.number or other_writer_done.wait(120)
        other_writer_done.set()

    write_paced(uneven_rows, WriteTuning(concurrent_writes=2), write)
    assert len(written_ids[0]) == 1 < len(written_ids[1])
    assert sorted(sum(written_ids[0] + written_ids[1], [])) == list(range(3000))


def test_single_large_file_is_split_across_all_writers(
    spark, uneven_rows, configure, tmp_path
):
    df = materialize(uneven_rows.coalesce(1))
    sink = ParquetRowGroupSink(f"file:{tmp_path}")
    configure("spark.sql.files.maxPartitionBytes", "8k")
    receipts_df = write_in_batches(
        df, TUNING, sink, ["id"], rescan=lambda files: spark.read.parquet(*files)
    )
    configure("spark.sql.files.maxPartitionBytes", "128m")
    assert (
        receipts_df.select("writer_no").distinct().count() == TUNING.concurrent_writes
    )
    assert_valid_batches(receipts_df, TUNING)
    assert_same(spark.read.parquet(str(tmp_path)), uneven_rows)


@pytest.mark.parametrize("task_bytes", ["128m", "2k"])
def test_source_partition_column_is_preserved_at_any_split_size(
    spark, site, small_store, configure, monkeypatch, task_bytes
):
    tracks_df = read_table(spark, small_store, "track_records")
    tracks_df.write.partitionBy("effect").parquet(f"{site.root}/track_records.parquet")
    monkeypatch.setattr(
        write_tuning, "scratch_folder", lambda session, purpose: site.folder("target")
    )
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    receipts_df = write_tuning.import_with_write_limits(spark, str(site.root))
    configure("spark.sql.files.maxPartitionBytes", "128m")
    source_df = read_table(spark, str(site.root), "track_records")
    target_df = KeyedTable(site.folder("target")).read()
    assert_same(with_header_entries(target_df), with_header_entries(source_df))
    assert receipts_df.filter("effect IS NOT NULL").count() == source_df.count()


def test_tuning_reduces_batch_size_until_latency_target_is_met(spark):
    @contextmanager
    def open_slow_sink(name, schema):
        yield lambda batch: time.sleep(0.6 if len(batch) > 20 else 0)

    trials = tune_writes(
        lambda tuning: write_in_batches(
            spark.range(0, 120, 1, 2), tuning, open_slow_sink
        ),
        WriteTuning(concurrent_writes=2),
        batch_seconds=0.5,
    )
    assert [trial.keeps_up for trial in trials] == [False, False, True]
    assert 10 < trials[-1].tuning.batch_rows <= 20
    assert {trial.written_rows for trial in trials} == {120}


@pytest.mark.parametrize(
    ("most_rows", "last"), [(2, (2, 1000, 2, True)), (0, (1, 500, 1, False))]
)
def test_write_failures_reduce_batch_limits_and_concurrency_until_success_or_minimum(
    spark, most_rows, last
):
    @contextmanager
    def open_overloaded_sink(name, schema):
        def send(batch):
            if len(batch) > most_rows:
                raise TimeoutError("the write timed out")

        yield send

    initial_tuning = WriteTuning(batch_rows=8, batch_bytes=4000, concurrent_writes=8)
    trials = tune_writes(
        lambda tuning: write_in_batches(
            spark.range(0, 16, 1, 1), tuning, open_overloaded_sink
        ),
        initial_tuning,
        60,
    )
    results = [(*astuple(trial.tuning)[1:4], trial.keeps_up) for trial in trials]
    assert (
        results[:2] == [(8, 4000, 8, False), (4, 2000, 4, False)]
        and results[-1] == last
    )
    assert "the write timed out" in trials[0].error
