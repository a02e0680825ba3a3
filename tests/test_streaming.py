"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import pytest
from pyspark.sql.types import StructType

from tablehaul.operators.slicing import CalendarSlices
from tablehaul.sources.exports import SLICE_COLUMN
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.streaming.arrivals import read_parquet_stream, create_stream_session
from tablehaul.streaming.converting import (
    convert_csv_continuously,
    read_malformed_records,
    read_typed_rows,
)
from tablehaul.streaming.loading import append_deduplicated, import_continuously
from tablehaul.streaming.progress import add_cumulative_bytes, track_landed_files
from tablehaul.streaming.staging import export_continuously, read_staged_batches
from tests.site import ITEM_SCHEMA, utc_time
from tests.support import assert_same, rows_of

VERSIONED_SCHEMA = "id bigint, name string, run bigint"


@pytest.fixture
def deliver(spark, site, configure):
    """Return a helper that streams each input batch, deletes its commit to simulate a crash, and restarts the query."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restarts(schema, batches, start_query):
        landing_uri = site.folder("landing").uri
        checkpoint = site.folder("checkpoint")
        for batch_id, rows in enumerate(batches):
            site.frame(rows, schema).write.mode("append").parquet(landing_uri)
            start_query(
                read_parquet_stream(
                    create_stream_session(spark), landing_uri, schema, 1
                ),
                checkpoint,
            ).awaitTermination()
            for name in (str(batch_id), f".{batch_id}.crc"):
                (site.root / "checkpoint" / "commits" / name).unlink()
        start_query(
            read_parquet_stream(create_stream_session(spark), landing_uri, schema, 1),
            checkpoint,
        ).awaitTermination()

    return run_with_restarts


@pytest.mark.parametrize(
    "version", [None, "run"], ids=["compared with the target", "resolved by the target"]
)
def test_late_row_from_older_run_does_not_overwrite_newer_row(site, deliver, version):
    target = site.put_target(
        [(1, "held", None), (9, "held", None)], schema=VERSIONED_SCHEMA, version=version
    )
    rejected_folder = site.folder("rejected")
    batches = [
        [(1, "b", 2), (1, "a", 1), (None, "keyless", 1)],
        [(1, "a", 1), (2, "a", 1), (3, "a", 1)],
        [(2, None, 3), (1, "b", 2)],
    ]
    deliver(
        VERSIONED_SCHEMA,
        batches,
        lambda stream_df, checkpoint: import_continuously(
            stream_df, target, ["id"], "run", rejected_folder, checkpoint
        ),
    )
    assert rows_of(target.read()) == [
        (1, "b", 2),
        (2, None, 3),
        (3, "a", 1),
        (9, "held", None),
    ]
    assert rows_of(read_staged_batches(rejected_folder)) == [(None, "keyless", 1)]


def test_duplicates_are_dropped_across_restarts(spark, site, deliver):
    history_folder = site.folder("history")
    batches = [
        [(1, "a", 1), (1, "a", 1), (1, None, 1)],
        [(1, "a", 2), (1, "", 1), (1, None, 1), (1, "a", 1)],
    ]
    deliver(
        VERSIONED_SCHEMA,
        batches,
        lambda stream_df, checkpoint: append_deduplicated(
            stream_df, ["name", "run"], history_folder, checkpoint
        ),
    )
    assert rows_of(spark.read.parquet(history_folder.uri)) == [
        (1, "", 1),
        (1, "a", 1),
        (1, "a", 2),
        (1, None, 1),
    ]


def test_late_rows_are_written_to_their_month_slice_exactly_once(spark, site, deliver):
    staging_folder = site.folder("staged")
    monthly_slices = CalendarSlices("made", "month")
    batches = [
        [
            (1, "a", utc_time("2024-03-01")),
            (2, "undated", None),
            (3, "on the cut-off", utc_time("2024-01-01")),
        ],
        [(4, "late", utc_time("2024-01-01 00:00:00.000001"))],
    ]
    deliver(
        ITEM_SCHEMA,
        batches,
        lambda stream_df, checkpoint: export_continuously(
            stream_df, "made > '2024-01-01'", monthly_slices, staging_folder, checkpoint
        ),
    )
    staged_df = spark.read.parquet(staging_folder.uri).selectExpr(
        "id", f"left({SLICE_COLUMN}, 7)"
    )
    assert rows_of(staged_df) == [(1, "2024-03"), (4, "2024-01")]


def test_multi_file_batch_writes_one_file_per_month(spark, site):
    timestamp_expr = "make_timestamp(2024, id % 12 + 1, 9, 0, 0, 0) AS made"
    source_df = spark.range(0, 1600, 1, 16).selectExpr(
        "id", "'a' AS name", timestamp_expr
    )
    source_df.write.parquet(landing_uri := site.folder("landing").uri)
    stream_df = read_parquet_stream(
        create_stream_session(spark), landing_uri, ITEM_SCHEMA
    )
    monthly_slices = CalendarSlices("made", "month")
    export_continuously(
        stream_df,
        None,
        monthly_slices,
        site.folder("staged"),
        site.folder("checkpoint"),
    ).awaitTermination()
    assert len(list((site.root / "staged").rglob("part-*"))) == 12


def test_each_csv_file_is_converted_once_using_its_header_across_batches(site, deliver):
    # The malformed records are synthetic test data.
    files = [["id,name", "1,a", "1,a", "x,b"], ["name,extra,id", '"",,2', '"open,,3']]
    output_folder = site.folder("converted")
    schema = StructType.fromDDL(ITEM_SCHEMA)
    records = [
        (csv_id, 1, *record)
        for csv_id, lines in enumerate(files)
        for record in enumerate(lines)
    ]
    landing_uri = site.folder("landing").uri
    deliver(
        "csv_id bigint, run_ms bigint, record_no bigint, record_text string",
        [records[:2], records[2:5], records[5:]],
        lambda stream_df, checkpoint: convert_csv_continuously(
            stream_df, landing_uri, schema, ["id"], output_folder, checkpoint
        ),
    )
    assert output_folder.count("micro_batch=*") == 3
    converted_df = read_typed_rows(output_folder).select(
        "csv_id", "record_no", "id", "name"
    )
    assert rows_of(converted_df) == [(0, 1, 1, "a"), (0, 2, 1, "a"), (1, 1, 2, "")]
    malformed_df = read_malformed_records(output_folder).select("reason", "record_text")
    assert rows_of(malformed_df) == [("bad_number", "x,b"), ("quoting", '"open,,3')]


def test_landed_files_are_counted_exactly_once(site, deliver):
    totals_table = KeyedTable(site.folder("totals"))
    batches = [
        [("a/part", "bucket", 10, utc_time("2024-01-02"))],
        [
            ("a/_SUCCESS", "bucket", 0, utc_time("2024-01-02 23:59")),
            ("_SUCCESS", "bucket", 5, utc_time("2020-01-01")),
        ],
    ]
    schema = "object_path string, site string, size_bytes bigint, modified_at timestamp"
    deliver(
        schema,
        batches,
        lambda listing_df, checkpoint: track_landed_files(
            listing_df, totals_table, checkpoint
        ),
    )
    assert [row[2:] for row in rows_of(add_cumulative_bytes(totals_table.read()))] == [
        (1, 5, 0, 5),
        (2, 10, 1, 15),
    ]


def test_most_duplicates_are_dropped_before_stateful_operator(spark, site):
    landing_uri = site.folder("landing").uri
    history_folder = site.folder("history")
    source_df = spark.range(0, 90_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id", "'a' AS name", "1L AS run"
    )
    source_df.write.parquet(landing_uri)
    stream_df = read_parquet_stream(
        create_stream_session(spark), landing_uri, VERSIONED_SCHEMA
    )
    query = append_deduplicated(
        stream_df, ["id", "run"], history_folder, site.folder("checkpoint")
    )
    query.awaitTermination()
    assert_same(spark.read.parquet(history_folder.uri), source_df.distinct())
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 20
    )


def test_streaming_import_consumes_streaming_export(spark, site):
    session = create_stream_session(spark)
    source_folder = site.folder("source")
    staging_folder = site.folder("staged")
    target = site.put_target(version="made")
    monthly_slices = CalendarSlices("made", "month")
    newer_row = (1, "newer", utc_time("2024-03-01"))
    older_row = (1, "older", utc_time("2024-01-01"))
    for rows in ([newer_row], [older_row, (2, "undated", None)]):
        site.frame(rows).write.mode("append").parquet(source_folder.uri)
        source_df = read_parquet_stream(session, source_folder.uri, ITEM_SCHEMA)
        export_continuously(
            source_df, None, monthly_slices, staging_folder, site.folder("exported")
        ).awaitTermination()
        staged_df = read_parquet_stream(session, staging_folder.uri, ITEM_SCHEMA)
        rejected_folder = site.folder("rejected")
        import_continuously(
            staged_df, target, ["id"], "made", rejected_folder, site.folder("imported")
        ).awaitTermination()
    assert rows_of(target.read()) == [newer_row, (2, "undated", None)]
