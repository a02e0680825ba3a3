"""Tests for the options and rows passed to the wide-column connector. Hosts and passwords are dummy values.

The connector is not installed in the test environment. A fake data source registered under the same
name records the options and rows of every read and write.
"""

import json
import time

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tablehaul import JobFailed, import_tables, migrate
from tablehaul.sources.tables import PlainTable
from tablehaul.sources.wide_column import CONNECTOR_FORMAT
from tests.site import table_entry

SOURCE_CONNECTION = {"host": "old.example", "user": "reader", "password": "made-up-1"}
TARGET_CONNECTION = {
    "host": "new.example",
    "port": 9142,
    "user": "writer",
    "password": "made-up-2",
}


@pytest.fixture
def calls(spark, tmp_path, monkeypatch):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_call(kind, options, rows):
        unprefixed_options = {
            name.removeprefix("spark.cassandra."): value
            for name, value in options.items()
        }
        (calls_dir / str(time.time_ns())).write_text(
            json.dumps({"kind": kind, "rows": rows, **unprefixed_options})
        )

    class RecordingReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            record_call("read", self.options, [])
            yield from [(1, "one"), (2, "two")]

        def write(self, iterator):
            record_call("write", self.options, [row.asDict() for row in iterator])
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return CONNECTOR_FORMAT

        def schema(self):
            return "id bigint, name string"

        def reader(self, schema):
            return RecordingReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return RecordingReaderWriter(self.options)

    original_new_session = SparkSession.newSession
    original_append = PlainTable.append

    def set_active_session(session):
        spark._jvm.SparkSession.setActiveSession(session._jsparkSession)

    def append_with_active_session(table, df, tuning):
        set_active_session(df.sparkSession)
        original_append(table, df, tuning)

    def create_session_with_fake_source(parent_session):
        # Unlike a connector JAR, a Python data source is resolved for writes only in the active session.
        set_active_session(session := original_new_session(parent_session))
        session.dataSource.register(FakeDataSource)
        return session

    monkeypatch.setattr(SparkSession, "newSession", create_session_with_fake_source)
    monkeypatch.setattr(PlainTable, "append", append_with_active_session)

    def get_calls(kind):
        recorded_calls = [
            json.loads(path.read_text()) for path in sorted(calls_dir.iterdir())
        ]
        return [call for call in recorded_calls if call["kind"] == kind]

    yield get_calls
    set_active_session(spark)


def test_applies_options_per_cluster_and_table(spark, site, calls):
    throttled_entry = table_entry(
        filter="id > 1",
        columns=["id"],
        outputConsistencyLevel="ONE",
        outputBatchSizeRows=500,
        outputBatchSizeBytes=524288,
        outputConcurrentWrites=5,
    )
    migrate(
        spark,
        site.job(
            throttled_entry,
            table_entry("other"),
            source=SOURCE_CONNECTION,
            target=TARGET_CONNECTION,
        ),
    )

    for read in calls("read"):
        assert (read["connection.host"], read["auth.password"]) == (
            "old.example",
            "made-up-1",
        )
        assert read["keyspace"] == "shop"
        assert read["input.consistency.level"] == "QUORUM"
    tuning_keys = (
        "consistency.level",
        "batch.size.rows",
        "batch.size.bytes",
        "concurrent.writes",
    )
    writes = calls("write")
    assert [
        (
            write["table"],
            write["rows"],
            *(write[f"output.{key}"] for key in tuning_keys),
        )
        for write in writes
    ] == [
        ("items", [{"id": 2}], "ONE", "500", "524288", "5"),
        (
            "other",
            [{"id": 1, "name": "one"}, {"id": 2, "name": "two"}],
            "QUORUM",
            "2000",
            "10485760",
            "50",
        ),
    ]
    assert {
        (write["connection.host"], write["connection.port"]) for write in writes
    } == {("new.example", "9142")}


def test_splits_write_limit_across_tasks_and_imports_runs_in_order_when_key_is_unknown(
    spark, site, calls
):
    spark.range(0, 30, 1, 6).selectExpr("id", "'older' AS name").write.parquet(
        (site.staging / "items/items_1").uri
    )
    site.put_run("items/items_2", [(1, "newer")], "id bigint, name string")
    import_tables(
        spark,
        site.job(
            table_entry(outputConcurrentWrites=3),
            sharedStorage=False,
            target=TARGET_CONNECTION,
        ),
    )
    writes = [
        (write["rows"][0]["name"], write["output.concurrent.writes"])
        for write in calls("write")
    ]
    assert writes == [("older", "1")] * 3 + [("newer", "3")]


def test_concurrent_write_limit_can_be_configured_per_task(
    spark, site, calls, configure
):
    configure("spark.sql.files.minPartitionNum", 4)
    spark.range(0, 30, 1, 4).selectExpr("id", "'x' AS name").write.parquet(
        (site.staging / "shop/items").uri
    )
    import_tables(
        spark,
        site.job(
            table_entry(outputConcurrentWrites=2),
            concurrentWritesPer="task",
            target=TARGET_CONNECTION,
        ),
    )
    assert [write["output.concurrent.writes"] for write in calls("write")] == ["2"] * 4


def test_rejects_csv_with_missing_column_when_key_is_unknown(spark, site, calls):
    site.put_csv_run("items/items_1", "id\n1\n")
    with pytest.raises(JobFailed, match="needs a key"):
        import_tables(spark, site.job(sharedStorage=False, target=TARGET_CONNECTION))
    assert not calls("write")
