"""Tests for the keyed Parquet table, including a comparison with a dict reference model."""

import random

import pytest
from pyspark.errors import PySparkException

from tablehaul import SchemaError, StorageError, TransferError
from tablehaul.operators.merge import ACTION
from tablehaul.plans.reports import get_load_history, with_surviving_rows
from tablehaul.sources import keyed_table
from tablehaul.storage.folders import Journal
from tests.site import ITEM_SCHEMA
from tests.support import snapshot_files, local_path, get_physical_plan, rows_of


def test_random_upserts_and_deletes_match_reference_model(spark, site):
    rng = random.Random(3)
    model = {key: (key, "start", None) for key in range(0, 40, 2)}
    table = site.put_target(model.values())
    initial_files = snapshot_files(site.root / "starting_rows")
    expected_history = []

    for _ in range(5):
        upserts = [
            (key, rng.choice(["a", "b", None]), None)
            for key in rng.sample(range(40), 20)
        ]
        upserts, deletes = upserts[:14], upserts[14:]
        changes = [(*row, "update") for row in upserts] + [
            (*row, "delete") for row in deletes
        ]
        table.apply(site.frame(changes, f"{ITEM_SCHEMA}, {ACTION} string"))

        n_inserted = sum(row[0] not in model for row in upserts)
        n_unchanged = sum(model.get(row[0]) == row for row in upserts)
        n_deleted = sum(model.pop(row[0], None) is not None for row in deletes)
        model |= {row[0]: row for row in upserts}
        expected_history.append(
            (
                n_inserted,
                14 - n_inserted - n_unchanged,
                n_unchanged,
                n_deleted,
                len(model),
            )
        )
        assert rows_of(table.read()) == sorted(model.values(), key=repr)

    assert expected_history == [
        (
            load.inserted_rows,
            load.changed_rows,
            load.unchanged_rows,
            load.deleted_rows,
            load.target_rows,
        )
        for load in get_load_history(table).orderBy("load_no").collect()
    ]
    compacted = table.compact()
    assert (
        rows_of(spark.read.parquet(compacted.uri))
        == rows_of(table.read())
        == sorted(model.values(), key=repr)
    )
    assert len(table.superseded()) == 5
    assert snapshot_files(site.root / "starting_rows") == initial_files


def test_read_avoids_shuffle_and_load_rewrites_only_affected_buckets(site, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = site.put_target([(key, "held", None) for key in range(100)])
    table.write(site.frame([(0, "first", None)]))
    for key in range(1, 4):
        files_before = set(table.read().inputFiles())
        table.write(site.frame([(key, "later", None)]))
        assert (
            len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
        )
    assert (
        "Exchange" not in get_physical_plan(table.read())
        and table.read().count() == 100
    )
    journal_sizes = [
        path.stat().st_size
        for path in sorted(local_path(table.folder).glob("_journal/0*.json"))
    ]
    assert journal_sizes[-1] == journal_sizes[-3]


def test_failed_load_is_not_committed(site):
    table = site.put_target([(1, "held", None)])
    with pytest.raises(PySparkException, match="stopped"):
        table.write(
            site.frame([(1, "half written", None)]).selectExpr(
                "id", "string(raise_error('stopped')) AS name"
            )
        )
    with pytest.raises(TransferError, match="null in the key"):
        table.write(site.frame([(1, "half written", None), (None, "keyless", None)]))
    orphaned_folders = table.superseded()
    table.write(site.frame([(2, "later", None)]))
    assert rows_of(table.read()) == [(1, "held", None), (2, "later", None)]
    assert table.superseded() == orphaned_folders != []


def test_concurrent_load_fails_on_commit_conflict(site, monkeypatch):
    table = site.put_target()
    original_record = Journal.record

    def record_after_concurrent_write(journal, sequence_number, step):
        monkeypatch.undo()
        site.target().write(site.frame([(1, "faster", None)]))
        original_record(journal, sequence_number, step)

    monkeypatch.setattr(Journal, "record", record_after_concurrent_write)
    with pytest.raises(StorageError, match="another job"):
        table.write(site.frame([(1, "slower", None)]))
    assert rows_of(table.read()) == [(1, "faster", None)]


def test_read_snapshot_is_isolated_from_later_loads(site):
    table = site.put_target([(1, "before", None)])
    snapshot_df = table.read()
    table.write(site.frame([(1, "after", None)]))
    assert rows_of(snapshot_df) == [(1, "before", None)]


def test_create_rejects_existing_table_and_unknown_key_column(site):
    schema = site.put_target().read().schema
    with pytest.raises(StorageError):
        site.target().create(schema, ["id"])
    with pytest.raises(SchemaError):
        site.target("other").create(schema, ["shelf"])


@pytest.mark.parametrize("compact_between", [False, True])
def test_keeps_highest_version_regardless_of_load_order(site, compact_between):
    schema = "id bigint, name string, run bigint"
    initial_df = site.frame([(1, "held", 5), (2, "held", None), (3, "held", 1)], schema)
    initial_df.write.parquet(site.folder("start").uri)
    table = site.target().create(
        initial_df.schema, ["id"], site.folder("start").uri, version="run"
    )

    table.write(site.frame([(1, "late", 4), (2, "first", -1), (4, "first", 2)], schema))
    if compact_between:
        table.compact()
    table.write(
        site.frame([(2, "undated", None), (3, "tie", 1), (4, "late", 1)], schema)
    )
    assert rows_of(table.read()) == [
        (1, "held", 5),
        (2, "first", -1),
        (3, "tie", 1),
        (4, "first", 2),
    ]
    with pytest.raises(TransferError, match="takes no change sets"):
        table.apply(initial_df.selectExpr("*", f"'delete' AS {ACTION}"))


def test_history_of_initially_empty_table_includes_empty_loads(site):
    table = site.target().create(site.frame([]).schema, ["id"])
    columns = [
        "label",
        "inserted_rows",
        "replaced_rows",
        "surviving_rows",
        "target_rows",
    ]
    table.write(site.frame([(1, "a", None), (2, "a", None)]), label="first")
    assert rows_of(
        with_surviving_rows(get_load_history(table), table).select(columns)
    ) == [("first", 2, 0, 2, 2)]
    table.write(site.frame([]), label="nothing")
    table.write(site.frame([(2, "b", None)]), label="third")
    expected = [("first", 2, 0, 1, 2), ("nothing", 0, 0, 0, 2), ("third", 0, 1, 1, 2)]
    assert (
        rows_of(with_surviving_rows(get_load_history(table), table).select(columns))
        == expected
    )


def test_load_shuffles_only_incoming_rows(spark, site, monkeypatch):
    table = site.target("it's 100% odd").create(site.frame([]).schema, ["id"])
    table.write(site.frame([(key, "held", None) for key in range(100)]))
    original_resolved = keyed_table._resolved
    plans = []
    tables_before = spark.catalog.listTables()

    def capture_plan(joined_df, *args):
        plans.append(get_physical_plan(joined_df))
        return original_resolved(joined_df, *args)

    monkeypatch.setattr(keyed_table, "_resolved", capture_plan)
    table.write(site.frame([(key, "later", None) for key in range(80, 120)]))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    expected = [(key, "held" if key < 80 else "later", None) for key in range(120)]
    assert rows_of(table.read()) == sorted(expected, key=repr)
    assert spark.catalog.listTables() == tables_before


def test_table_with_plain_file_buckets_supports_upserts(site):
    state = {
        "columns": site.frame([]).schema.jsonValue(),
        "key": ["id"],
        "bucket_count": 2,
    }
    Journal(site.target().folder / "_journal", keyed_table.TableState.after).record(
        1, {"table": state}
    )
    table = site.target()
    table.write(site.frame([(1, "held", None), (2, "held", None)]))
    table.write(site.frame([(2, "later", None)]))
    assert rows_of(table.read()) == [(1, "held", None), (2, "later", None)]
