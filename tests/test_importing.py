"""Tests for the import job and the migrations built on it. All malformed CSV data is synthetic."""

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablehaul import (
    JobFailed,
    TransferError,
    catch_up,
    export_tables,
    import_tables,
    migrate,
    sync,
    undo_load,
)
from tablehaul.errors import SchemaError
from tablehaul.operators.merge import UNCASTABLE_COLUMNS
from tablehaul.plans.checks import check_exports
from tablehaul.plans.compacting import compact_runs
from tablehaul.plans.context import JobCheckpoint
from tablehaul.plans.handover import download_exports
from tablehaul.plans.housekeeping import create_targets
from tablehaul.plans.importing import CANDIDATES
from tablehaul.plans.intake import CSV_RECORDS, NULL_KEYS, list_rejected_folders
from tablehaul.plans.migrating import migrate_slice_by_slice
from tablehaul.runbook.store import load_runbook_job, open_target_table
from tablehaul.sources.exports import Export
from tablehaul.sources.runs import list_local_runs, read_runs
from tablehaul.sources.tables import PlainTable
from tablehaul.storage.folders import Folder
from tests.site import utc_time, table_entry
from tests.support import snapshot_files, local_path, rows_of

JAN = utc_time("2024-01-01")
FEB = utc_time("2024-02-01 00:00:00.000001")
MAR = utc_time("2024-03-01")
EXISTING_ROWS = [(1, "held", MAR), (2, "held", JAN), (3, "held", None)]
MONTHLY = {"column": "made", "every": "month"}


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_import_is_idempotent_across_storage_modes_and_formats(
    spark, site, shared, file_format
):
    site.put_source([(1, None, FEB), (4, " new\n", FEB), (5, "on the cut-off", JAN)])
    target = site.put_target(EXISTING_ROWS)
    job = site.job(
        table_entry(filter="made > '2024-01-01'"),
        sharedStorage=shared,
        fileFormat=file_format,
    )
    (export_result,) = export_tables(spark, job)
    staged_files = snapshot_files(export_result.folders[0])
    for _ in range(2):
        import_tables(spark, job)
        assert rows_of(target.read()) == [
            (1, None, FEB),
            *EXISTING_ROWS[1:],
            (4, " new\n", FEB),
        ]
    assert snapshot_files(export_result.folders[0]) == staged_files


def test_export_copied_to_another_volume_imports_without_source(spark, site):
    site.put_source(EXISTING_ROWS)
    target = site.put_target()
    gzip_csv_settings = {"fileFormat": "csv", "compression": "gzip"}
    export_tables(
        spark,
        site.job(
            table_entry(slices={"column": "made", "every": "day"}), **gzip_csv_settings
        ),
    )
    shutil.copytree(
        local_path(site.shared_export().folder), site.root / "elsewhere" / "items"
    )
    import_tables(
        spark,
        site.job(
            sharedStorage=False, stagingRoot=str(site.root / "elsewhere"), source=None
        ),
    )
    assert rows_of(target.read()) == EXISTING_ROWS


@pytest.mark.parametrize("slices", [None, MONTHLY], ids=["whole", "sliced"])
def test_rejects_export_with_missing_file(spark, site, slices):
    site.put_source(EXISTING_ROWS)
    target = site.put_target()
    job = site.job(table_entry(slices=slices), sharedStorage=False, maxRowsPerFile=1)
    (export_result,) = export_tables(spark, job)
    next(local_path(*export_result.folders).rglob("part-*")).unlink()
    with pytest.raises(JobFailed, match="bytes of data, not the"):
        import_tables(spark, job)
    assert not target.load_labels()


def test_invalid_or_unexported_slice_is_not_treated_as_empty(spark, site):
    site.put_source(EXISTING_ROWS)
    target = site.put_target()
    job = site.job(table_entry(slices=MONTHLY))
    migrate_slice_by_slice(spark, job, ["2024-02", "2024-01"])
    import_tables(spark, job, slices=["2024-02"])
    with pytest.raises(JobFailed, match="have not been exported"):
        import_tables(spark, job, slices=["2024-03"])
    with pytest.raises(JobFailed, match="does not name a month"):
        import_tables(spark, job, slices=["2024-1"])
    assert rows_of(target.read()) == [EXISTING_ROWS[1]]


@pytest.mark.parametrize("source_key", ["id", None])
def test_deduplicates_key_that_moved_to_reexported_slice(spark, site, source_key):
    site.put_source(EXISTING_ROWS)
    target = site.put_target()
    job = site.job(table_entry(sourceKey=source_key, slices=MONTHLY))
    export_tables(spark, job)
    updated_rows = [(1, "moved", JAN), *EXISTING_ROWS[1:]]
    site.put_source(updated_rows)
    export_tables(spark, job, slices=["2024-01"])
    import_tables(spark, job)
    assert rows_of(target.read()) == updated_rows


def test_keeps_latest_run_per_key_and_quarantines_null_keys(spark, site, caplog):
    target = site.put_target()
    site.put_run(
        "items/items_10",
        [(1, "newest", None), (1, "newest", None), (None, "keyless", None)],
    )
    site.put_run("items/items_9", [(1, "older", MAR), (2, "older", MAR)])
    site.put_run("items/copied_by_hand", [(2, "oldest", None), (3, "oldest", None)])
    (result,) = import_tables(spark, site.job(sharedStorage=False, allowPartial=True))
    assert (result.status, result.shortfall.rejected_rows) == ("partial", 1)
    assert rows_of(target.read()) == [
        (1, "newest", None),
        (2, "older", MAR),
        (3, "oldest", None),
    ]
    assert rows_of(
        spark.read.parquet(f"{result.folders[0]}/{NULL_KEYS}").select("name")
    ) == [("keyless",)]
    assert (
        f"rows that were not loaded are in {result.folders[0]}/{NULL_KEYS}"
        in caplog.text
    )


def test_run_listing_excludes_incomplete_runs_and_other_ids(site):
    site.put_run("items_1700000000001", EXISTING_ROWS)
    site.put_run("items_old_1700000000002", EXISTING_ROWS)
    (site.staging / "items_1700000000003" / "_temporary").create()
    assert [run.run_ms for run in list_local_runs(site.staging, "items")] == [
        1700000000001
    ]


def test_missing_column_preserves_target_value_but_explicit_null_overwrites_it(
    spark, site
):
    target = site.put_target(EXISTING_ROWS)
    site.put_run("items/items_1", [(None, 1), ("new", 4)], "name string, id int")
    site.put_run("items/items_2", [(2, None)], "id bigint, made timestamp")
    site.put_csv_run("items/items_3", "made,id\n2024-01-01T00:00:00.000Z,3\n")
    import_tables(spark, site.job(sharedStorage=False))
    assert rows_of(target.read()) == [
        (1, None, MAR),
        (2, "held", None),
        (3, "held", JAN),
        (4, "new", None),
    ]


def test_read_runs_rejects_conflicting_column_types(site):
    site.put_run("items/items_1", [(1,)], "id bigint")
    site.put_run("items/items_2", [("1",)], "id string")
    with pytest.raises(SchemaError, match="id is string"):
        read_runs(list_local_runs(site.staging, "items"))


def test_casts_raw_csv_to_target_schema_and_quarantines_malformed_records(spark, site):
    target = site.put_target(EXISTING_ROWS)
    site.put_csv_run(
        "shop/items",
        'id,name,extra\n1,007,x\n4,"never closed,x\n5,"two\nlines, \\"quoted\\"",x\n',
        'name,id\n"",6\nshort\nx,seven\n',
    )
    (result,) = import_tables(spark, site.job(fileFormat="csv", allowPartial=True))
    assert rows_of(target.read()) == [
        (1, "007", MAR),
        *EXISTING_ROWS[1:],
        (5, 'two\nlines, "quoted"', None),
        (6, "", None),
    ]
    rejected_df = spark.read.parquet(
        f"{result.folders[0]}/{CSV_RECORDS}/set_aside=true"
    ).select("reason", "record_text")
    assert rows_of(rejected_df) == [
        ("bad_number", "x,seven"),
        ("field_count", "short"),
        ("quoting", '4,"never closed,x'),
    ]


@pytest.mark.parametrize(
    ("schema", "settings", "problem"),
    [
        ("id bigint, shelf int", {}, "the target has no columns"),
        ("name string", {}, "lacks the key columns"),
        ("id bigint, made array<int>", {}, "made"),
        ("id bigint", {"key": "name"}, "but the target's is"),
    ],
)
def test_rejects_export_with_incompatible_schema_or_key(
    spark, site, schema, settings, problem
):
    target = site.put_target(EXISTING_ROWS)
    site.put_run("shop/items", [], schema)
    with pytest.raises(JobFailed, match=problem):
        import_tables(spark, site.job(table_entry(**settings)))
    assert not target.load_labels()


def test_fails_when_target_or_export_is_missing(spark, site):
    with pytest.raises(JobFailed, match="there is no table"):
        import_tables(spark, site.job())
    site.put_target()
    with pytest.raises(JobFailed, match="holds no finished export"):
        import_tables(spark, site.job())
    with pytest.raises(JobFailed, match="nothing is staged"):
        import_tables(spark, site.job(sharedStorage=False))
    (site.staging / "items_1700000000003" / "_temporary").create()
    with pytest.raises(JobFailed, match="no export of the id items .* is finished"):
        import_tables(spark, site.job(sharedStorage=False))


def test_applies_write_tuning_per_table(spark, site, configure):
    configure("spark.sql.files.minPartitionNum", 6)
    for table in ("gentle", "default"):
        spark.range(0, 900, 1, 6).write.parquet(str(site.root / "source" / table))
        site.put_target(table=table, schema="id bigint")
    throttled_entry = table_entry(
        "gentle", sourceKey="id", outputBatchSizeRows=100, outputConcurrentWrites=2
    )
    migrate(spark, site.job(throttled_entry, table_entry("default", sourceKey="id")))

    def get_batch_sizes_by_writer(table):
        footers = [
            pq.read_metadata(path)
            for path in (site.root / "target" / table).rglob("writer-*")
        ]
        return [
            [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
            for footer in footers
        ]

    assert get_batch_sizes_by_writer("gentle") == [[100, 100, 100, 100, 50]] * 2
    assert get_batch_sizes_by_writer("default") == [[150]] * 6


def test_track_batches_respect_row_and_byte_limits(spark, large_store):
    job = load_runbook_job(spark, large_store, "tracks_csv")
    create_targets(spark, job)
    export_tables(spark, job)
    import_tables(spark, job)
    target = open_target_table(spark, job)
    batch_sizes = []
    for file in map(pq.ParquetFile, local_path(target.folder).rglob("writer-*")):
        for group_index in range(file.num_row_groups):
            rows = file.read_row_group(group_index).to_pylist()
            string_bytes = sum(
                len(value.encode())
                for row in rows
                for value in row.values()
                if isinstance(value, str)
            )
            batch_sizes.append((len(rows), string_bytes + 64 * len(rows)))
    assert sum(num_rows for num_rows, _ in batch_sizes) == target.read().count()
    assert all(
        num_rows == 1 or (num_rows <= 500 and num_bytes <= 524288)
        for num_rows, num_bytes in batch_sizes
    )
    assert max(num_bytes for _, num_bytes in batch_sizes) > 524288


@pytest.mark.parametrize("target_format", ["parquet", "orc"])
def test_reimport_into_unkeyed_target_appends_duplicates(spark, site, target_format):
    target_path = site.root / "plain"
    site.frame(EXISTING_ROWS[:1]).write.save(str(target_path), target_format)
    files_before = {
        path: info
        for path, info in snapshot_files(target_path).items()
        if path.name.startswith("part-")
    }
    site.put_run("items/items_1", [("x", None), ("x", None)], "name string, id bigint")
    job = site.job(
        sharedStorage=False, target={"format": target_format, "path": str(target_path)}
    )
    import_tables(spark, job)
    import_tables(spark, job)
    assert rows_of(spark.read.load(str(target_path), target_format)) == [
        EXISTING_ROWS[0],
        *[(None, "x", None)] * 4,
    ]
    assert files_before.items() <= snapshot_files(target_path).items()


def test_resume_recovers_from_failure_between_write_and_checkpoint(
    spark, site, monkeypatch
):
    target = site.put_target()
    for run in (1, 2, 3):
        site.put_run(
            f"items/items_{run}", [(0, f"run {run}", None), (run, f"run {run}", None)]
        )
    job = site.job(table_entry(runByRun=True), sharedStorage=False)
    original_record = JobCheckpoint.record

    def fail_after_first_load(checkpoint, step, **metadata):
        if len(target.load_labels()) > 1:
            raise OSError("stopped")
        original_record(checkpoint, step, **metadata)

    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(JobCheckpoint, "record", fail_after_first_load)
        import_tables(spark, job)
    assert len(import_tables(spark, job, resume=True)[0].folders) == 2
    assert import_tables(spark, job, resume=True)[0].status == "skipped"
    assert [row[1] for row in rows_of(target.read())] == [
        "run 3",
        "run 1",
        "run 2",
        "run 3",
    ]


def test_late_arriving_run_does_not_overwrite_newer_rows_on_resume(spark, site):
    target = site.put_target()
    job = site.job(table_entry(runByRun=True), sharedStorage=False)
    site.put_run("items/items_2", [(1, "newer", None)])
    import_tables(spark, job)
    site.put_run("items/items_1", [(1, "older", None), (2, "older", None)])
    import_tables(spark, job, resume=True)
    assert rows_of(target.read()) == [(1, "newer", None), (2, "older", None)]


def test_chunked_import_resumes_from_failed_chunk(spark, site, monkeypatch):
    target_path = str(site.root / "plain")
    rows = [(i, "x", None) for i in range(5)]
    site.frame([]).write.parquet(target_path)
    site.put_source(rows)
    job = site.job(
        table_entry(filesPerLoad=2), maxRowsPerFile=1, target={"path": target_path}
    )
    original_append, calls = PlainTable.append, []

    def fail_second_append(table, *args):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("the target is gone")
        original_append(table, *args)

    monkeypatch.setattr(PlainTable, "append", fail_second_append)
    with pytest.raises(JobFailed):
        migrate(spark, job)
    assert rows_of(spark.read.parquet(target_path)) == rows[:2]
    assert len(migrate(spark, job, resume=True)[0].folders) == 2
    assert rows_of(spark.read.parquet(target_path)) == rows


def test_resume_ignores_checkpoint_from_different_target(spark, site):
    site.put_source(EXISTING_ROWS)
    site.put_target()
    migrate(spark, site.job())
    other_target = site.put_target(table="other")
    migrate(
        spark,
        site.job(target={"format": "keyed-parquet", "path": other_target.folder.uri}),
        resume=True,
    )
    assert rows_of(other_target.read()) == EXISTING_ROWS


def test_resumed_append_loads_only_new_runs(spark, site):
    target_path = str(site.root / "plain")
    site.frame([]).write.parquet(target_path)
    job = site.job(sharedStorage=False, target={"path": target_path})
    for run in (2, 1):
        site.put_run(f"items/items_{run}", [(run, "x", None)])
        import_tables(spark, job, resume=True)
    assert rows_of(spark.read.parquet(target_path)) == [(1, "x", None), (2, "x", None)]


def test_resumed_append_skips_completed_slices(spark, site):
    target_path = str(site.root / "plain")
    site.frame([]).write.parquet(target_path)
    site.put_source(EXISTING_ROWS)
    job = site.job(
        table_entry(slices={"column": "made", "limits": ["2024-03-01"]}),
        target={"path": target_path},
    )
    migrate_slice_by_slice(spark, job, ["1", "2"])
    results = migrate_slice_by_slice(spark, job, ["1", "2", "3"], resume=True)
    assert [result.status for result in results] == ["skipped", "skipped", "done"]
    assert rows_of(spark.read.parquet(target_path)) == EXISTING_ROWS


def test_preserves_partition_column_of_externally_written_runs(spark, site, configure):
    target_path = str(site.root / "plain")
    site.frame([]).write.parquet(target_path)
    for run in (1, 2):
        site.frame(EXISTING_ROWS).write.partitionBy("id").parquet(
            (site.staging / f"items/items_{run}").uri
        )
    configure("spark.sql.files.maxPartitionBytes", "1k")
    for run_by_run in (False, True):
        entry = table_entry(runByRun=run_by_run, outputConcurrentWrites=1)
        import_tables(
            spark,
            site.job(
                entry,
                sharedStorage=False,
                target={"path": target_path, "throttled": True},
            ),
        )
    assert rows_of(spark.read.parquet(target_path)) == sorted(EXISTING_ROWS * 4)


def test_preserves_newer_target_rows_and_quarantines_stale_updates(spark, site):
    target = site.put_target(EXISTING_ROWS)
    site.put_run(
        "shop/items",
        [(1, "late", FEB), (2, "same time", JAN), (3, "both undated", None)],
    )
    (result,) = import_tables(spark, site.job(table_entry(keepNewerBy="made")))
    assert [row[1] for row in rows_of(target.read())] == [
        "held",
        "same time",
        "both undated",
    ]
    assert rows_of(
        spark.read.parquet(f"{result.folders[0]}/{CANDIDATES}/set_aside=true").select(
            "name"
        )
    ) == [("late",)]


@pytest.mark.parametrize(
    "columns", [[], ["id", "name"]], ids=["whole rows", "some columns"]
)
def test_undo_restores_target_using_only_undo_log(spark, site, columns):
    site.put_source([(1, None, JAN), EXISTING_ROWS[1], (4, "new", None)])
    target = site.put_target(EXISTING_ROWS)
    job = site.job(table_entry(undoLog=True, columns=columns))
    (result,) = migrate(spark, job)
    assert rows_of(target.read()) != EXISTING_ROWS
    undo_load(
        spark,
        site.job(source=None, stagingRoot=str(site.root / "nowhere")),
        result.spec,
        result.folders[0],
    )
    assert rows_of(target.read()) == EXISTING_ROWS


def test_slice_by_slice_migration_matches_full_migration(spark, site):
    site.put_source(EXISTING_ROWS)
    target = site.put_target([(2, "old", None)])
    job = site.job(table_entry(slices={"column": "made", "limits": ["2024-03-01"]}))
    migrate_slice_by_slice(spark, job, job.table().slicing.names)
    assert rows_of(target.read()) == EXISTING_ROWS
    assert [
        site.shared_export().read([name]).first().id for name in ("1", "2", "3")
    ] == [2, 1, 3]
    assert check_exports(spark, job).first().ok


def test_compacting_runs_preserves_import_result(spark, site):
    site.put_run(
        "old/old_1", [(1, "first", JAN), (2, "first", JAN), (None, "keyless", None)]
    )
    site.put_run("old/old_2", [(1, None, None)])
    runs_df = read_runs(list_local_runs(site.staging, "old"))
    compact_runs(
        runs_df, ["id"], site.staging / "items" / "items_3", site.folder("null_keys")
    )
    target = site.put_target()
    import_tables(spark, site.job(sharedStorage=False))
    assert rows_of(target.read()) == [(1, None, None), (2, "first", JAN)]
    assert spark.read.parquet(site.folder("null_keys").uri).count() == 1


def test_second_catch_up_transfers_no_timestamped_rows(spark, site):
    site.put_source(
        [(1, "a", JAN), (2, "a", MAR), (3, "a", None), (4, "b", JAN), (5, "c", None)]
    )
    site.put_target([(9, "a", FEB)])
    job = site.job()
    export_tables(spark, job)
    for expected_ids in ([2, 4, 5], [5]):
        export_path = catch_up(spark, job, job.table(), ["name"], "made")
        assert [
            row[0] for row in rows_of(Export(Folder(spark, export_path)).read())
        ] == expected_ids
    assert site.shared_export().read().count() == 5


def test_sync_handles_map_columns_and_is_idempotent(spark, site):
    schema = "id bigint, tags map<string,int>"
    site.put_source([(1, [("a", 1), ("b", 2)]), (2, []), (3, None)], schema=schema)
    target = site.put_target(
        [(1, [("b", 2), ("a", 1)]), (2, None), (4, None)], schema=schema
    )
    job = site.job(table_entry(sourceKey="id"), fileFormat="csv")
    changes = [
        rows_of(Export(Folder(spark, sync(spark, job, job.table()))).read())
        for _ in range(2)
    ]
    assert changes == [
        [(2, "update", []), (3, "insert", None), (4, "delete", None)],
        [],
    ]
    assert [row[0] for row in rows_of(target.read())] == [1, 2, 3]


def test_sync_rejects_filtered_table(spark, site):
    job = site.job(table_entry(filter="id > 1"))
    with pytest.raises(TransferError, match="would delete the rest"):
        sync(spark, job, job.table())


@pytest.mark.parametrize("throttled", [True, False])
def test_deduplicates_when_source_key_is_not_unique(spark, site, throttled):
    site.put_source([(1, "b", None), (1, "a", None), (2, "a", None), (2, "a", None)])
    job = site.job(
        table_entry(sourceKey="id"),
        target={**site.document()["target"], "throttled": throttled},
    )
    create_targets(spark, job)
    for _ in range(2):
        migrate(spark, job)
        assert rows_of(site.target().read()) == [(1, "a", None), (2, "a", None)]


def test_partial_import_fails_unless_allowed_and_stays_partial_on_resume(spark, site):
    target = site.put_target()
    site.put_run("items/items_1", [EXISTING_ROWS[0], (None, "keyless", None)])
    site.put_run("items/items_2", EXISTING_ROWS[1:])
    (site.root / "staging/items/items_2/_SUCCESS").unlink()
    for resume in (False, True):
        with pytest.raises(JobFailed, match="only in part") as exc_info:
            import_tables(spark, site.job(sharedStorage=False), resume=resume)
        (result,) = exc_info.value.results
        assert (result.status, result.shortfall) == (
            "partial",
            (1, (f"{site.staging}/items/items_2",), ()),
        )

    (result,) = import_tables(
        spark, site.job(sharedStorage=False, admitUnmarked=True, allowPartial=True)
    )
    assert result.shortfall == (1, (), ()) and rows_of(target.read()) == EXISTING_ROWS


def test_skip_unreadable_reports_only_corrupt_files_and_leaves_them_unchanged(
    spark, site
):
    target = site.put_target()
    folder = site.root / "staging" / "items"
    site.put_run("items/with a blank_1", EXISTING_ROWS)
    site.put_run("items/items_2", [])
    (folder / "items_3").mkdir()
    corrupt_files = [
        folder / "items_3" / "part-0.parquet",
        folder / "with a blank_1" / "a-cut-short.parquet",
    ]
    corrupt_files[0].write_bytes(b"")
    corrupt_files[1].write_bytes(
        next(corrupt_files[1].parent.glob("part-*")).read_bytes()[:-9]
    )
    files_before = snapshot_files(folder)
    settings = {"sharedStorage": False, "admitUnmarked": True, "allowPartial": True}
    with pytest.raises(JobFailed):
        import_tables(spark, site.job(**settings))

    (result,) = import_tables(spark, site.job(**settings, skipUnreadable=True))
    assert (
        result.status,
        list(map(local_path, result.shortfall.unreadable_files)),
    ) == ("partial", corrupt_files)
    assert (
        rows_of(target.read()) == EXISTING_ROWS
        and snapshot_files(folder) == files_before
    )


def test_imports_csv_written_in_non_utc_time_zone(spark, site):
    rows = [(1, "winter", JAN), (2, "summer", utc_time("2024-07-01 23:30"))]
    target = site.put_target()
    site.frame(rows).write.options(header=True, timeZone="Europe/Berlin").csv(
        (site.staging / "shop/items").uri
    )
    assert import_tables(spark, site.job(fileFormat="csv"))[0].status == "done"
    assert rows_of(target.read()) == rows


def test_casts_losslessly_or_quarantines_original_row(spark, site):
    valid_row = ("007", 32767, Decimal("1.50"), 0.5, "1.250e1", 2**53)
    uncastable = {
        "id": [" 1", "", "9" * 19],
        "small": [32768],
        "price": [Decimal("1.55"), Decimal(100)],
        "ratio": [0.1, 1e300],
        "amount": ["1.25", "1e-9"],
        "large": [2**53 + 1, 2**63 - 1],
    }
    invalid_rows = [
        (*valid_row[:i], value, *valid_row[i + 1 :], [name])
        for i, name in enumerate(uncastable)
        for value in uncastable[name]
    ]
    staged_schema = "id string, small int, price decimal(5,2), ratio double, amount string, large bigint"
    site.put_run(
        "shop/items",
        [valid_row, ("-1", *[None] * 5), *(row[:-1] for row in invalid_rows)],
        staged_schema,
    )
    target_schema = "id bigint, small smallint, price decimal(3,1), ratio float, amount decimal(4,1), large double"
    target = site.put_target(schema=target_schema)
    (result,) = import_tables(spark, site.job(allowPartial=True))
    assert rows_of(target.read()) == [
        (-1, *[None] * 5),
        (7, 32767, Decimal("1.5"), 0.5, Decimal("12.5"), 2.0**53),
    ]
    rejected_df = spark.read.parquet(
        *map(str, list_rejected_folders(Folder(spark, result.folders[0])))
    )
    assert set(
        map(str, rejected_df.select(*uncastable, UNCASTABLE_COLUMNS).collect())
    ) == set(
        map(
            str,
            site.frame(
                invalid_rows, f"{staged_schema}, {UNCASTABLE_COLUMNS} array<string>"
            ).collect(),
        )
    )


def test_infer_types_setting_enables_schema_inference(spark, site):
    site.put_csv_run(
        "shop/items",
        'id,made,note\n007,2024-01-01,""\n8,2024-03-01T02:00:00.000+02:00,"a\nb"\nshort\n',
    )
    job = site.job(
        table_entry(inferTypes=True, key="id"), fileFormat="csv", allowPartial=True
    )
    assert import_tables(spark, job)[0].shortfall.rejected_rows == 1
    assert site.target().read().dtypes == [
        ("id", "int"),
        ("made", "timestamp"),
        ("note", "string"),
    ]
    assert rows_of(site.target().read()) == [(7, JAN, None), (8, MAR, "a\nb")]
    assert import_tables(spark, job, resume=True)[0].folders == ()


def test_run_without_valid_header_is_quarantined_and_creates_no_table(spark, site):
    site.put_csv_run("shop/items", 'id,"name\n1,a\n')
    (result,) = import_tables(
        spark,
        site.job(
            table_entry(inferTypes=True, key="id"), fileFormat="csv", allowPartial=True
        ),
    )
    assert result.shortfall.rejected_rows == 1 and not site.target().exists()


def test_download_copies_only_data_files_and_rejects_destination_with_existing_data(
    spark, site
):
    site.put_source(EXISTING_ROWS)
    job = site.job(table_entry(slices=MONTHLY))
    volume = site.root / "volume"
    export_tables(spark, job)
    copied_files = download_exports(spark, job, str(volume)).collect()
    assert {
        local_path(file.copy): local_path(file.source).read_bytes()
        for file in copied_files
    } == {path: path.read_bytes() for path in snapshot_files(volume)}
    assert rows_of(spark.read.parquet(str(volume / "items"))) == EXISTING_ROWS
    with pytest.raises(TransferError, match="holds data files already"):
        download_exports(spark, job, str(volume))
