"""Tests for the export job: output paths, overwrite safety, failure handling and resuming."""

import pytest

from tablehaul import JobFailed, StorageError, check_selection, export_tables
from tablehaul.plans.reports import write_manifest
from tablehaul.sources.exports import SLICE_COLUMN, Export
from tablehaul.storage.folders import Folder
from tablehaul.storage.own_files import OwnedFileTracker
from tests.site import utc_time, table_entry
from tests.support import snapshot_files, local_path, rows_of

ITEMS = [
    (1, "last of january", utc_time("2024-01-31 23:59:59.999999")),
    (2, "first of february", utc_time("2024-02-01")),
    (3, "march", utc_time("2024-03-15")),
    (4, "undated", None),
]
MONTHLY = {"column": "made", "every": "month"}

# Fails the write on a row where name = 'poison'. Scans that only read the timestamps still succeed.
FAILING_SOURCE_SQL = "SELECT id, if(name = 'poison', raise_error('lost the source'), name) AS name, made FROM items"


def ids(df):
    return sorted(row.id for row in df.collect())


def test_shared_export_overwrites_only_its_own_table(spark, site):
    site.put_source(ITEMS)
    site.put_source(ITEMS[:1], "other")
    export_tables(spark, site.job(table_entry(), table_entry("other")))
    other_table_files = snapshot_files(site.shared_export("other").folder)

    export_tables(spark, site.job(table_entry(filter="made > '2024-02-01'")))
    assert (
        ids(site.shared_export().read())
        == ids(spark.read.parquet(site.shared_export().folder.uri))
        == [3]
    )
    assert snapshot_files(site.shared_export("other").folder) == other_table_files


def test_unsliced_and_sliced_exports_overwrite_each_other_for_external_readers(
    spark, site
):
    site.put_source(ITEMS)
    for table, expected in [
        (table_entry(), 4),
        (table_entry(slices=MONTHLY, filter="id < 3"), 2),
        (table_entry(filter="false"), 0),
    ]:
        export_tables(spark, site.job(table))
        assert spark.read.parquet(site.shared_export().folder.uri).count() == expected


@pytest.mark.parametrize("writer", ["another tool", "an earlier run"])
def test_files_not_owned_by_current_run_are_not_deleted_or_overwritten(
    spark, site, monkeypatch, writer
):
    site.put_source(ITEMS)
    if writer == "another tool":
        site.put_run("shop/items", ITEMS[:1])
    else:
        export_tables(spark, site.job())
        monkeypatch.setattr("tablehaul.sources.exports.OWN_FILES", OwnedFileTracker())
    files_before = snapshot_files(site.shared_export().folder)
    with pytest.raises(JobFailed, match="clear that folder"):
        export_tables(spark, site.job())
    assert snapshot_files(site.shared_export().folder) == files_before


def test_uncommitted_task_output_from_failed_write_is_ignored(spark, site):
    site.put_source(ITEMS)
    site.put_run("shop/items/_temporary/0/task_202401010000000000_0000_m_000000", ITEMS)
    export_tables(spark, site.job())
    assert rows_of(spark.read.parquet(site.shared_export().folder.uri)) == ITEMS


def test_failed_overwrite_preserves_previous_export(spark, site):
    site.put_source(ITEMS)
    export_tables(spark, site.job(table_entry(query=FAILING_SOURCE_SQL)))
    site.put_source([(9, "poison", None)])
    with pytest.raises(JobFailed, match="lost the source"):
        export_tables(spark, site.job(table_entry(query=FAILING_SOURCE_SQL)))
    assert rows_of(site.shared_export().read()) == ITEMS


def test_local_export_creates_new_directory_and_fails_if_it_exists(spark, site):
    site.put_source(ITEMS)
    job = site.job(sharedStorage=False)
    (result,) = export_tables(spark, job, clock=lambda: 1700000000000)
    assert result.folders == (f"{site.staging}/items_1700000000000",)
    assert rows_of(spark.read.parquet(*result.folders)) == ITEMS

    files_before = snapshot_files(result.folders[0])
    with pytest.raises(JobFailed, match="exists already"):
        export_tables(spark, job, clock=lambda: 1700000000000)
    assert snapshot_files(result.folders[0]) == files_before


def test_job_does_not_modify_caller_session(spark, site):
    site.put_source(ITEMS)
    conf_before = spark.conf.getAll
    export_tables(spark, site.job())
    assert spark.conf.getAll == conf_before
    assert not spark.catalog.dropTempView("items")


def test_job_fails_fast_and_resume_skips_completed_tables(spark, site):
    site.put_source(ITEMS)
    site.put_source(ITEMS[:3], "last")
    job = site.job(
        table_entry(),
        table_entry("absent"),
        table_entry("last", filter="id IN (SELECT id + 1 FROM items)"),
    )
    with pytest.raises(JobFailed) as exc_info:
        export_tables(spark, job)
    assert [result.status for result in exc_info.value.results] == [
        "done",
        "failed",
        "not_run",
    ]
    assert site.shared_export("absent").state() is None

    completed_files = snapshot_files(site.shared_export().folder)
    site.put_source([], "absent")
    assert [result.status for result in export_tables(spark, job, resume=True)] == [
        "skipped",
        "done",
        "done",
    ]
    assert snapshot_files(site.shared_export().folder) == completed_files
    assert ids(site.shared_export("last").read()) == [2, 3]


def test_resume_reexports_table_when_filter_changes(spark, site):
    site.put_source(ITEMS)
    export_tables(spark, site.job(table_entry(filter="id = 1")))
    export_tables(spark, site.job(table_entry(filter="id = 2")), resume=True)
    assert ids(site.shared_export().read()) == [2]


@pytest.mark.parametrize(
    ("settings", "problem"),
    [
        ({"filter": "made > 'soon'"}, "CAST_INVALID_INPUT"),
        ({"filter": "id > 0 ORDER BY id LIMIT 1"}, "PARSE_SYNTAX_ERROR"),
        ({"columns": ["id", "shelf"]}, "no columns"),
        ({"query": "DROP VIEW items"}, "failed"),
    ],
)
def test_invalid_selection_writes_no_export(spark, site, settings, problem):
    site.put_source(ITEMS)
    with pytest.raises(JobFailed, match=problem):
        export_tables(spark, site.job(table_entry(**settings)))
    assert site.shared_export().state() is None


def test_warns_about_not_in_subquery_before_export(spark, site, caplog):
    site.put_source(ITEMS)
    job = site.job(table_entry(filter="id NOT IN (SELECT id + 2 FROM items)"))
    assert "NOT EXISTS" in check_selection(spark, job).first().warning
    assert (
        check_selection(spark, site.job(table_entry(filter="id NOT IN (1, 2)")))
        .first()
        .warning
        is None
    )
    export_tables(spark, job)
    assert "NOT EXISTS" in caplog.text and ids(site.shared_export().read()) == [1, 2]


def test_filter_can_reference_target_table(spark, site):
    site.put_source(ITEMS)
    site.put_target(ITEMS[:2])
    target_view = {
        "keyspace": "shop",
        "table": "items",
        "tempView": "held",
        "store": "target",
    }
    anti_join_filter = "NOT EXISTS (SELECT 1 FROM held WHERE held.id = items.id)"
    export_tables(
        spark, site.job(table_entry(filter=anti_join_filter), views=[target_view])
    )
    assert ids(site.shared_export().read()) == [3, 4]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_overwrites_only_selected_slices_even_when_empty(
    spark, site, file_format
):
    site.put_source(ITEMS)
    job = site.job(table_entry(slices=MONTHLY), fileFormat=file_format)
    export = site.shared_export()
    export_tables(spark, job)
    assert ids(export.read(["2024-01"])) == [1]
    files_before = snapshot_files(export.folder)

    site.put_source(
        [
            (5, "new", utc_time("2024-02-29")),
            (6, "not asked for", utc_time("2024-01-02")),
        ]
    )
    export_tables(spark, job, slices=["2024-02", "2024-03"])
    assert rows_of(export.read(with_slice=True).select("id", SLICE_COLUMN)) == [
        (1, "2024-01"),
        (4, "undated"),
        (5, "2024-02"),
    ]
    assert sorted(
        map(int, ids(spark.read.load(export.folder.uri, file_format, header=True)))
    ) == [1, 4, 5]
    changed_files = dict(files_before.items() - snapshot_files(export.folder).items())
    assert {path.parent.name for path in changed_files if "part-" in path.name} == {
        f"{SLICE_COLUMN}=2024-02",
        f"{SLICE_COLUMN}=2024-03",
    }


def test_rejects_mismatched_slice_granularity(spark, site):
    site.put_source(ITEMS)
    export_tables(spark, site.job(table_entry(slices=MONTHLY)))
    with pytest.raises(JobFailed, match="cannot be mixed"):
        export_tables(
            spark,
            site.job(table_entry(slices={"column": "made", "every": "year"})),
            slices=["2024"],
        )
    with pytest.raises(JobFailed, match="does not name a month"):
        export_tables(spark, site.job(table_entry(slices=MONTHLY)), slices=["2024"])


@pytest.mark.parametrize("shared", [True, False])
def test_sliced_export_resumes_after_partial_failure(spark, site, shared):
    job = site.job(
        table_entry(query=FAILING_SOURCE_SQL, slices={**MONTHLY, "perPass": 1}),
        sharedStorage=shared,
    )
    site.put_source([(8, "from the export before", utc_time("2020-01-01"))])
    export_tables(spark, job)

    site.put_source([*ITEMS, (9, "poison", utc_time("2024-03-31"))])
    with pytest.raises(JobFailed):
        export_tables(spark, job, clock=lambda: 1700000000000)
    export = (
        site.shared_export() if shared else Export(site.staging / "items_1700000000000")
    )
    with pytest.raises(StorageError, match="no finished export"):
        export.read()

    site.put_source(ITEMS)
    export_tables(spark, job, resume=True)
    assert rows_of(export.read()) == ITEMS
    attempts = {
        name: slice_state.attempt for name, slice_state in export.state().slices.items()
    }
    assert attempts == {"2024-01": 1, "2024-02": 1, "2024-03": 2, "undated": 2}


def test_can_slice_by_column_excluded_from_export(spark, site):
    site.put_source(ITEMS)
    export_tables(spark, site.job(table_entry(columns=["id"], slices=MONTHLY)))
    assert rows_of(site.shared_export().read(["2024-02", "undated"])) == [(2,), (4,)]


def test_hash_slices_are_balanced_for_strided_ids_and_can_be_rerun_individually(
    spark, site
):
    site.put_source([(i << 20, "x", None) for i in range(400)])
    job = site.job(table_entry(slices={"column": "id", "count": 16}))
    export_tables(spark, job)
    exported_rows = rows_of(site.shared_export().read(with_slice=True))
    slice_sizes = [sum(row[-1] == str(i) for row in exported_rows) for i in range(16)]
    assert min(slice_sizes) > 0 and max(slice_sizes) <= 50
    export_tables(spark, job, slices=["3"])
    assert rows_of(site.shared_export().read(with_slice=True)) == exported_rows


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_manifest_matches_exported_files(spark, site, file_format):
    site.put_source([(i, "two\nlines", None) for i in range(25)])
    (result,) = export_tables(
        spark, site.job(sharedStorage=False, fileFormat=file_format, maxRowsPerFile=10)
    )
    export = Export(Folder(spark, result.folders[0]))
    manifest = write_manifest(export).collect()
    file_sizes = {
        path: path.stat().st_size for path in local_path(export.folder).glob("part-*")
    }
    assert {local_path(file.path): file.bytes for file in manifest} == file_sizes
    assert sorted(file.rows for file in manifest) == [5, 10, 10]
    assert export.read().count() == 25
