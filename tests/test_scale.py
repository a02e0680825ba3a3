"""Scalability tests: shuffle avoidance, pushdown, skew handling and shared scratch storage."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablehaul import StorageError, export_tables, import_tables
from tablehaul.operators.merge import deduplicate_by_key
from tablehaul.operators.skew import skew_aware_join
from tablehaul.operators.slicing import CalendarSlices, in_slices
from tablehaul.plans.context import JobContext
from tablehaul.plans.exporting import read_selected_rows
from tablehaul.plans.importing import TableImport, list_staged_runs
from tablehaul.plans.reports import get_load_history, write_manifest
from tablehaul.runbook.store import load_runbook_job, path_map_target
from tablehaul.sources.file_listing import require_shared_storage
from tablehaul.sources.runs import list_local_runs, read_runs
from tablehaul.storage.scratch import scratch_folder
from tests.site import table_entry
from tests.support import assert_same, local_path, get_physical_plan


@pytest.fixture
def no_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


def get_selected_rows(spark, store, job_name):
    context = JobContext(spark, load_runbook_job(spark, store, job_name))
    context.spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    context.register_views()
    return [read_selected_rows(context, spec) for spec in context.job.tables][
        -1
    ], context.job.tables[-1]


def test_export_uses_predicate_pushdown_and_column_pruning(spark, small_store):
    plan = get_physical_plan(
        get_selected_rows(spark, small_store, "large_file_names")[0]
    )
    assert "GreaterThan(size_bytes,1048576)" in plan
    assert "checksum" not in plan and "Exchange" not in plan


def test_date_slice_is_pushed_down_as_range_filter(spark, small_store):
    df, spec = get_selected_rows(spark, small_store, "paths_by_month")
    plan = get_physical_plan(df.filter(in_slices(spec.slicing, ["2023-08"])))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(creation,.*LessThan\(creation,", plan
    )


def test_importing_single_export_with_matching_key_avoids_shuffle(spark, small_store):
    job = load_runbook_job(spark, small_store, "all_paths")
    path_map_target(spark, small_store, job)
    export_tables(spark, job)
    context = JobContext(spark, job)
    spec = job.table()
    df = TableImport(context, spec).intake.rows(
        list_staged_runs(context, spec), context.new_work_folder(spec, "load")
    )
    assert "Exchange" not in get_physical_plan(df)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_throttled_import_processes_splits_without_materializing_export(
    spark, site, configure, monkeypatch, file_format
):
    source_df = spark.range(0, 6000, 1, 6).selectExpr("id", "md5(string(id)) AS name")
    source_df.write.parquet(str(site.root / "source" / "items"))
    target = site.put_target(schema="id bigint, name string")
    table_config = table_entry(
        sourceKey="id", outputConcurrentWrites=2, slices={"column": "id", "count": 6}
    )
    job = site.job(
        table_config,
        fileFormat=file_format,
        stagingRoot=str(site.root / "with a blank"),
    )
    export_tables(spark, job)

    configure("spark.sql.files.maxPartitionBytes", "32k")
    monkeypatch.delattr("tablehaul.sources.pacing.materialize")
    import_tables(spark, job)
    assert_same(target.read(), source_df)
    splits_per_writer = Counter(
        path.name.split("-")[1] for path in local_path(target.folder).rglob("writer-*")
    )
    assert len(splits_per_writer) == 2 < splits_per_writer.total()


def test_runs_with_same_layout_share_one_scan(site):
    for run in range(-2, 10):
        site.put_run(
            f"items/items_{run}", [(run,)], "id bigint" if run % 2 else "other bigint"
        )
    site.put_run("items/copied_007", [(7,)], "id bigint")
    df = read_runs(list_local_runs(site.staging, "items"))
    assert get_physical_plan(df).count("FileScan") == 3
    assert df.filter("run_ms = coalesce(id, other)").count() == df.count() == 13


def test_load_history_counts_keys_without_file_scan(site):
    table = site.put_target([(1, "held", None)])
    table.write(site.frame([(1, "new", None)]))
    assert "FileScan" not in get_physical_plan(get_load_history(table))


def test_monthly_totals_scan_path_map_once(spark, small_store):
    assert (
        get_physical_plan(
            get_selected_rows(spark, small_store, "monthly_totals")[0]
        ).count("/path_map.parquet")
        == 1
    )


def test_adjacent_date_slices_are_merged_for_pushdown(spark, small_store):
    df = get_selected_rows(spark, small_store, "all_paths")[0]
    daily_slices = CalendarSlices("creation", "day")
    slice_names = [
        str(date(2022, 1, 1) + timedelta(offset))
        for offset in range(500)
        if offset != 200
    ] + ["undated"]
    filtered_df = df.filter(in_slices(daily_slices, slice_names))
    assert get_physical_plan(filtered_df).count("GreaterThanOrEqual(creation,") == 2
    assert_same(filtered_df, df.filter(daily_slices.name_of_row().isin(slice_names)))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job_name",
    [
        "unsigned_paths",
        "paths_of_active_systems",
        "paths_above_average",
        "monthly_totals",
    ],
)
def test_filters_over_views_do_not_require_broadcast(spark, small_store, job_name):
    assert not re.search(
        "Broadcast|Cartesian",
        get_physical_plan(get_selected_rows(spark, small_store, job_name)[0]),
    )


@pytest.fixture
def lopsided_store(spark, tmp_path, configure, no_broadcast):
    """Create a store where one file_system and one file_id each cover a third of the rows, and lower AQE thresholds."""
    path_map_df = spark.range(0, 120_000, 1, 16).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS file_system",
        "if(id % 3 = 1, 1, id) AS file_id",
        "md5(string(id)) AS name",
    )
    ids_df = spark.range(120_000)
    path_map_df.write.parquet(f"{tmp_path}/path_map.parquet")
    ids_df.selectExpr(
        "string(id) AS file_system", "'hosted' AS kind", "false AS retired"
    ).write.parquet(f"{tmp_path}/file_systems.parquet")
    ids_df.selectExpr("id AS file_id", "id < 1 AS is_signed").write.parquet(
        f"{tmp_path}/file_meta.parquet"
    )
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k")
    configure("spark.sql.files.minPartitionNum", 16)
    return str(tmp_path)


def max_partition_fraction(df):
    rows_per_partition = Counter(
        df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize("job_name", ["unsigned_paths", "paths_of_active_systems"])
def test_filter_with_skewed_join_key_is_spread_across_partitions(
    spark, lopsided_store, job_name
):
    assert (
        max_partition_fraction(get_selected_rows(spark, lopsided_store, job_name)[0])
        < 1 / 6
    )


def test_skewed_slice_is_written_by_multiple_tasks(spark, site, lopsided_store):
    table_config = table_entry(
        "path_map", slices={"column": "file_system", "count": 16}
    )
    export_tables(
        spark,
        site.job(table_config, source={"path": f"{lopsided_store}/{{table}}.parquet"}),
    )
    assert (
        write_manifest(site.shared_export("path_map")).agg(F.max("rows")).first()[0]
        < 120_000 / 6
    )


def test_skew_aware_join_broadcasts_small_lookup_table(spark, hot_rows):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_join(hot_rows, spark.range(10).toDF("key"), ["key"], ["id"])
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_rows, how):
    lookup_df = spark.range(1, 30_000, 2).selectExpr("id AS key", "-id AS value")
    assert_same(
        skew_aware_join(hot_rows, lookup_df, ["key"], ["id"], how),
        hot_rows.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_handles_mixed_int_and_bigint_keys(spark, hot_rows):
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "-id AS value")
    assert_same(
        skew_aware_join(hot_rows, lookup_df, ["key"], ["id"]),
        hot_rows.join(lookup_df, "key", "left"),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_spreads_hot_keys_across_partitions(spark, hot_rows):
    joined_df = skew_aware_join(
        hot_rows,
        spark.range(30_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
    )
    rows_per_partition = Counter(
        joined_df.select(spark_partition_id(), "value").toArrow()[0].to_pylist()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(rows_per_partition.values()) < 60_000 / 4


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_uses_partial_aggregation_before_shuffle(hot_rows):
    plan = get_physical_plan(deduplicate_by_key(hot_rows, ["key"], newest_by=["id"]))
    assert "Window" not in plan
    assert "partial_min" in plan.split("Exchange")[1]


def test_scratch_folder_is_under_configured_directory(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default: str(tmp_path)
    )
    assert scratch_folder(spark, "test").uri.startswith(f"file:{tmp_path}/")


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "test")


def test_scratch_folder_does_not_set_checkpoint_dir_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.delattr(type(spark.sparkContext), "setCheckpointDir")
    assert local_path(scratch_folder(spark, "test")).parent.is_dir()


def test_rejects_volume_not_visible_to_executors(spark, site, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    site.folder("mounted").touch("record")
    require_shared_storage(site.folder("mounted"))
    with pytest.raises(StorageError, match="not every executor"):
        require_shared_storage(site.folder("elsewhere"))
