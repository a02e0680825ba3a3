"""End-to-end migration tests for edge-case schemas and paths with special characters."""

import pytest

from tablehaul import (
    JobFailed,
    catch_up,
    check_arrival,
    check_exports,
    export_tables,
    migrate,
    sync,
    undo_load,
)
from tablehaul.operators.digests import has_same_rows
from tablehaul.operators.profiling import profile_columns
from tablehaul.plans.checks import write_differences
from tablehaul.plans.housekeeping import compact_targets, create_targets
from tablehaul.plans.reports import get_load_history, get_row_origins
from tablehaul.sources.pacing import WriteTuning
from tablehaul.sources.tables import PlainTable
from tests.site import Site, table_entry
from tests.support import rows_of

DAY = "DATE '2024-01-31' + int(id)"

# Column expressions per table. The first two form the composite key; the second is a date or timestamp.
TABLES = {
    "nothing but a key": ["id", f"{DAY} AS day"],
    "odd names": [
        "id AS `a.b`",
        f"timestamp({DAY}) AS `made at`",
        "string(id) AS `it's ``odd```",
        "id AS `SELECT`",
    ],
    "names that operators use too": [
        "string(id) AS value",
        f"CAST({DAY} AS TIMESTAMP_NTZ) AS step",
        *(
            f"id AS `{name}`"
            for name in (
                "row",
                "count",
                "place",
                "image",
                "run_ms",
                "row_count",
                "digest",
            )
        ),
    ],
    "bytes for a key and nested values": [
        "binary(string(id)) AS id",
        f"{DAY} AS day",
        "array(map(id, struct(double('NaN') AS ratio))) AS parts",
        "parse_json(concat('[', id, ']')) AS free",
        "make_ym_interval(int(id), 1) AS term",
    ],
}


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path / "100% a+b é")


@pytest.mark.parametrize("columns", TABLES.values(), ids=TABLES)
def test_migration_end_to_end(spark, site, columns):
    source_df = spark.range(0, 4, 1, 1).selectExpr(*columns)
    source_df.write.parquet(str(site.root / "source" / "items"))
    key_cols = partition_col, time_col = source_df.columns[:2]
    simple_job = site.job(table_entry(sourceKey=key_cols), fileFormat="csv")
    sliced_job = site.job(
        table_entry(
            key=key_cols,
            newestBy=time_col,
            keepNewerBy=time_col,
            undoLog=True,
            slices={"column": time_col, "every": "month"},
        ),
        sharedStorage=False,
    )
    create_targets(spark, simple_job)

    (result,) = migrate(spark, sliced_job)
    assert (
        check_exports(spark, sliced_job).first().ok
        and check_arrival(spark, sliced_job).first().ok
    )
    undo_load(spark, sliced_job, result.spec, *result.folders)
    assert (
        spark.read.parquet(
            write_differences(spark, simple_job, simple_job.table())
        ).count()
        == 4
    )

    sync(spark, simple_job, simple_job.table(), [partition_col])
    catch_up(spark, simple_job, simple_job.table(), [partition_col], time_col)
    migrate(spark, simple_job)
    history_df = get_load_history(site.target()).select(
        "load_no", "unchanged_rows", "target_rows"
    )
    assert rows_of(history_df) == [
        (1, 0, 4),
        (2, 0, 0),
        (3, 0, 4),
        (4, 0, 4),
        (5, 4, 4),
    ]
    assert (
        rows_of(get_row_origins(site.target()).select("origin")) == [("inserted",)] * 4
    )
    assert has_same_rows(
        spark.read.parquet(*compact_targets(spark, simple_job)), source_df
    )
    distinct_counts_df = profile_columns(source_df).select(
        "column_name", "distinct_count"
    )
    assert dict(distinct_counts_df.collect()) == dict.fromkeys(source_df.columns, 4)


def test_throttled_write_to_plain_table_preserves_column_types(spark, site):
    nested_exprs = "array(term) AS terms", "map(1, array(free, NULL)) AS gaps"
    source_df = spark.range(0, 4, 1, 1).selectExpr(
        *TABLES["bytes for a key and nested values"], *nested_exprs
    )
    table = PlainTable(spark, "parquet", {"path": site.folder("plain").uri})
    table.create(source_df.schema)
    table.write(source_df, WriteTuning(batch_rows=3))
    written_df = spark.read.parquet(*map(str, (site.root / "plain").glob("writer-*")))
    assert written_df.dtypes == source_df.dtypes and has_same_rows(
        written_df, source_df
    )


def test_export_rejects_name_collision_with_slice_partition_column(spark, site):
    site.put_source([(1, "kept")], schema="id bigint, Export_Slice string")
    with pytest.raises(JobFailed, match="cannot be sliced"):
        export_tables(spark, site.job(table_entry(slices={"column": "id", "count": 2})))
