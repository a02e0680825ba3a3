"""Operator tests on small handwritten inputs, covering edge cases missing from the runbook tables."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import unix_seconds

from tablehaul import export_tables
from tablehaul.operators.closure import find_reachable_nodes
from tablehaul.operators.digests import compute_digests, has_same_rows
from tablehaul.operators.forecast import linear_forecast
from tablehaul.operators.merge import deduplicate_by_key
from tablehaul.operators.ranking import rank_by_size
from tablehaul.operators.reconcile import find_row_differences
from tablehaul.operators.selection import dry_run_filters
from tablehaul.operators.sketches import KeyBloomFilter
from tablehaul.operators.slice_planning import bisect_dates, estimate_slice_bounds
from tablehaul.runbook.store import load_runbook_job
from tablehaul.sources.file_listing import list_files
from tests.site import utc_time, table_entry
from tests.support import rows_of


def test_deduplication_is_independent_of_row_order(site):
    schema = "id int, day date, name string, tags map<string,int>"
    rows = [(1, None, "a", None), (1, date(1960, 1, 1), "b", [])]
    rows += [(2, None, "c", [("x", 1)]), (2, None, "c", [("x", 2)])]
    results = [
        rows_of(deduplicate_by_key(site.frame(ordered_rows, schema), ["id"], ["day"]))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert results[0][0] == rows[1]


def test_deduplicates_table_with_only_key_columns(site):
    assert rows_of(deduplicate_by_key(site.frame([(1,), (1,)], "id int"), ["id"])) == [
        (1,)
    ]


def test_digests_distinguish_shifted_values_and_duplicate_rows(site):
    variants = [
        [("ab", "c", None)],
        [("a", "bc", None)],
        [("a", None, None)],
        [(None, "a", None)],
        [("a", "", None)],
        [("a", "", [])],
        [("a", "", [None, 1])],
        [("a", "", [1, None])],
        [("x", "", None)] * 2,
        [("y", "", None)] * 2,
    ]
    df = site.frame(
        [row for variant in variants for row in variant],
        "a string, b string, c array<int>",
    )
    assert compute_digests(df, ["a", "b", "c"]).select(
        "digest"
    ).distinct().count() == len(variants)


def test_digests_ignore_row_column_and_map_entry_order(site, configure):
    df = site.frame(
        [([("a", utc_time("2024-01-01")), ("b", None)], 1), (None, 2)],
        "times map<string,timestamp>, id int",
    )
    reordered_df = site.frame(
        [(2, None), (1, [("b", None), ("a", utc_time("2024-01-01"))])],
        "id int, times map<string,timestamp>",
    )
    assert has_same_rows(df, reordered_df)
    expected_digest = compute_digests(df).first()
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    assert compute_digests(reordered_df).first() == expected_digest


def test_row_differences_handle_special_column_names_and_maps(site):
    schema = "`the.key` int, `a b` string, tags map<string,int>"
    source_df = site.frame([(1, "x", [("a", 1), ("b", 2)]), (2, None, [])], schema)
    target_df = site.frame([(1, "x", [("b", 2), ("a", 1)]), (2, "", None)], schema)
    assert rows_of(find_row_differences(source_df, target_df, ["the.key"])) == [
        (2, "different", ["a b", "tags"])
    ]


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, site
):
    bloom_filter = KeyBloomFilter(site.folder("summary"))
    bloom_filter.write(spark.range(0, 600_000, 2), ["id"])
    assert bloom_filter.folder.size() < 4 * 300_000
    absent_counts = (
        bloom_filter.absent(spark.range(600_000))
        .selectExpr("count_if(id % 2 = 0)", "count(*)")
        .first()
    )
    assert absent_counts[0] == 0 and absent_counts[1] > 0.999 * 300_000


def test_rank_is_one_plus_count_of_larger_sizes(site):
    rng = random.Random(1)
    sizes = [
        0,
        0,
        2**62,
        2**62 + 1,
        *(int(2 ** rng.uniform(0, 12)) for _ in range(2000)),
    ]
    ranked = rank_by_size(
        site.frame(enumerate(sizes), "id int, size bigint"), "size", "rank", ["id"]
    ).collect()
    assert len(ranked) == len(sizes)
    assert all(row.rank == 1 + sum(size > row.size for size in sizes) for row in ranked)


def test_reachable_nodes_match_breadth_first_search(site):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(500)] + [
        (n, n + 1) for n in range(299, 325)
    ]
    roots = [3, 20, 299]
    expected, frontier = {}, {root: root for root in roots}
    for depth in range(400):
        expected |= {node: (depth, root) for node, root in frontier.items()}
        candidates = sorted(
            ((frontier[node], member) for node, member in edges if node in frontier),
            reverse=True,
        )
        frontier = {
            member: root for root, member in candidates if member not in expected
        }
    reachable_df = find_reachable_nodes(
        site.frame([(root,) for root in roots], "node int"),
        site.frame(edges, "node int, member int"),
    )
    assert sorted(map(tuple, reachable_df.collect())) == sorted(
        (node, *depth_and_root) for node, depth_and_root in expected.items()
    )


def test_bisect_dates_does_not_split_single_day(site):
    df = site.frame(
        [
            (1, "a", utc_time("2024-01-01")),
            (2, "b", utc_time("2024-01-01 23:59")),
            (3, "c", None),
        ]
    )
    assert rows_of(bisect_dates(df, "made", 32)) == [
        (date(2024, 1, 1), date(2024, 1, 1), 0, 2, True)
    ]


def test_slice_bounds_are_exact_input_values_for_extreme_timestamps(site):
    timestamps = [
        utc_time("0001-01-01 00:00:00.000003"),
        utc_time("2024-01-01"),
        utc_time("9999-12-31 23:59:59.999997"),
    ]
    bounds_df = estimate_slice_bounds(
        site.frame([(1, "a", ts) for ts in timestamps]), "made", 4
    )
    assert [row[1] for row in rows_of(bounds_df)] == timestamps


def test_forecast_has_zero_error_on_linear_data_with_large_counts(site):
    months = [date(2022 + i // 12, i % 12 + 1, 1) for i in range(25)]
    rows = [("up", month, 10**12 + 3 * i) for i, month in enumerate(months)]
    rows += [("down", month, 23 - i) for i, month in enumerate(months[:23])]
    forecast_df = linear_forecast(
        site.frame(rows, "kind string, month date, row_count bigint"),
        ["kind"],
        horizon=1,
    )
    assert rows_of(forecast_df.drop("training_rows")) == [
        ("down", date(2024, 2, 1), 0.0, 0.0),
        ("up", date(2024, 2, 1), pytest.approx(10**12 + 75, abs=0.01), 0.0),
    ]


def test_dry_run_reports_reason_for_each_invalid_filter(site):
    results_df = dry_run_filters(
        site.frame([]),
        ["id + 1", "name", "made > 'soon'", "rank() OVER (ORDER BY id) = 1", None],
    )
    assert [(row.selected_rows, bool(row.reason)) for row in results_df.collect()] == [
        (None, True)
    ] * 4 + [(0, False)]


def runbook_filter(spark, job_name):
    return load_runbook_job(spark, "unused", job_name).table().filter


def test_empty_exclusion_list_keeps_null_ids(spark, site):
    site.put_source([(None,), (1,)], "path_map", "file_id bigint")
    site.put_source(
        [(1, False), (2, None)], "meta", "file_id bigint, is_signed boolean"
    )
    export_tables(
        spark,
        site.job(
            table_entry("meta"),
            table_entry("path_map", filter=runbook_filter(spark, "unsigned_paths")),
        ),
    )
    assert rows_of(site.shared_export("path_map").read()) == [(1,), (None,)]


@pytest.mark.parametrize("sizes", [[2**63 - 2, 2**63 - 1], [-2, -1]])
def test_above_average_filter_is_exact_for_boundary_values(spark, site, sizes):
    site.put_source(
        [(None,), *((size,) for size in sizes)], "path_map", "size_bytes bigint"
    )
    export_tables(
        spark,
        site.job(
            table_entry("path_map", filter=runbook_filter(spark, "paths_above_average"))
        ),
    )
    assert rows_of(site.shared_export("path_map").read()) == [(sizes[1],)]


def test_list_files_includes_hidden_and_empty_files_recursively(spark, tmp_path):
    sizes = {
        "stray": 3,
        "run_1/_SUCCESS": 0,
        "run_1/.part.crc": 1,
        "run 2/_temporary/0/é#1": 7,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    listing_df = list_files(
        spark, {"volume": str(tmp_path), "unused": str(tmp_path / "nothing")}
    )
    assert dict(listing_df.select("object_path", "size_bytes").collect()) == sizes
    file_row = (
        listing_df.filter("object_path = 'stray'")
        .select("site", unix_seconds("modified_at"))
        .first()
    )
    assert file_row == ("volume", int((tmp_path / "stray").stat().st_mtime))
