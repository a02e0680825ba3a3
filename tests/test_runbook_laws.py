"""Check invariants of runbook steps with no single expected output against independently computed exact results."""

import bisect
import math
from collections import Counter

import pytest

from tablehaul.runbook import (
    migrations,
    planning,
    slices,
    staged_files,
    verification,
    write_tuning,
)
from tablehaul.runbook.store import (
    HAS_KEY_SQL,
    KEY_SQL,
    MONTH_SQL,
    TRACK_KEY,
    read_table,
)
from tablehaul.sources.formats import FileFormat
from tests.support import assert_matches_sql, connect_duckdb, rows_of
from tests.test_batches import assert_valid_batches


@pytest.fixture(params=["medium_store", "awkward_store", "empty_store"])
def store(request):
    return request.getfixturevalue(request.param)


def query_store(store, sql):
    return connect_duckdb(store).sql(sql).fetchall()


def test_each_tracking_id_is_assigned_to_one_slice(spark, store):
    assignments_df = slices.export_split_by_key(spark, store)
    expected_sql = """SELECT tracking_id, count(*) AS row_count, count(*) FILTER (effect = 'UPLOAD') AS upload_rows
        FROM track_records GROUP BY ALL"""
    assert_matches_sql(assignments_df.drop("slice_no"), expected_sql, store)
    assert assignments_df.filter("slice_no NOT BETWEEN 0 AND 15").isEmpty()


def test_manifest_reports_row_count_per_slice(spark, store):
    totals_df = slices.export_manifest(spark, store)
    expected_sql = """SELECT unnest(['parquet', 'csv']) AS file_format, *
        FROM (SELECT coalesce(strftime(creation, '%Y'), 'undated') AS slice, count(*) AS row_count
              FROM path_map GROUP BY ALL)"""
    assert_matches_sql(
        totals_df.select("file_format", "slice", "row_count"), expected_sql, store
    )
    for row in totals_df.collect():
        assert row.total_bytes > 0
        assert (
            0 < row.max_file_rows <= row.row_count <= row.file_count * row.max_file_rows
        )


def test_slice_bounds_are_input_values_near_exact_quantiles(spark, store):
    timestamps = [
        ts
        for (ts,) in query_store(
            store,
            "SELECT epoch_us(creation) t FROM path_map WHERE t IS NOT NULL ORDER BY t",
        )
    ]
    bounds = (
        slices.approx_slice_bounds(spark, store)
        .selectExpr("cut_no", "unix_micros(cut_at)", "dated_rows")
        .collect()
    )
    assert [row[0] for row in bounds] == (list(range(1, 16)) if timestamps else [])
    tolerance = 0.002 * len(timestamps) + 1
    for bound_no, bound, total in bounds:
        lower_rank = bisect.bisect_left(timestamps, bound)
        upper_rank = bisect.bisect_right(timestamps, bound)
        assert total == len(timestamps) and lower_rank < upper_rank
        assert lower_rank - tolerance <= total * bound_no / 16 <= upper_rank + tolerance


def test_distinct_estimates_are_within_five_percent(spark, store):
    expected_sql = f"""SELECT run_ms, count(*), count(DISTINCT ({KEY_SQL})),
        count(DISTINCT file_system), count(DISTINCT file_id)
        FROM path_map_staged WHERE {HAS_KEY_SQL} GROUP BY ROLLUP (run_ms)"""
    expected = {run: counts for run, *counts in query_store(store, expected_sql)}
    estimates = {
        run: counts
        for run, *counts in staged_files.approx_distinct_keys(spark, store).collect()
    }
    assert estimates.keys() == expected.keys()
    for run, (row_count, *distinct_counts) in expected.items():
        assert estimates[run][0] == row_count
        assert estimates[run][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_nearly_all_missing_keys_are_found(spark, store):
    expected_sql = f"""SELECT {MONTH_SQL}, count(*), count(*) - count(held)
        FROM path_map LEFT JOIN (SELECT {KEY_SQL}, true AS held FROM path_map_target) USING ({KEY_SQL}) GROUP BY ALL"""
    expected = {month: counts for month, *counts in query_store(store, expected_sql)}
    estimates = {
        month: counts
        for month, *counts in verification.approx_missing_keys(spark, store).collect()
    }
    assert estimates.keys() == expected.keys()
    for month, (row_count, missing_count) in expected.items():
        assert estimates[month][0] == row_count
        assert 0.97 * missing_count - 3 <= estimates[month][1] <= missing_count


def test_spot_check_is_deterministic_and_within_sampling_error(spark, store):
    expected_sql = f"""SELECT CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS DISTINCT FROM theirs THEN 'different'
        ELSE 'equal' END, count(*) FROM ({migrations.JOINED_PATHS_SQL}) WHERE ours IS NOT NULL GROUP BY ALL"""
    expected = Counter(dict(query_store(store, expected_sql)))
    report = rows_of(verification.sampled_spot_check(spark, store))
    assert report == rows_of(verification.sampled_spot_check(spark, store))
    assert [row[0] for row in report] == ["different", "equal", "missing"]

    total = expected.total()
    sample_size = sum(row[2] for row in report)
    assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
    for outcome, source_rows, _, fraction in report:
        assert source_rows == total
        assert fraction == (
            pytest.approx(expected[outcome] / total, abs=2.5 / math.sqrt(sample_size))
            if sample_size
            else None
        )


def test_digests_match_if_and_only_if_rows_match(spark, store):
    results_df = verification.reconcile_digests(spark, store)
    expected_sql = f"""SELECT file_system, sum(ours)::BIGINT AS source_rows, sum(theirs)::BIGINT AS target_rows,
        bool_and(ours = theirs) AS in_sync FROM ({verification.ROW_PRESENCE_SQL}) GROUP BY ALL"""
    assert_matches_sql(
        results_df.drop("source_digest", "target_digest"), expected_sql, store
    )
    for row in results_df.collect():
        assert (row.source_digest == row.target_digest) == row.in_sync
        assert len(row.source_digest or "") == (64 if row.source_rows else 0)


def test_import_with_write_limits_writes_each_row_exactly_once(spark, store):
    write_log_df = write_tuning.import_with_write_limits(spark, store)
    expected_sql = f"""SELECT {", ".join(TRACK_KEY)},
        64 + strlen(concat(store_key, artifact_path, effect, origin_url, detail)) AS row_bytes FROM track_records"""
    assert_matches_sql(write_log_df.drop("writer_no", "batch_no"), expected_sql, store)
    assert_valid_batches(write_log_df, write_tuning.CONSERVATIVE_TUNING)


def test_tuning_stops_at_first_successful_trial(spark, awkward_store):
    *failed_trials, last_trial = (
        write_tuning.tune_write_rate(spark, awkward_store).orderBy("trial_no").collect()
    )
    assert not any(trial.keeps_up for trial in failed_trials)
    assert (
        last_trial.keeps_up
        and 0 < last_trial.slowest_batch_seconds <= last_trial.seconds
    )
    assert [(last_trial.written_rows,)] == query_store(
        awkward_store, "SELECT count(*) FROM track_records"
    )


def test_size_estimates_are_close_to_full_export_sizes(spark, large_store, site):
    estimates = planning.staging_size_estimate(spark, large_store).collect()
    assert len(estimates) == 6
    for row in estimates:
        folder = site.folder(f"{row.table_name}-{row.file_format}")
        FileFormat(row.file_format).write(
            read_table(spark, large_store, row.table_name), folder
        )
        assert row.trial_rows < 0.6 * row.source_rows
        assert row.estimated_bytes == pytest.approx(folder.size(), rel=0.15)


def test_size_estimates_use_all_rows_of_small_tables(spark, awkward_store, empty_store):
    estimates = planning.staging_size_estimate(spark, awkward_store).collect()
    assert all(row.trial_rows == row.source_rows for row in estimates)
    assert {
        row.estimated_bytes
        for row in planning.staging_size_estimate(spark, empty_store).collect()
    } == {0}


@pytest.mark.parametrize("store", ["small_store", "awkward_store", "empty_store"])
def test_migrate_by_download_copies_only_latest_exports(spark, request, store):
    store_path = request.getfixturevalue(store)
    report_df = migrations.migrate_by_download(spark, store_path)
    assert_matches_sql(
        report_df.drop("copied_files", "copied_bytes"),
        migrations.DOWNLOADED_ROWS_SQL,
        store_path,
    )
    assert all(0 < row.copied_files < row.copied_bytes for row in report_df.collect())


def test_written_runs_are_listed_as_finished(spark, awkward_store):
    runs = (
        staged_files.list_written_runs(spark, awkward_store).orderBy("run_ms").collect()
    )
    assert [(run.export_id, run.is_latest) for run in runs] == [
        ("paths", False),
        ("paths", True),
        ("tracks", True),
    ]
    assert all(
        run.finished and run.data_bytes > 0 and run.leftover_files == 0 for run in runs
    )
