"""Check each runbook step whose result can be expressed in SQL against its reference query."""

import pytest

from tablehaul.runbook import (
    csv_staging,
    exports,
    filters,
    imports,
    migrations,
    planning,
    slices,
    staged_files,
    streams,
    verification,
    write_tuning,
)
from tests.support import assert_matches_sql

EXPECTED = {
    csv_staging.csv_infer_types: csv_staging.INFERRED_TYPES_SQL,
    csv_staging.csv_loss_audit: csv_staging.CSV_HAZARDS_SQL,
    csv_staging.csv_multiline_text: csv_staging.ALL_DOCUMENTS_SQL,
    csv_staging.csv_rejected_records: csv_staging.REJECTED_RECORDS_SQL,
    csv_staging.import_inferred_csv: csv_staging.STORED_TYPES_SQL,
    csv_staging.import_local_csv: csv_staging.TARGET_WITH_CSV_RUNS_SQL,
    exports.check_staged_exports: exports.INTACT_EXPORTS_SQL,
    exports.export_chosen_columns: exports.LARGE_FILE_NAMES_SQL,
    exports.export_group_closure: exports.PRODUCTION_SUBSET_SQL,
    exports.export_listed_tables: exports.SELECTION_COUNTS_SQL,
    exports.export_local_csv: exports.RECENT_AND_ALL_PATHS_SQL,
    exports.export_local_parquet: exports.ALL_TRACKS_SQL,
    exports.export_shared_csv: exports.ALL_FILE_META_SQL,
    exports.export_shared_parquet: exports.RECENT_PATHS_SQL,
    filters.filter_above_average: filters.PATHS_ABOVE_AVERAGE_SQL,
    filters.filter_absent_from_target: filters.PATHS_ABSENT_FROM_TARGET_SQL,
    filters.filter_compound: filters.CURRENT_PACKAGES_SQL,
    filters.filter_computed_values: filters.LONG_LIVED_ARCHIVES_SQL,
    filters.filter_in_earlier_view: filters.PATHS_OF_ACTIVE_SYSTEMS_SQL,
    filters.filter_nested_values: filters.RECENT_SLOW_FETCHES_SQL,
    filters.filter_not_in_view: filters.UNSIGNED_PATHS_SQL,
    filters.query_distinct_rows: filters.DISTINCT_STAGED_ROWS_SQL,
    filters.query_joined_totals: filters.MONTHLY_TOTALS_SQL,
    filters.query_largest_files: filters.LARGEST_FILES_SQL,
    filters.query_union_all: filters.RECENT_SOURCE_AND_TARGET_PATHS_SQL,
    imports.import_change_preview: imports.CHANGES_PER_RUN_SQL,
    imports.import_changed_types: imports.RETYPED_FILE_META_SQL,
    imports.import_chosen_columns: imports.TARGET_WITH_TWO_COLUMNS_SQL,
    imports.import_keep_newer: imports.TARGET_WITH_NEWER_ROWS_KEPT_SQL,
    imports.import_listed_tables: imports.WHOLE_STORE_IMPORT_SQL,
    imports.import_local_parquet: imports.TARGET_WITH_STAGED_RUNS_SQL,
    imports.import_new_key: imports.LATEST_PATH_PER_FILE_SQL,
    imports.import_plain_append: imports.TARGET_WITH_APPENDED_RUNS_SQL,
    imports.import_shared_csv: exports.ALL_TRACKS_SQL,
    imports.import_shared_parquet: imports.TARGET_WITH_ALL_PATHS_SQL,
    imports.import_undo: imports.UNDO_LOG_SQL,
    migrations.cut_over: migrations.ALL_PATHS_SQL,
    migrations.migrate_in_date_slices: migrations.CHANGES_PER_DATE_RANGE_SQL,
    migrations.migrate_incremental: migrations.PATHS_AFTER_WATERMARKS_SQL,
    migrations.migrate_table: migrations.TARGET_WITH_RECENT_PATHS_SQL,
    migrations.sync_target: migrations.CHANGE_SET_SQL,
    planning.check_table_specs: planning.SPEC_PROBLEMS_SQL,
    planning.export_dry_run: planning.FILTER_COUNTS_SQL,
    planning.growth_forecast: planning.GROWTH_FORECAST_SQL,
    planning.key_collisions: planning.COLLIDING_LINES_SQL,
    planning.partition_sizes: planning.FILE_SYSTEM_SIZES_SQL,
    planning.preview_rows: planning.FIRST_PATHS_SQL,
    slices.bisect_date_slices: slices.BISECTED_DATE_RANGES_SQL,
    slices.export_slice_rerun: slices.REFRESHED_MONTHS_SQL,
    slices.export_split_by_month: slices.PATHS_BY_MONTH_SQL,
    slices.slice_coverage_audit: slices.SLICE_COVERAGE_SQL,
    staged_files.compact_staged_runs: staged_files.MERGED_RUNS_SQL,
    staged_files.staged_copy_check: staged_files.COPY_MISMATCHES_SQL,
    staged_files.staged_inventory: staged_files.FILES_PER_PREFIX_SQL,
    staged_files.staged_run_status: staged_files.RUN_FOLDERS_SQL,
    streams.stream_append_once: streams.DEDUPLICATED_STAGED_SQL,
    streams.stream_csv_to_parquet: streams.TYPED_RECORDS_SQL,
    streams.stream_export_by_month: streams.RECENT_PATHS_BY_MONTH_SQL,
    streams.stream_import: streams.TARGET_WITH_LOADED_RUNS_SQL,
    streams.stream_staging_progress: streams.DAILY_STAGING_PROGRESS_SQL,
    verification.broken_references: verification.TRACK_REFERENCES_SQL,
    verification.column_profile: verification.COLUMN_PROFILES_SQL,
    verification.date_filter_misses: verification.CUTOFF_MISSES_SQL,
    verification.reconcile_columns: verification.COLUMN_DIFFERENCES_SQL,
    verification.reconcile_drill_down: verification.DIFFERING_PERIODS_SQL,
    verification.reconcile_rows: verification.DIFFERING_KEYS_SQL,
    verification.reconcile_slice_counts: verification.MONTHLY_DIFFERENCES_SQL,
    write_tuning.write_load_estimate: write_tuning.BATCH_COUNTS_SQL,
}

# Steps with a separate code path for empty input.
SENSITIVE_TO_EMPTY = [
    csv_staging.csv_loss_audit,
    csv_staging.import_inferred_csv,
    csv_staging.import_local_csv,
    exports.export_group_closure,
    exports.export_shared_csv,
    exports.export_shared_parquet,
    filters.filter_above_average,
    imports.import_undo,
    migrations.migrate_in_date_slices,
    planning.export_dry_run,
    planning.growth_forecast,
    slices.bisect_date_slices,
    slices.export_split_by_month,
    streams.stream_csv_to_parquet,
    streams.stream_export_by_month,
    verification.column_profile,
    verification.reconcile_columns,
    write_tuning.write_load_estimate,
]


def assert_step_matches_sql(step, spark, store):
    digits = 9 if step is planning.growth_forecast else 17
    assert_matches_sql(step(spark, store), EXPECTED[step], store, digits)


@pytest.mark.parametrize("step", EXPECTED)
def test_step_matches_sql_on_sample_store(step, spark, small_store):
    assert_step_matches_sql(step, spark, small_store)


@pytest.mark.parametrize("step", EXPECTED)
def test_step_matches_sql_on_edge_cases_with_auto_broadcast_disabled(
    step, spark, awkward_store, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_step_matches_sql(step, spark, awkward_store)


@pytest.mark.parametrize("step", SENSITIVE_TO_EMPTY)
def test_step_matches_sql_on_empty_tables(step, spark, empty_store):
    assert_step_matches_sql(step, spark, empty_store)
