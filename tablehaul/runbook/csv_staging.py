"""CSV staging: lossless text round trips, and parsing, validation and type inference for raw exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, struct
from pyspark.sql.types import StructField

from tablehaul.frames import (
    prepend_literal_columns,
    aggregate_to_rows,
    create_small_df,
    union_all,
)
from tablehaul.functions.rows import quote_column
from tablehaul.operators.csv_records import with_header_run_time, get_rejected_records
from tablehaul.operators.csv_types import infer_types
from tablehaul.operators.profiling import count_csv_hazards
from tablehaul.plans.converting import HEADER_NAME, convert_with_inferred_types
from tablehaul.plans.importing import import_tables
from tablehaul.plans.migrating import migrate
from tablehaul.runbook.store import (
    KEY_SQL,
    PATH_KEY,
    PATH_SCHEMA,
    create_empty_target,
    stage_archived_runs,
    load_runbook_job,
    path_map_target,
    read_table,
)
from tablehaul.session import create_job_session
from tablehaul.sources.runs import list_local_runs, restore_runs
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import materialize, scratch_folder

SPLIT_RECORDS_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(?s)(("([^"\\]|\\.)*"|[^",][^,]*|),)*') THEN [
    CASE WHEN starts_with(raw, '"') THEN regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g') ELSE nullif(raw, '') END
    FOR raw IN regexp_extract_all(record_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^",][^,]*|),', 1)] END AS fields
FROM path_map_csv
"""

TIMESTAMP_PATTERN_SQL = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'"

CHECKED_RECORDS_SQL = f"""
WITH split AS ({SPLIT_RECORDS_SQL}), named AS (
    SELECT r.*, h.fields AS names,
           [r.fields[list_position(h.fields, name)]
            FOR name IN ['file_system', 'parent_path', 'file_name']] AS key_texts,
           [r.fields[list_position(h.fields, name)] FOR name IN ['file_id', 'size_bytes']] AS number_texts,
           [r.fields[list_position(h.fields, name)] FOR name IN ['creation', 'expiration']] AS time_texts
    FROM split r LEFT JOIN split h ON h.csv_id = r.csv_id AND h.record_no = 0
    WHERE r.record_no <> 0
), typed AS (
    SELECT *,
           [if(regexp_full_match(t, '-?[0-9]+'), TRY_CAST(t AS BIGINT), NULL) FOR t IN number_texts] AS numbers,
           [if(regexp_full_match(t, {TIMESTAMP_PATTERN_SQL}), TRY_CAST(t AS TIMESTAMPTZ), NULL) FOR t IN time_texts] AS times
    FROM named
)
SELECT csv_id, record_no, run_ms, record_text, names,
       key_texts[1] AS file_system, key_texts[2] AS parent_path, key_texts[3] AS file_name,
       numbers[1] AS file_id, numbers[2] AS size_bytes, fields[list_position(names, 'checksum')] AS checksum,
       times[1] AS creation, times[2] AS expiration,
       CASE WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count' WHEN list_count(key_texts) < 3 THEN 'null_key'
            WHEN list_count(numbers) < list_count(number_texts) THEN 'bad_number'
            WHEN list_count(times) < list_count(time_texts) THEN 'bad_time' END AS reason
FROM typed
"""

ALL_DOCUMENTS_SQL = "SELECT * FROM documents"


def csv_multiline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate long multiline text through CSV without splitting, trimming or altering rows; return the target."""
    job = load_runbook_job(spark, data_dir, "documents_csv")
    target = create_empty_target(spark, job)
    migrate(spark, job)
    return target.read()


TARGET_WITH_CSV_RUNS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY run_ms DESC, csv_id DESC, record_no DESC) = 1
)
SELECT {KEY_SQL},
       if('file_id' IN names, s.file_id, t.file_id) AS file_id,
       if('size_bytes' IN names, s.size_bytes, t.size_bytes) AS size_bytes,
       if('checksum' IN names, s.checksum, t.checksum) AS checksum,
       if('creation' IN names, s.creation, t.creation) AS creation,
       if('expiration' IN names, s.expiration, t.expiration) AS expiration
FROM latest s FULL JOIN path_map_target t USING ({KEY_SQL})
"""


def import_local_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw CSV runs with differing headers and malformed records, and return the target.

    The latest valid record for each key is upserted, updating only the columns listed in its header.
    """
    job = load_runbook_job(spark, data_dir, "all_paths_local_csv")
    target = path_map_target(spark, data_dir, job)
    stage_archived_runs(spark, data_dir, "path_map_csv", job)
    import_tables(spark, job)
    return target.read()


REJECTED_RECORDS_SQL = f"""
SELECT csv_id, record_no, run_ms, reason, record_text FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw CSV records that fail path map validation, and return them with their rejection reasons."""
    rejected_df = get_rejected_records(
        read_table(spark, data_dir, "path_map_csv"), PATH_SCHEMA, PATH_KEY
    )
    quarantine_df = rejected_df.select(
        "csv_id", "record_no", "run_ms", "reason", "record_text"
    )
    return materialize(quarantine_df, scratch_folder(spark, "quarantine"))


INFERRED_TYPES_SQL = rf"""
WITH split AS ({SPLIT_RECORDS_SQL}), cells AS (
    SELECT h.run_ms, unnest(h.fields) AS column_name, nullif(unnest(r.fields), '') AS cell
    FROM split h LEFT JOIN split r ON r.csv_id = h.csv_id AND r.record_no <> 0 AND len(r.fields) = len(h.fields)
    WHERE h.record_no = 0
), tested AS (
    SELECT *, regexp_full_match(cell, '-?\d+') AS whole,
           regexp_full_match(cell, '\d{{4}}-\d\d-\d\d') AND TRY_CAST(cell AS DATE) IS NOT NULL AS is_date,
           regexp_full_match(cell, {TIMESTAMP_PATTERN_SQL}) AND TRY_CAST(cell AS TIMESTAMPTZ) IS NOT NULL AS is_time
    FROM cells WHERE column_name <> ''
)
SELECT run_ms, column_name,
       CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count_if(whole AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN count_if(whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN count_if(whole AND length(ltrim(cell, '-0')) <= 38) THEN 'decimal'
            WHEN count_if(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            WHEN count_if(is_date) THEN 'date'
            WHEN count_if(is_date OR is_time) THEN 'timestamp'
            WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM tested GROUP BY run_ms, column_name
"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV run from all its records."""
    return infer_types(read_table(spark, data_dir, "path_map_csv"))


def csv_to_inferred_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw CSV runs to one Parquet export with inferred types, extra columns included, and return it."""
    work_dir = scratch_folder(spark, "inferred")
    records_df = read_table(create_job_session(spark), data_dir, "path_map_csv")
    return convert_with_inferred_types(
        records_df, work_dir / "converted", work_dir / "rejected"
    ).read()


STORED_TYPES_SQL = rf"""
WITH split AS ({SPLIT_RECORDS_SQL}), accepted AS (
    SELECT h.run_ms, h.fields AS names, r.fields
    FROM split h LEFT JOIN split r ON r.csv_id = h.csv_id AND r.record_no <> 0 AND len(r.fields) = len(h.fields)
    WHERE h.record_no = 0
), cells AS (
    SELECT run_ms, column_name, fields IS NOT NULL AS is_row,
           nullif(fields[list_position(names, column_name)], '') AS cell
    FROM accepted JOIN (SELECT DISTINCT run_ms, unnest(names) AS column_name FROM accepted) USING (run_ms)
    WHERE column_name <> ''
), typed AS (
    SELECT *, if(regexp_full_match(cell, '-?0*\d{{1,38}}'), TRY_CAST(cell AS HUGEINT), NULL) AS whole,
           if(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?'), TRY_CAST(cell AS DOUBLE), NULL) AS number,
           if(regexp_full_match(cell, '\d{{4}}-\d\d-\d\d|' || {TIMESTAMP_PATTERN_SQL}[:-2] || '(Z|[+-]\d\d:\d\d)'),
              TRY_CAST(cell AS TIMESTAMPTZ), NULL) AS instant
    FROM cells
)
SELECT run_ms, column_name,
       CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) THEN 'bigint'
            WHEN count(whole) THEN 'decimal'
            WHEN count(number) THEN 'double'
            WHEN count(instant) THEN if(max(length(cell)) = 10, 'date', 'timestamp')
            WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS stored_type,
       count(*) FILTER (is_row) AS row_count, row_count - count(cell) AS null_count,
       CASE WHEN stored_type IN ('int', 'bigint', 'decimal') THEN count(DISTINCT whole)
            WHEN stored_type IN ('date', 'timestamp') THEN count(DISTINCT instant)
            WHEN stored_type = 'double' THEN count(DISTINCT number)
            WHEN stored_type = 'boolean' THEN count(DISTINCT lower(cell))
            ELSE count(DISTINCT cell) END AS distinct_count
FROM typed GROUP BY run_ms, column_name
"""


def import_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each raw CSV run into a new table with inferred types, and profile the stored columns."""
    job = load_runbook_job(spark, data_dir, "inferred_path_runs")
    spec = job.table()
    staging_dir = Folder(spark, job.staging_root)
    restore_runs(
        with_header_run_time(read_table(spark, data_dir, "path_map_csv")),
        staging_dir,
        spec.export_id,
    )
    import_tables(spark, job)

    counts_ddl = "row_count long, null_count long, distinct_count long"
    profile_dfs = [
        create_small_df(
            spark,
            [],
            f"run_ms long, column_name string, stored_type string, {counts_ddl}",
        )
    ]
    for run in list_local_runs(staging_dir, spec.export_id):
        if (
            table := job.target.table(
                spark, spec.keyspace, f"{spec.table}_{run.run_ms}"
            )
        ).exists():
            profile_dfs.append(
                prepend_literal_columns(
                    _profile_stored_columns(table.read()), run_ms=run.run_ms
                )
            )
    return union_all(profile_dfs)


def _profile_stored_columns(df: DataFrame) -> DataFrame:
    def build_column_stats(field: StructField) -> Column:
        return struct(
            lit(field.metadata.get(HEADER_NAME, field.name)).alias("column_name"),
            lit(field.dataType.simpleString().partition("(")[0]).alias("stored_type"),
            count("*").alias("row_count"),
            count_if(isnull(quote_column(field.name))).alias("null_count"),
            count_distinct(quote_column(field.name)).alias("distinct_count"),
        )

    return aggregate_to_rows(df, [build_column_stats(field) for field in df.schema])


CSV_HAZARDS_SQL = r"""
WITH meta AS (
    -- The row of nulls keeps all twelve groups when the table is empty.
    SELECT * FROM file_meta UNION ALL BY NAME SELECT NULL AS file_id
), texts AS (
    SELECT file_id, unnest(['build_code', 'note']) AS column_name, unnest([build_code, note]) AS text FROM meta
), tested (file_id, column_name, hazard, affected) AS (
    SELECT file_id, column_name, 'empty', text = '' FROM texts
    UNION ALL SELECT file_id, column_name, 'outer_blank', regexp_matches(text, '^[\x00-\x20]|[\x00-\x20]$') FROM texts
    UNION ALL SELECT file_id, column_name, 'line_break', regexp_matches(text, '[\r\n]') FROM texts
    UNION ALL SELECT file_id, column_name, 'leading_zero', regexp_full_match(text, '0[0-9]+') FROM texts
    UNION ALL SELECT file_id, 'scanned_at', 'sub_millisecond', epoch_us(scanned_at) % 1000 <> 0 FROM meta
    UNION ALL SELECT file_id, 'built_local', 'sub_millisecond', epoch_us(built_local) % 1000 <> 0 FROM meta
    UNION ALL SELECT file_id, 'storage_cost', 'many_digits',
                     length(trim(replace(storage_cost::VARCHAR, '.', ''), '-0')) > 15 FROM meta
    UNION ALL SELECT file_id, 'signature', 'raw_bytes', octet_length(signature) >= 0 FROM meta
)
SELECT column_name, hazard, count(affected) AS checked_values, count(*) FILTER (affected) AS affected_values,
       min(file_id) FILTER (affected) AS first_file_id
FROM tested GROUP BY ALL
"""


def csv_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scan result values that plain CSV with type inference would corrupt, to help choose a format."""
    hazards_df = count_csv_hazards(read_table(spark, data_dir, "file_meta"), "file_id")
    return hazards_df.withColumnRenamed("first_id", "first_file_id")
