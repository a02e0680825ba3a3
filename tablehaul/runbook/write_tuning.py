"""Write tuning to import the track records, which vary widely in size, without overloading the target."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tablehaul.frames import create_small_df
from tablehaul.input_size import estimate_read_tasks
from tablehaul.operators.write_load import estimate_batch_counts
from tablehaul.plans.exporting import export_tables
from tablehaul.plans.tuning import tune_import
from tablehaul.runbook.store import (
    TRACK_KEY,
    create_empty_target,
    load_runbook_job,
    read_table,
    track_record_bytes,
)
from tablehaul.session import create_job_session
from tablehaul.sources.keyed_table import KeyedTable
from tablehaul.sources.pacing import WriteTuning
from tablehaul.storage.scratch import scratch_folder

MODERATE_TUNING = WriteTuning(
    "QUORUM", batch_rows=500, batch_bytes=1048576, concurrent_writes=5
)
CONSERVATIVE_TUNING = WriteTuning(
    "ONE", batch_rows=500, batch_bytes=524288, concurrent_writes=5
)

TUNINGS_SQL = "unnest([2000, 500, 500]) AS batch_rows, unnest([10485760, 1048576, 524288]) AS batch_bytes"

BATCH_COUNTS_SQL = f"""
WITH sized AS (
    SELECT tracking_id, 64 + strlen(concat(store_key, artifact_path, effect, origin_url, detail)) AS size, {TUNINGS_SQL}
    FROM track_records
), needs AS (
    SELECT batch_rows, batch_bytes, count(*) FILTER (size > batch_bytes) AS oversize,
           ceil(count(*) FILTER (size <= batch_bytes) / batch_rows) AS by_rows,
           ceil(sum(if(size <= batch_bytes, size, 0)) / batch_bytes) AS by_bytes
    FROM sized GROUP BY batch_rows, batch_bytes, tracking_id
)
SELECT batch_rows, batch_bytes, coalesce(sum(oversize), 0)::BIGINT AS oversize_rows,
       count(*) FILTER (by_bytes > by_rows) AS byte_bound_ids,
       coalesce(sum(oversize + greatest(by_rows, by_bytes)), 0)::BIGINT AS min_batches
FROM (SELECT {TUNINGS_SQL}) LEFT JOIN needs USING (batch_rows, batch_bytes) GROUP BY ALL
"""


def write_load_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three write configurations by minimum batch count and number of rows over the batch byte limit."""
    tracks_df = read_table(spark, data_dir, "track_records")
    batch_limits = [
        (tuning.batch_rows, tuning.batch_bytes)
        for tuning in (WriteTuning(), MODERATE_TUNING, CONSERVATIVE_TUNING)
    ]
    estimates_df = estimate_batch_counts(
        tracks_df, ["tracking_id"], track_record_bytes(), batch_limits
    )
    return estimates_df.withColumnRenamed("byte_bound_partitions", "byte_bound_ids")


def import_with_write_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the track records with conservative write settings, and return each record's writer and batch."""
    session = create_job_session(spark)
    tracks_df = read_table(session, data_dir, "track_records")
    target = KeyedTable(scratch_folder(session, "track-records")).create(
        tracks_df.schema, TRACK_KEY
    )
    # Repartition by the full key to balance rows across writers, regardless of the source file layout.
    repartitioned_df = tracks_df.repartition(
        max(estimate_read_tasks(tracks_df), CONSERVATIVE_TUNING.concurrent_writes),
        *TRACK_KEY,
    )
    return target.write(
        repartitioned_df, CONSERVATIVE_TUNING, row_bytes=track_record_bytes()
    ).drop("seconds")


def tune_write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the track records, halving the write limits until no write fails or times out, and report each trial."""
    job = load_runbook_job(spark, data_dir, "tracks_trial")
    create_empty_target(spark, job)
    export_tables(spark, job)
    trials = tune_import(spark, job, job.table())
    schema = """trial_no int,
        tuning struct<consistency string, batch_rows int, batch_bytes int, concurrent_writes int, per_task boolean>,
        seconds double, keeps_up boolean, error string, written_rows bigint, batches bigint,
        peak_batch_rows bigint, peak_batch_bytes bigint, slowest_batch_seconds double"""
    report_df = create_small_df(
        spark,
        [(trial_no, *astuple(trial)) for trial_no, trial in enumerate(trials, 1)],
        schema,
    )
    return report_df.selectExpr(
        "trial_no", "tuning.*", "* EXCEPT (trial_no, tuning)"
    ).drop("consistency", "per_task")
