"""Run trial imports to find a batch size and write concurrency that the target can sustain."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablehaul.errors import TransferError
from tablehaul.plans.context import JobContext
from tablehaul.plans.importing import TableImport, list_staged_runs
from tablehaul.plans.spec import JobSpec, TableSpec
from tablehaul.sources.pacing import WriteTuning

# Default write timeout of a wide-column store.
WRITE_TIMEOUT_SECONDS = 2.0

TrialImport = Callable[[WriteTuning], DataFrame | None]


@dataclass(frozen=True)
class Trial:
    """The result of a trial import: its duration in ``seconds``, any ``error``, and metrics from its write receipts.

    A connector batches writes internally and returns no receipts, so a slow batch surfaces as a write failure.
    """

    tuning: WriteTuning
    seconds: float
    keeps_up: bool
    error: str | None = None
    written_rows: int | None = None
    batches: int | None = None
    peak_batch_rows: int | None = None
    peak_batch_bytes: int | None = None
    slowest_batch_seconds: float | None = None


def tune_import(
    spark: SparkSession,
    job: JobSpec,
    spec: TableSpec,
    batch_seconds: float = WRITE_TIMEOUT_SECONDS,
) -> list[Trial]:
    """Run ``tune_writes`` with a table's staged rows against the job's actual target, which must upsert by key."""
    context = JobContext(spark, job)
    importer = TableImport(context, spec)
    runs = list_staged_runs(context, spec)
    if not importer.target.upserts or spec.keep_newer_by or spec.undo_log:
        raise TransferError(
            f"trials write {spec.name} again and again; that needs a plain upsert into a keyed target"
        )
    df = importer.intake.rows(runs, context.new_work_folder(spec, "trials"))
    rescan = importer.intake.rescan(runs)
    trials = tune_writes(
        lambda tuning: importer.target.write(df, tuning, "trial", rescan),
        spec.tuning,
        batch_seconds,
    )
    return [
        replace(trial, error=trial.error and job.redact(trial.error))
        for trial in trials
    ]


def tune_writes(
    trial_import: TrialImport, initial_tuning: WriteTuning, batch_seconds: float
) -> list[Trial]:
    """Repeat an import until no write fails and no batch takes longer than ``batch_seconds``.

    After each failed or slow trial, the row and byte limits drop to half of the observed peak batch size, and
    write concurrency is halved. Stops at the first successful trial, or after one with a single row and writer.
    """
    trials = [_run_trial(trial_import, initial_tuning, batch_seconds)]
    while (
        not (last := trials[-1]).keeps_up
        and last.tuning.batch_rows * last.tuning.concurrent_writes > 1
    ):
        reduced_tuning = replace(
            last.tuning,
            batch_rows=_halve_limit(last.tuning.batch_rows, last.peak_batch_rows),
            batch_bytes=_halve_limit(last.tuning.batch_bytes, last.peak_batch_bytes),
            concurrent_writes=_halve_limit(last.tuning.concurrent_writes),
        )
        trials.append(_run_trial(trial_import, reduced_tuning, batch_seconds))
    return trials


def _halve_limit(limit: int, observed_peak: int | None = None) -> int:
    return max(1, min(limit, observed_peak or limit) // 2)


def _run_trial(
    trial_import: TrialImport, tuning: WriteTuning, batch_seconds: float
) -> Trial:
    start_time = time.monotonic()
    try:
        receipts_df = trial_import(tuning)
    except AnalysisException:
        raise
    except (PySparkException, Py4JJavaError) as error:
        causes = [
            line for line in str(error).splitlines() if line and not line[0].isspace()
        ]
        return Trial(
            tuning,
            time.monotonic() - start_time,
            keeps_up=False,
            error=causes[-1] if causes else repr(error),
        )
    elapsed_seconds = time.monotonic() - start_time
    if receipts_df is None:
        return Trial(tuning, elapsed_seconds, keeps_up=True)
    batches_df = receipts_df.groupBy("writer_no", "batch_no").agg(
        expr("count(*) AS row_count"),
        expr("sum(row_bytes) AS bytes"),
        expr("max(seconds) AS seconds"),
    )
    metrics = batches_df.selectExpr(
        "coalesce(sum(row_count), 0) AS written_rows",
        "count(*) AS batches",
        "max(row_count) AS peak_batch_rows",
        "max(bytes) AS peak_batch_bytes",
        "coalesce(max(seconds), 0) AS slowest_batch_seconds",
    ).first()
    return Trial(
        tuning,
        elapsed_seconds,
        metrics.slowest_batch_seconds <= batch_seconds,
        **metrics.asDict(),
    )
