"""Command-line interface: ``tablehaul <command> [job file] [options]``.

Exits with 0 on success; 1 if a table failed, was partially loaded when that was not allowed, or failed a check;
and 2 if the job file is invalid.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import JobFileError, TransferError
from tablehaul.operators.listing import (
    find_copy_mismatches,
    build_inventory,
    get_run_status,
)
from tablehaul.operators.profiling import profile_columns
from tablehaul.operators.selection import preview
from tablehaul.operators.slice_planning import estimate_slice_bounds
from tablehaul.plans.checks import (
    check_arrival,
    check_exports,
    check_selection,
    write_differences,
)
from tablehaul.plans.context import WORK_FOLDER, JobContext, JobFailed, TableResult
from tablehaul.plans.exporting import read_selected_rows, export_tables
from tablehaul.plans.handover import download_exports
from tablehaul.plans.housekeeping import (
    compact_targets,
    create_targets,
    list_superseded_paths,
)
from tablehaul.plans.importing import import_tables
from tablehaul.plans.job_file import DEFAULT_JOB_FILE, load_job
from tablehaul.plans.migrating import (
    catch_up,
    migrate,
    migrate_slice_by_slice,
    sync,
    undo_load,
)
from tablehaul.plans.sizing import estimate_export_size
from tablehaul.plans.spec import JobSpec
from tablehaul.plans.tuning import WRITE_TIMEOUT_SECONDS, tune_import
from tablehaul.sources.file_listing import list_files
from tablehaul.storage.folders import unique_name
from tablehaul.storage.scratch import materialize

logger = logging.getLogger("tablehaul")

SUCCESS, FAILURE, BAD_JOB_FILE = 0, 1, 2

_OPTIONS = {
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a job file variable",
    },
    "--table": {"help": "the view or table name, if the job lists several"},
    "--resume": {"action": "store_true", "help": "skip what earlier attempts finished"},
    "--slices": {"nargs": "+", "metavar": "SLICE", "help": "only these slices"},
    "--rows": {"type": int, "help": "how many rows to show"},
    "--batch-seconds": {
        "type": float,
        "default": WRITE_TIMEOUT_SECONDS,
        "help": "how long one write may take",
    },
    "--count": {"type": int, "default": 16, "help": "how many slices to plan"},
    "--partition-key": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "the columns of a store partition",
    },
    "--time-column": {
        "required": True,
        "metavar": "COLUMN",
        "help": "the column that dates a row",
    },
    "work_folder": {"help": "the folder that the import printed"},
    "volume": {"help": "the root of the volume that the import reads"},
    "copy_root": {"help": "where the staging root was copied to"},
}
_PREVIEW_ROWS, _REPORT_ROWS = 10, 200

Handler = Callable[[SparkSession, JobSpec, Namespace], None]


class _Command(NamedTuple):
    run: Handler
    options: tuple[str, ...]


_COMMANDS: dict[str, _Command] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Variables not given with ``--set`` fall back to the environment."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        job = load_job(
            args.job_file,
            os.environ | dict(pair.partition("=")[::2] for pair in args.set),
        )
    except JobFileError as error:
        for problem in error.problems:
            logger.error("%s", problem)
        return BAD_JOB_FILE

    spark = SparkSession.builder.appName(
        f"tablehaul {args.command} {job.name}"
    ).getOrCreate()
    try:
        _COMMANDS[args.command].run(spark, job, args)
    except Exception as error:
        # Log only the message: a traceback could expose a password and cannot be redacted.
        if isinstance(error, JobFailed):
            _print_results(error.results)
        logger.error("%s", job.redact(str(error)))
        return FAILURE
    return SUCCESS


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablehaul", description="Move tables between stores through staged files."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.add_argument(
            "job_file", nargs="?", default=DEFAULT_JOB_FILE, help="default: %(default)s"
        )
        for option in ("--set", *command.options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a function as a command. Its docstring is the command's help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = _Command(handler, options)
        return handler

    return register


@_register_command("preview", "--table", "--rows")
def _preview(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Show a source table's columns and first rows."""
    spec = job.table(args.table)
    num_rows = args.rows or _PREVIEW_ROWS
    df = preview(JobContext(spark, job).source(spec).read(), spec.source_key, num_rows)
    df.printSchema()
    df.show(num_rows, truncate=False)


@_register_command("dry-run")
def _dry_run(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Validate the filters and count the rows that they select."""
    _print_check_results(check_selection(spark, job))


@_register_command("profile", "--table")
def _profile(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Count the nulls, empty and distinct values of each selected column."""
    df = _read_selected_rows(spark, job, args)
    profile_columns(df).show(len(df.columns), truncate=False)


@_register_command("estimate-size", "--table")
def _estimate_size(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Predict the bytes of a table's export in each format."""
    estimates = estimate_export_size(_read_selected_rows(spark, job, args))
    _print_lines(
        f"{estimate.file_format}\t{estimate.estimated_bytes}" for estimate in estimates
    )


@_register_command("plan-slices", "--table", "--time-column", "--count")
def _plan_slices(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Suggest the limits of date slices of about equal size."""
    bounds_df = estimate_slice_bounds(
        _read_selected_rows(spark, job, args), args.time_column, args.count
    )
    bounds = (
        bounds_df.select("cut_at")
        .distinct()
        .orderBy("cut_at")
        .selectExpr("string(cut_at)")
        .collect()
    )
    print(f"limits: [{', '.join(bound for (bound,) in bounds)}]")


@_register_command("create-targets")
def _create_targets(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Create missing keyed-parquet targets."""
    _print_lines(create_targets(spark, job))


@_register_command("export", "--resume", "--slices")
def _export(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Stage every listed table."""
    _print_results(export_tables(spark, job, args.resume, args.slices))


@_register_command("check-exports")
def _check_exports(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Compare the staged files with the source."""
    _print_check_results(check_exports(spark, job))


@_register_command("inventory", "--rows")
def _inventory(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Report the files and bytes under each folder of the staging root."""
    _write_report(
        build_inventory(_list_job_files(spark, job)).drop("site"), ["prefix"], job, args
    )


@_register_command("runs", "--rows")
def _list_runs(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Tell finished run folders on the volume from broken ones."""
    _write_report(
        get_run_status(_list_job_files(spark, job)).drop("site"),
        ["export_id", "run_ms"],
        job,
        args,
    )


@_register_command("download", "volume", "--rows")
def _download(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Copy the data files of the shared exports to a volume."""
    _write_report(
        download_exports(spark, job, args.volume), ["spec_no", "copy"], job, args
    )


@_register_command("check-copy", "copy_root", "--rows")
def _check_copy(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """List the files that a copy of the staging root lacks, adds or has at another size."""
    diff_df = find_copy_mismatches(
        _list_job_files(spark, job, copy=args.copy_root), "staging", "copy"
    )
    # Reports and progress files may also be under the staging root, but they are not part of the transfer.
    if count := _write_report(
        diff_df.filter(~diff_df.object_path.startswith(f"{WORK_FOLDER}/")),
        ["object_path"],
        job,
        args,
    ):
        raise TransferError(
            f"{count} files differ between the staging root and its copy"
        )


@_register_command("tune-writes", "--table", "--batch-seconds")
def _tune_writes(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Import a table with ever lower write settings until the target keeps up."""
    trials = tune_import(spark, job, job.table(args.table), args.batch_seconds)
    _print_lines(map(str, trials))
    if not trials[-1].keeps_up:
        raise TransferError("the target does not keep up even with one row at a time")


@_register_command("import", "--resume", "--slices")
def _import(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Load every listed table from its staged files."""
    _print_results(import_tables(spark, job, args.resume, args.slices))


@_register_command("migrate", "--resume", "--slices")
def _migrate(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Export and then import; named slices are moved one after the other."""
    if args.slices:
        _print_results(migrate_slice_by_slice(spark, job, args.slices, args.resume))
    else:
        _print_results(migrate(spark, job, args.resume))


@_register_command("check-arrival")
def _check_target(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Look the selected rows up in the target."""
    _print_check_results(check_arrival(spark, job))


@_register_command("differences", "--table")
def _diff(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Store every key on which the selected rows and the target disagree."""
    print(write_differences(spark, job, job.table(args.table)))


@_register_command("catch-up", "--table", "--partition-key", "--time-column")
def _catch_up(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Move the rows that are later than the target's latest of their store partition."""
    print(
        catch_up(
            spark, job, job.table(args.table), args.partition_key, args.time_column
        )
    )


@_register_command("sync", "--table", "--partition-key")
def _sync(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Make the target equal to the source, deletions included."""
    print(sync(spark, job, job.table(args.table), args.partition_key))


@_register_command("undo", "work_folder", "--table")
def _rollback(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Take back a load that kept an undo log."""
    undo_load(spark, job, job.table(args.table), args.work_folder)


@_register_command("compact")
def _compact(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """Fold keyed-parquet targets into plain Parquet."""
    _print_lines(compact_targets(spark, job))


@_register_command("superseded")
def _list_superseded(spark: SparkSession, job: JobSpec, args: Namespace) -> None:
    """List the replaced and unfinished files that may be removed."""
    _print_lines(list_superseded_paths(spark, job))


def _read_selected_rows(
    spark: SparkSession, job: JobSpec, args: Namespace
) -> DataFrame:
    context = JobContext(spark, job)
    spec = job.table(args.table)
    context.register_views(before=spec)
    return read_selected_rows(context, spec)


def _list_job_files(spark: SparkSession, job: JobSpec, **other_sites: str) -> DataFrame:
    return list_files(
        JobContext(spark, job).spark, {"staging": job.staging_root, **other_sites}
    )


def _write_report(
    df: DataFrame, sort_columns: list[str], job: JobSpec, args: Namespace
) -> int:
    """Write the full report to the job's work folder, print its first rows and path, and return its row count."""
    folder = (
        JobContext(df.sparkSession, job).work / "_reports" / unique_name(args.command)
    )
    report_df = materialize(df, folder)
    report_df.orderBy(sort_columns).show(args.rows or _REPORT_ROWS, truncate=False)
    print(f"all {(count := report_df.count())} rows are in {folder}")
    return count


def _print_lines(lines: Iterable[str]) -> None:
    for line in lines:
        print(line)


def _print_results(results: Sequence[TableResult]) -> None:
    _print_lines(
        "\t".join([result.spec.name, result.status, *result.folders])
        for result in results
    )
    _print_lines(
        f"{result.spec.name}\tnot loaded\t{result.shortfall}"
        for result in results
        if any(result.shortfall)
    )


def _print_check_results(results_df: DataFrame) -> None:
    results_df.show(results_df.count(), truncate=False)
    if failed_tables := [
        result.table_name for result in results_df.collect() if not result.ok
    ]:
        raise TransferError(f"the check found a fault in {', '.join(failed_tables)}")
