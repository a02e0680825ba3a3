"""Parse and validate YAML job files. An invalid file is rejected with a list of all its validation errors."""

import re
from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import yaml

from tablehaul.errors import JobFileError
from tablehaul.functions.periods import PERIOD_UNITS
from tablehaul.operators.slicing import (
    CalendarSlices,
    HashSlices,
    RangeSlices,
    SlicingStrategy,
)
from tablehaul.plans.settings import SettingsReader
from tablehaul.plans.spec import JobSpec, TableSpec, ViewSpec, is_secret
from tablehaul.sources.formats import COMPRESSIONS, FILE_FORMATS, PARQUET, FileFormat
from tablehaul.sources.pacing import WriteTuning
from tablehaul.sources.stores import KEYED_PARQUET, WIDE_COLUMN, Store
from tablehaul.sources.wide_column import CONNECTION_OPTIONS, CONSISTENCY_LEVELS

# Default job file path and volume mount point on a worker.
DEFAULT_JOB_FILE = "/opt/spark/conf/config.yaml"
DEFAULT_VOLUME = "/opt/spark/storage"

# Maps the job file's S3 bucket settings to Hadoop S3A options.
_BUCKET_OPTIONS = {
    "awsAccessKeyID": "access.key",
    "awsSecretAccessKey": "secret.key",
    "bucketRegion": "endpoint.region",
}

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")
_PASSWORD_IN_URL = re.compile(
    r"password=([^;&\s]+)|://[^/:@\s]+:([^/@\s]+)@", re.IGNORECASE
)


def load_job(path: str | Path, variables: Mapping[str, str] | None = None) -> JobSpec:
    """Load a job file, substituting ``${NAME}`` placeholders in its values from ``variables``."""
    path = Path(path)
    return parse_job({"name": path.stem, **_read_document(path)}, variables)


def parse_job(document: Mapping, variables: Mapping[str, str] | None = None) -> JobSpec:
    """Build and validate a ``JobSpec`` from the contents of a job file."""
    errors: list[str] = []
    document = _substitute_variables(document, variables or {}, errors)
    settings = SettingsReader(document, "job", errors)

    shared_storage = settings.flag("sharedStorage", required=True)
    default_store = _parse_store(settings.part(*CONNECTION_OPTIONS))
    bucket = settings.text("bucketName")
    per_task = settings.choice("concurrentWritesPer", ("job", "task")) == "task"
    job = JobSpec(
        name=settings.name("name", required=True),
        tables=tuple(
            _table(entry, shared_storage is False, per_task)
            for entry in settings.sections("tables", required=True)
        ),
        staging_root=_parse_staging_root(settings, shared_storage, bucket),
        shared_storage=shared_storage,
        source=_parse_store(settings.section("source")) or default_store,
        target=_parse_store(settings.section("target")) or default_store,
        files=_parse_file_format(settings),
        views=tuple(_parse_view(entry) for entry in settings.sections("views")),
        work_root=settings.text("workRoot"),
        allow_partial=settings.flag("allowPartial", default=False),
        admit_unmarked=settings.flag("admitUnmarked", default=False),
        skip_unreadable=settings.flag("skipUnreadable", default=False),
        max_record_lines=settings.number("maxRecordLines", JobSpec.max_record_lines),
        session_settings=_parse_bucket_settings(settings, bucket)
        | settings.options("sessionSettings"),
        secrets=tuple(_find_secrets(document)),
    )
    settings.refuse_unread()
    errors += _find_conflicts(job)
    if errors:
        raise JobFileError([job.redact(error) for error in errors])
    return job


def _read_document(path: Path, visited_paths: tuple[Path, ...] = ()) -> dict:
    """Read a YAML file and merge it over the one it ``extends``. Scalars stay strings, so 0500 is not read as octal."""
    try:
        document = yaml.load(path.read_text(encoding="utf-8"), Loader=yaml.BaseLoader)
    except OSError as error:
        raise JobFileError([f"{path}: {error.strerror}"]) from None
    except yaml.YAMLError as error:
        # Suppress the parser's message: it quotes the offending line, which may contain a password.
        mark = getattr(error, "problem_mark", None)
        raise JobFileError(
            [f"{path}: not valid YAML" + (f" at line {mark.line + 1}" if mark else "")]
        ) from None
    if not isinstance(document, dict):
        raise JobFileError([f"{path}: expected settings of the form name: value"])
    if not (parent := document.pop("extends", None)):
        return document
    if path.resolve() in visited_paths:
        raise JobFileError([f"{path}: extends itself"])
    return (
        _read_document(path.parent / parent, (*visited_paths, path.resolve()))
        | document
    )


def _substitute_variables(node, variables: Mapping[str, str], errors: list[str]):
    if isinstance(node, Mapping):
        return {
            name: _substitute_variables(value, variables, errors)
            for name, value in node.items()
        }
    if isinstance(node, list | tuple):
        return [_substitute_variables(value, variables, errors) for value in node]
    if not isinstance(node, str):
        return node
    errors += [
        f"the variable {name} is not set"
        for name in _VARIABLE_PATTERN.findall(node)
        if name not in variables
    ]
    return _VARIABLE_PATTERN.sub(lambda match: variables.get(match[1], match[0]), node)


def _find_secrets(document: Mapping) -> list[str]:
    secrets = []
    for name, value in document.items():
        if isinstance(value, Mapping):
            secrets += _find_secrets(value)
        elif value and is_secret(name):
            secrets.append(str(value))
        elif isinstance(value, str):
            secrets += [
                match[match.lastindex] for match in _PASSWORD_IN_URL.finditer(value)
            ]
    return secrets


def _parse_file_format(settings: SettingsReader) -> FileFormat:
    name = settings.choice("fileFormat", FILE_FORMATS) or PARQUET
    return FileFormat(
        name,
        settings.number("maxRowsPerFile", 0),
        settings.choice("compression", COMPRESSIONS[name]),
    )


def _parse_staging_root(
    settings: SettingsReader, shared_storage: bool | None, bucket: str | None
) -> str:
    root = settings.text("stagingRoot")
    prefix = settings.text("bucketPrefix") or ""
    if root or not shared_storage:
        return root or DEFAULT_VOLUME
    if not bucket:
        settings.refuse("shared storage needs bucketName or stagingRoot")
    return f"s3a://{bucket}/{prefix.strip('/')}"


def _parse_bucket_settings(
    settings: SettingsReader, bucket: str | None
) -> dict[str, str]:
    """Build the S3A options, omitting blank credentials so that the platform's default credential chain applies."""
    prefix = f"fs.s3a.bucket.{bucket}" if bucket else "fs.s3a"
    return {
        f"{prefix}.{option}": value
        for name, option in _BUCKET_OPTIONS.items()
        if (value := settings.text(name))
    }


def _parse_store(settings: SettingsReader | None) -> Store | None:
    if settings is None:
        return None
    connection = {
        option: value
        for name, option in CONNECTION_OPTIONS.items()
        if (value := settings.text(name))
    }
    store_format = settings.text("format") or (WIDE_COLUMN if connection else PARQUET)
    path = settings.text("path")
    # Plain files need no throttling, and batching their writes would produce poorly sized row groups.
    throttled = settings.flag(
        "throttled", default=store_format in (WIDE_COLUMN, KEYED_PARQUET) or not path
    )
    store = Store(
        store_format, path, connection | settings.options("options"), throttled
    )
    if store.format == WIDE_COLUMN and not store.throttled:
        settings.refuse("a running cluster is always throttled")
    if store.format in (PARQUET, KEYED_PARQUET) and not store.path:
        settings.refuse("path is missing")
    return store


def _table(settings: SettingsReader, requires_id: bool, per_task: bool) -> TableSpec:
    slice_settings = settings.section("slices")
    spec = TableSpec(
        keyspace=settings.name("keyspace", required=True),
        table=settings.name("table", required=True),
        view=settings.name("tempView", required=True),
        export_id=settings.name("id", required=requires_id),
        filter=settings.text("filter"),
        columns=settings.texts("columns"),
        query=settings.text("query"),
        slicing=slice_settings and _parse_slicing(slice_settings),
        slices_per_pass=slice_settings and slice_settings.number("perPass"),
        source_key=settings.texts("sourceKey"),
        key=settings.texts("key"),
        newest_by=settings.texts("newestBy"),
        keep_newer_by=settings.text("keepNewerBy"),
        undo_log=settings.flag("undoLog", default=False),
        run_by_run=settings.flag("runByRun", default=False),
        files_per_load=settings.number("filesPerLoad"),
        infer_types=settings.flag("inferTypes", default=False),
        tuning=WriteTuning(
            settings.choice(
                "outputConsistencyLevel", CONSISTENCY_LEVELS, WriteTuning.consistency
            ),
            settings.number("outputBatchSizeRows", WriteTuning.batch_rows),
            settings.number("outputBatchSizeBytes", WriteTuning.batch_bytes),
            settings.number("outputConcurrentWrites", WriteTuning.concurrent_writes),
            per_task,
        ),
    )
    if spec.query and (spec.filter or spec.columns):
        settings.refuse("query stands in place of filter and columns")
    return spec


def _parse_slicing(settings: SettingsReader) -> SlicingStrategy | None:
    columns = settings.texts("column", required=True)
    unit = settings.choice("every", PERIOD_UNITS)
    bounds = settings.texts("limits")
    count = settings.number("count")
    if [bool(unit), bool(bounds), bool(count)].count(True) != 1:
        return settings.refuse("give exactly one of every, limits and count")
    if count:
        return HashSlices(columns, count)
    if len(columns) != 1:
        return settings.refuse("date slices take one column")
    if unit:
        return CalendarSlices(columns[0], unit)
    try:
        timestamps = [datetime.fromisoformat(bound) for bound in bounds]
        ascending = timestamps == sorted(set(timestamps))
    except (TypeError, ValueError):
        ascending = False
    return (
        RangeSlices(columns[0], bounds)
        if ascending
        else settings.refuse("limits must be ascending dates or times")
    )


def _parse_view(settings: SettingsReader) -> ViewSpec:
    return ViewSpec(
        keyspace=settings.name("keyspace", required=True),
        table=settings.name("table", required=True),
        view=settings.name("tempView", required=True),
        in_target=settings.choice("store", ("source", "target"), "source") == "target",
    )


def _find_conflicts(job: JobSpec) -> list[str]:
    """Return errors for entries that are individually valid but would shadow or overwrite each other."""
    view_counts = Counter(
        entry.view.lower() for entry in (*job.views, *job.tables) if entry.view
    )
    errors = [
        f"the view {view} is listed more than once"
        for view, count in view_counts.items()
        if count > 1
    ]
    if job.shared_storage:
        table_counts = Counter(spec.name for spec in job.tables)
        errors += [
            f"{table} is listed more than once and would replace its own export; use slices"
            for table, count in table_counts.items()
            if count > 1
        ]
    else:
        tables_per_id = Counter(
            export_id
            for export_id, _ in {(spec.export_id, spec.name) for spec in job.tables}
        )
        errors += [
            f"different tables have the id {export_id}, and each would import the other's rows"
            for export_id, count in tables_per_id.items()
            if export_id and count > 1
        ]
    return errors
