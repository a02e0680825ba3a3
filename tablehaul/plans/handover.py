"""Copy exports from shared storage to a volume, for clusters that import without access to the bucket."""

from pyspark.sql import DataFrame, SparkSession

from tablehaul.errors import StorageError, TransferError
from tablehaul.frames import create_small_df
from tablehaul.plans.context import JobContext
from tablehaul.plans.importing import list_staged_runs
from tablehaul.plans.spec import JobSpec
from tablehaul.sources.arrow_tasks import copy_files
from tablehaul.sources.exports import Export
from tablehaul.sources.formats import CSV
from tablehaul.storage.folders import Folder
from tablehaul.storage.scratch import materialize

_COPY_PLAN_SCHEMA = (
    "spec_no int, table_name string, source string, copy string, bytes bigint"
)
_TASKS_PER_CORE = 4


def download_exports(spark: SparkSession, job: JobSpec, volume: str) -> DataFrame:
    """Copy each table's exported data files, unchanged, from shared storage to a new folder ``<volume>/<id>``.

    Markers and export metadata are not copied, so the import requires ``admitUnmarked``. Files are copied on the
    executors and get their final name only once fully written. Returns one row per file with the columns
    spec_no, table_name, source, copy and bytes (the size of the copy).
    """
    if not job.shared_storage:
        raise TransferError("only exports on shared storage can be downloaded")
    context = JobContext(spark, job)
    copy_plan = []
    folders = []
    for spec_no, spec in enumerate(job.tables, 1):
        (run,), folder = list_staged_runs(context, spec), Folder(
            context.spark, volume
        ) / (spec.export_id or spec.table)
        if folder.data_files():
            raise StorageError(f"{folder} holds data files already")
        if run.state and run.state.file_format == CSV:
            raise TransferError(
                f"the CSV of {spec.name} needs its record to be read exactly; copy the whole folder"
            )
        if len(run.by_write()) > 1 or (run.state is None and run.folder.count("*=*")):
            raise TransferError(
                f"the subfolders of {run.folder} matter to its import; copy the whole folder"
            )
        if run.state:
            Export(run.folder).refuse_damaged()
        for file in run.folder.data_files():
            name = file.uri.removeprefix(f"{run.folder}/").replace("/", "-")
            copy_plan.append(
                (spec_no, spec.table, file.uri, (folder / name).uri, file.size)
            )
        folders.append(folder)

    for folder in folders:
        folder.create()
    num_partitions = max(
        1, min(len(copy_plan), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    return materialize(
        create_small_df(context.spark, copy_plan, _COPY_PLAN_SCHEMA)
        .repartition(num_partitions)
        .mapInArrow(copy_files, _COPY_PLAN_SCHEMA)
    )
