"""What a DataFrame reads and how large that is, as its sources report it. No row is touched for this."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame


def list_input_files(rows: DataFrame) -> list[str]:
    """The files that ``rows`` is read from, sorted, as paths that a reader takes."""
    return sorted(unquote(uri) for uri in rows.inputFiles())


def estimate_input_bytes(rows: DataFrame) -> int:
    """The size of everything ``rows`` is read from. A source of unknown size counts as huge."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(place).stats().sizeInBytes())
        for place in range(sources.size())
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Tell whether the whole input of ``rows`` is within the session's broadcast limit."""
    return (
        estimate_input_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def estimate_read_tasks(rows: DataFrame) -> int:
    """How many tasks of ordinary size the input of ``rows`` would fill."""
    return math.ceil(estimate_input_bytes(rows) / task_bytes(rows))


def task_bytes(rows: DataFrame) -> int:
    """How many bytes of files the session gives to a task of ordinary size."""
    return _get_sql_conf(rows).filesMaxPartitionBytes()


def _get_sql_conf(rows: DataFrame):
    """The session's settings, with sizes such as '10m' as numbers."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
