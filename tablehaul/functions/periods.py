"""Derive UTC calendar periods from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    unix_seconds,
)
from pyspark.sql.types import DataType, TimestampType

UNDATED = "undated"

_SECONDS_PER_DAY = 86_400
# Number of trailing characters to strip from an ISO date to get each period's label.
_DATE_SUFFIX_LENGTHS = {"year": len("-08-08"), "month": len("-08"), "day": 0}
PERIOD_UNITS = tuple(_DATE_SUFFIX_LENGTHS)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_period(date: Column, unit: str) -> Column:
    """Format a date as its year, month or day (2023, 2023-08 or 2023-08-08); null becomes 'undated'."""
    iso_date = date.cast("string")
    return coalesce(
        left(iso_date, length(iso_date) - _DATE_SUFFIX_LENGTHS[unit]), lit(UNDATED)
    )


def format_utc_period(timestamp: Column | str, unit: str) -> Column:
    """Format a timestamp as its UTC year, month or day."""
    return format_period(to_utc_date(timestamp), unit)


def epoch_micros_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that converts a timestamp, timestamp_ntz or date to epoch microseconds."""
    if isinstance(data_type, TimestampType):
        return f"unix_micros({expr})"
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({expr} AS TIMESTAMP_NTZ))"
