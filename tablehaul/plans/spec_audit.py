"""Validate the table specs of many job files at once, given a DataFrame with one row per spec."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    translate,
    when,
)

from tablehaul.functions.csv_text import is_full_match
from tablehaul.plans.settings import POSITIVE_NUMBER
from tablehaul.sources.formats import CSV, FILE_FORMATS, PARQUET
from tablehaul.sources.pacing import WriteTuning


def _ascii_lower(column_name: str) -> Column:
    return translate(column_name, string.ascii_uppercase, string.ascii_lowercase)


def _number(column_name: str, default: int) -> Column:
    text = col(column_name)
    return when(text.isNull(), default).when(
        is_full_match(text, POSITIVE_NUMBER), text.try_cast("int")
    )


def _is_duplicate_entry(key: Column) -> Column:
    """Return whether an earlier entry in the same job has the same non-null key."""
    return key.isNotNull() & (
        col("spec_no") > F.min("spec_no").over(Window.partitionBy("job_name", key))
    )


def audit_specs(specs_df: DataFrame) -> DataFrame:
    """Apply defaults to each entry's file format and write tuning, and list its failed checks in ``problems``.

    The checks are bad_tuning, missing_name, no_storage, overwrites (it would overwrite an earlier entry's
    export on shared storage), repeated_view and unknown_format. Invalid numeric settings become null.
    """
    file_format = _ascii_lower("file_format")
    tuning = {
        "batch_rows": _number("output_batch_size_rows", WriteTuning.batch_rows),
        "batch_bytes": _number("output_batch_size_bytes", WriteTuning.batch_bytes),
        "concurrent_writes": _number(
            "output_concurrent_writes", WriteTuning.concurrent_writes
        ),
    }
    required_names = "array(keyspace, table_name, temp_view, if(NOT shared_storage, export_id, 'not needed'))"
    has_shared_folder = expr(
        "shared_storage AND keyspace IS NOT NULL AND table_name IS NOT NULL"
    )
    checks = {
        "bad_tuning": expr(" OR ".join(f"{name} IS NULL" for name in tuning)),
        "missing_name": expr(
            f"exists({required_names}, name -> name IS NULL OR name = '')"
        ),
        "no_storage": isnull("shared_storage"),
        "overwrites": _is_duplicate_entry(
            when(has_shared_folder, struct("keyspace", "table_name"))
        ),
        "repeated_view": _is_duplicate_entry(_ascii_lower("temp_view")),
        "unknown_format": ~file_format.isin(*FILE_FORMATS),
    }
    return specs_df.withColumns(tuning).select(
        "job_name",
        "spec_no",
        when(file_format == CSV, CSV).otherwise(PARQUET).alias("file_format"),
        coalesce("output_consistency_level", lit(WriteTuning.consistency)).alias(
            "consistency"
        ),
        *tuning,
        array_compact(
            array(*(when(failed, name) for name, failed in checks.items()))
        ).alias("problems"),
    )
