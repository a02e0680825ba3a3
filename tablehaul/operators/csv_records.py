"""Validation and parsing of raw CSV records using each file's own header.

The input has one row per record: ``csv_id`` (the file), ``record_no`` (0 is the header), ``run_ms``
and ``record_text``. Records are validated independently, so no task has to hold an entire file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    transform,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.functions.csv_text import (
    ANY_ZONE,
    MAY_BE_HEADER,
    unquote_field,
    is_well_formed,
    split_fields,
    try_split_fields,
    try_parse_value,
)
from tablehaul.functions.rows import quote_column
from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.scratch import materialize_with_stats

# Columns that identify the source of a record.
LINEAGE_COLUMNS = ("csv_id", "record_no", "run_ms")

_VALUE_REJECT_REASONS = ("bad_number", "bad_time", "bad_value")


def parse_headers(records: DataFrame) -> DataFrame:
    """Return the header records that have valid quoting, with their parsed field ``names``."""
    header = col("record_text")
    records = (
        records.filter(MAY_BE_HEADER) if MAY_BE_HEADER in records.columns else records
    )
    valid_headers = records.filter("record_no = 0").filter(is_well_formed(header))
    return valid_headers.withColumn(
        "names", transform(split_fields(header), unquote_field)
    )


def with_header_run_time(records: DataFrame) -> DataFrame:
    """Set each record's ``run_ms`` to that of its file's header, so a file is not split across runs."""
    file_runs = materialize_with_stats(
        records.filter("record_no = 0").selectExpr("csv_id", "run_ms AS _file_run")
    )
    joined_df = skew_aware_join(records, file_runs, ["csv_id"], spread_by=["record_no"])
    return joined_df.withColumn("run_ms", coalesce("_file_run", "run_ms")).drop(
        "_file_run"
    )


def allows_any_timezone(records: DataFrame) -> Column:
    """Return whether a record's timestamps may use any time zone. Without the ``ANY_ZONE`` flag, UTC is required."""
    return col(ANY_ZONE) if ANY_ZONE in records.columns else lit(False)


def validate_records(
    records: DataFrame, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Validate each data record against a table schema, ignoring fields that are not in the schema.

    Adds ``row``, a struct of the parsed values; ``absent``, the columns missing from the header;
    and ``reason``, which is null for a valid record and otherwise the first of no_header, quoting,
    field_count, null_key, bad_number, bad_time and bad_value that applies.

    Each table column gets intermediate ``_text_<n>`` and ``_value_<n>`` columns. A higher-order function
    over the field array would be more concise, but Spark does not support codegen for those.
    """
    text_exprs = {
        f"_text_{n}": unquote_field(expr(f"get(_fields, _places[{n}])"))
        for n in range(len(schema))
    }
    any_timezone = allows_any_timezone(records)
    value_exprs = {
        f"_value_{n}": try_parse_value(col(f"_text_{n}"), field.dataType, any_timezone)
        for n, field in enumerate(schema)
    }
    fields_sql = ", ".join(
        f"_value_{n} AS {quote_column(name)}" for n, name in enumerate(schema.names)
    )
    return (
        skew_aware_join(
            records.filter("record_no <> 0"),
            _get_file_layouts(records, schema),
            ["csv_id"],
            spread_by=["record_no"],
        )
        .withColumn("_fields", try_split_fields(col("record_text")))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
        .select(
            *records.columns,
            _first_reject_reason(schema, key),
            expr(f"struct({fields_sql}) AS `row`"),
            "absent",
        )
    )


def get_rejected_records(
    records: DataFrame, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Return the records that fail validation, each with its reject ``reason``."""
    # Filter with a generator: a plain predicate would be pushed down and repeat the parsing for every check.
    explode_reason = "explode(if(reason IS NULL, NULL, array(reason))) AS reason"
    return validate_records(records, schema, key).selectExpr(
        *records.columns, explode_reason
    )


def _get_file_layouts(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's field count, the position of each schema column (or -1), and its missing columns."""
    expected_columns = lit(schema.names)
    return materialize_with_stats(
        parse_headers(records).select(
            "csv_id",
            size("names").alias("_width"),
            transform(
                expected_columns,
                lambda name: array_position("names", name).cast("int") - 1,
            ).alias("_places"),
            array_except(expected_columns, "names").alias("absent"),
        )
    )


def _first_reject_reason(schema: StructType, key: Sequence[str]) -> Column:
    checks = [
        ("_width IS NULL", "no_header"),
        ("_fields IS NULL", "quoting"),
        ("size(_fields) <> _width", "field_count"),
        *((f"_text_{schema.names.index(name)} IS NULL", "null_key") for name in key),
    ]
    for reason in _VALUE_REJECT_REASONS:
        positions = [
            n
            for n, field in enumerate(schema)
            if _reject_reason_for_type(field.dataType) == reason
        ]
        checks += [
            (f"_text_{n} IS NOT NULL AND _value_{n} IS NULL", reason) for n in positions
        ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
    )
    return expr(f"CASE {when_clauses} END AS reason")


def _reject_reason_for_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "bad_number"
    return (
        "bad_time"
        if isinstance(data_type, TimestampType | TimestampNTZType | DateType)
        else "bad_value"
    )
