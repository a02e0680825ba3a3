"""Schema inference for raw CSV exports, using all records rather than a sample.

Each value is classified once into a bitmask of compatible types. A column's compatible types are
the bitwise AND of its masks, which is partially aggregated in each task before the shuffle.
"""

from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablehaul.frames import sum_columns
from tablehaul.functions.csv_text import (
    ANY_ZONE,
    BOOLEAN,
    NUMBER_PATTERN,
    unquote_field,
    is_full_match,
    try_split_fields,
    try_parse_value,
)
from tablehaul.operators.csv_records import parse_headers, allows_any_timezone


class _InferredType(IntFlag):
    """The types that can be inferred, in order of preference. String is the fallback if none match."""

    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    DATE = auto()
    TIMESTAMP = auto()
    BOOLEAN = auto()


_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

_UP_TO_38_DIGITS = r"-?(?=[0-9])0*+[0-9]{0,38}"


def infer_types(records: DataFrame) -> DataFrame:
    """Infer column types per run, ignoring records that do not match their header.

    Returns ``run_ms``, ``column_name``, ``inferred_type`` and ``value_count`` (the number of non-empty values).
    """
    return (
        _summarize_file_columns(records)
        .groupBy("run_ms", "column_name")
        .agg(_narrowest_common_type(), *sum_columns("value_count"))
    )


def infer_schema(records: DataFrame) -> StructType:
    """Infer a single schema across all runs, with the union of all header columns in header order.

    If a header has duplicate names, only the first occurrence is used, consistent with record parsing.
    """
    summaries = _summarize_file_columns(records).filter("is_first")
    columns = summaries.groupBy("column_name").agg(
        _narrowest_common_type(), F.min("place").alias("place")
    )
    sorted_columns = sorted(
        columns.collect(), key=lambda column: (column.place, column.column_name)
    )
    return StructType(
        [
            StructField(column.column_name, _SPARK_TYPES[column.inferred_type])
            for column in sorted_columns
        ]
    )


def _narrowest_common_type() -> Column:
    """Aggregate ``_summarize_file_columns`` rows to the first type compatible with all values."""
    candidates = [
        when(bit_and("types").bitwiseAND(flag.value) > 0, flag.name.lower())
        for flag in _InferredType
    ]
    return coalesce(*candidates, lit("string")).alias("inferred_type")


def _summarize_file_columns(records: DataFrame) -> DataFrame:
    """Return the compatible ``types`` per file and named column. Values are aggregated before the header join."""
    values = (
        records.filter("record_no <> 0")
        .select(
            "csv_id",
            allows_any_timezone(records).alias(ANY_ZONE),
            try_split_fields(col("record_text")).alias("fields"),
        )
        .select(
            "csv_id",
            ANY_ZONE,
            size("fields").alias("width"),
            posexplode_outer("fields").alias("place", "raw"),
        )
        .filter(~col("raw").isin("", '""'))
        .withColumn("text", unquote_field(col("raw")))
    )
    field_stats = values.groupBy("csv_id", "width", "place").agg(
        count("*").alias("value_count"),
        bit_and(_compatible_type_mask(col("text"))).alias("types"),
    )
    exploded_names = posexplode_outer("names").alias("place", "column_name")
    columns = (
        parse_headers(records)
        .select("csv_id", "run_ms", "names", exploded_names)
        .selectExpr(
            "* EXCEPT (names)",
            "size(names) AS width",
            "array_position(names, column_name) = place + 1 AS is_first",
        )
    )
    return columns.filter("column_name <> ''").join(
        field_stats, ["csv_id", "width", "place"], "left"
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a non-empty string. A first-character check rules out most text."""
    looks_numeric = ((text >= "0") & (text < ":")) | text.startswith("-")
    is_boolean = (octet_length(text) <= len("false")) & is_full_match(text, BOOLEAN)
    return (
        when(~looks_numeric, when(is_boolean, _InferredType.BOOLEAN.value).otherwise(0))
        .when(is_full_match(text, _UP_TO_38_DIGITS), _integer_type_mask(text))
        .when(
            try_parse_value(text, TimestampType(), col(ANY_ZONE)).isNotNull(),
            _InferredType.TIMESTAMP.value,
        )
        .when(
            try_parse_value(text, DateType()).isNotNull(),
            (_InferredType.DATE | _InferredType.TIMESTAMP).value,
        )
        .when(is_full_match(text, NUMBER_PATTERN), _InferredType.DOUBLE.value)
        .otherwise(0)
    )


def _integer_type_mask(text: Column) -> Column:
    def fits_signed_int(bits: int) -> Column:
        is_short = octet_length(text) < len(str(2 ** (bits - 1)))
        return is_short | text.try_cast("decimal(38,0)").between(
            -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
        )

    wide_types = _InferredType.DECIMAL | _InferredType.DOUBLE
    return (
        when(
            fits_signed_int(32),
            (_InferredType.INT | _InferredType.BIGINT | wide_types).value,
        )
        .when(fits_signed_int(64), (_InferredType.BIGINT | wide_types).value)
        .otherwise(wide_types.value)
    )
