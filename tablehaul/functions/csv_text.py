r"""Parse fields and values from raw CSV records in the default dialect of Spark's CSV writer.

Fields are comma-separated. A double-quoted field may contain commas and line breaks, and within it a backslash
escapes a quote or a backslash. Other backslashes, and quotes inside an unquoted field, are literal.
An unquoted empty field is null and ``""`` is an empty string. Whitespace is not trimmed.

Spark's CSV reader repairs or hides malformed input, so it cannot report which records are invalid or why.
These expressions can. All regex repetitions are possessive, so matching runs in linear time and constant
stack space regardless of record length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\["\\]?+)*+'
FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

INTEGER_PATTERN = r"-?[0-9]++"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
BOOLEAN = r"(?i:true|false)"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_NTZ_PATTERN = DATE + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
TIMESTAMP_PATTERN = TIMESTAMP_NTZ_PATTERN + "(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Optional record flags. ANY_ZONE allows timestamps to end in an offset such as +02:00 as well as Z. MAY_BE_HEADER
# marks records from a scan that can return headers; it is constant per scan, so Spark can prune the other scans.
ANY_ZONE = "any_zone"
MAY_BE_HEADER = "may_be_header"

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (DecimalType, NUMBER_PATTERN),
    (FractionalType, rf"{NUMBER_PATTERN}|NaN|-?Infinity"),
    (BooleanType, BOOLEAN),
    (DateType, DATE),
    (TimestampType, TIMESTAMP_PATTERN),
    (TimestampNTZType, TIMESTAMP_NTZ_PATTERN),
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_well_formed(record: Column) -> Column:
    """Return true if every quoted field is closed immediately before a comma or the end of the record."""
    return ~record.contains('"') | is_full_match(record, RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into raw fields, keeping their quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def try_split_fields(record: Column) -> Column:
    """Split a record into raw fields, or return null if its quoting is malformed."""
    return when(is_well_formed(record), split_fields(record))


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field becomes null."""
    unquoted = regexp_replace(raw, r'\A"|"\z|\\(["\\])', "$1")
    return when(raw.startswith('"'), unquoted).when(raw != "", raw)


def try_parse_value(
    text: Column, data_type: DataType, any_zone: Column | None = None
) -> Column:
    """Parse a string as ``data_type``, or return null if it is not valid for that type."""
    if isinstance(data_type, StringType | BinaryType):
        return text.cast(data_type)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            is_valid = is_full_match(text, pattern)
            if type_class is TimestampType:
                is_valid &= (
                    text.endswith("Z")
                    if any_zone is None
                    else any_zone | text.endswith("Z")
                )
            return when(is_valid, text.try_cast(data_type))
    return lit(None).cast(data_type)
