"""Lossless casts that guard against values being silently nulled, rounded or wrapped on overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from tablehaul.functions.csv_text import try_parse_value

# Each type in a chain can represent every value of the types before it. Jobs interpret timestamp_ntz as UTC.
_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "float", "double"),
    ("int", "double"),
    ("timestamp_ntz", "timestamp"),
    ("timestamp", "timestamp_ntz"),
)
_UNCHECKED_TYPES = ArrayType | MapType | StructType | NullType


def needs_cast_check(source_type: DataType, target_type: DataType) -> bool:
    """Return whether the cast may be lossy for some values. Nested types are left to Spark's strict cast."""
    names = source_type.simpleString(), target_type.simpleString()
    if (
        names[0] == names[1]
        or isinstance(source_type, _UNCHECKED_TYPES)
        or isinstance(target_type, _UNCHECKED_TYPES)
    ):
        return False
    return not any(
        names[0] in chain and names[1] in chain[chain.index(names[0]) :]
        for chain in _WIDENING_CHAINS
    )


def try_lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to the target type, or return null if that type cannot represent it.

    Strings must match the type's CSV format: whitespace is not trimmed, and leading zeros are allowed.
    Any other value must be unchanged by a round-trip cast.
    """
    if isinstance(source_type, StringType):
        converted = try_parse_value(value, target_type, any_zone=lit(True))
        is_rounded = (
            _decimal_places(value) > target_type.scale
            if isinstance(target_type, DecimalType)
            else lit(False)
        )
        return when(~is_rounded, converted)
    converted = value.try_cast(target_type)
    if isinstance(source_type, BinaryType):
        return when(is_valid_utf8(converted), converted)
    is_lossless = converted.try_cast(source_type) == value
    if isinstance(source_type, IntegralType) and target_type.simpleString() in (
        "float",
        "double",
    ):
        # The maximum bigint falsely passes the round trip: it is rounded up, then clamped when cast back.
        is_lossless &= value != 2**63 - 1
    return when(is_lossless, converted)


def _decimal_places(number: Column) -> Column:
    """Return the number of decimal places needed to represent a numeric string exactly."""
    whole, fraction, exponent = (
        regexp_extract(number, r"([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    digits = length(rtrim(concat(whole, fraction), lit("0")))
    return when(
        digits > 0,
        digits - length(whole) - coalesce(exponent.try_cast("double"), lit(0)),
    ).otherwise(0)
