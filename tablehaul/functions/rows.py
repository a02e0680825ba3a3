"""Row-level expressions for keys, equality, hashes and sizes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Options that make Spark's CSV and JSON writers keep microsecond precision and ignore the session time zone.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOSSLESS_JSON_OPTIONS = {**LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

_FIXED_WIDTH_BYTES = 8


def quote_column(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_column(name) for name in columns]


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def has_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return expr(
        " OR ".join(f"{name} IS NULL" for name in quote_columns(columns)) or "false"
    )


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can natively compare, group and hash values of this type."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a canonical form for equality comparison. Maps become sorted arrays of entries."""
    if is_comparable(data_type):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(to_comparable(map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return to_json(value)


def _comparable_columns(df: DataFrame, columns: Sequence[str]) -> list[Column | str]:
    types = {field.name: field.dataType for field in df.schema}
    return [
        (
            quote_column(name)
            if is_comparable(types[name])
            else to_comparable(col(quote_column(name)), types[name]).alias(name)
        )
        for name in columns
    ]


def row_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine the columns into a struct for null-safe comparison or grouping."""
    return struct(*_comparable_columns(df, columns))


def row_hash(df: DataFrame, columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns; different seeds give independent hashes.

    Spark's hash skips nulls, so it would not detect a value swapping positions with an adjacent null.
    To avoid this, null flags are included in the hash and nested values are hashed as JSON.
    """
    hash_inputs: list[Column | str] = [lit(seed)]
    for name, value in zip(columns, _comparable_columns(df, columns), strict=True):
        is_nested = isinstance(
            df.schema[name].dataType, ArrayType | MapType | StructType
        )
        hash_inputs.append(
            to_json(value, LOSSLESS_JSON_OPTIONS) if is_nested else value
        )
    null_flags = expr(
        "array({})".format(
            ", ".join(f"{name} IS NULL" for name in quote_columns(columns))
        )
    )
    return xxhash64(*hash_inputs, null_flags)


def in_sample(key_columns: Sequence[str], fraction: float | Column) -> Column:
    """Sample keys by hash with probability ``fraction``. The same keys are selected across runs and tables."""
    num_buckets = 1 << 40
    return (
        pmod(xxhash64(lit("sample"), *quote_columns(key_columns)), lit(num_buckets))
        < fraction * num_buckets
    )


def text_size_bytes(columns: Sequence[str], overhead: int) -> Column:
    """Return ``overhead`` plus the UTF-8 byte length of the string columns, counting nulls as 0."""
    return expr(
        " + ".join(
            [
                f"{overhead}L",
                *(
                    f"coalesce(octet_length({name}), 0)"
                    for name in quote_columns(columns)
                ),
            ]
        )
    )


def raw_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed row size in bytes for any schema. Nested values are measured as JSON."""
    text_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    size = text_size_bytes(
        text_columns,
        _FIXED_WIDTH_BYTES * (len(schema) - len(text_columns) - len(nested_columns))
        + len(schema),
    )
    return sum(
        (
            coalesce(octet_length(to_json(quote_column(name))), lit(0))
            for name in nested_columns
        ),
        size,
    )
