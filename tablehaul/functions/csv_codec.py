r"""Lossless CSV encoding and decoding for any DataFrame.

Files follow RFC 4180 and have a header line. Values that CSV cannot represent natively are encoded as follows:

* null is ``\N``; a leading backslash in a string is doubled, so the string is never mistaken for null;
* timestamps are written in UTC with microsecond precision;
* binary values are hex-encoded, and arrays, maps and structs are serialized as JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    map_entries,
    map_from_entries,
    parse_json,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tablehaul.functions.rows import (
    LOSSLESS_JSON_OPTIONS,
    LOSSLESS_TIMESTAMP_OPTIONS,
    quote_column,
)

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # This defaults to NUL, which the reader would then drop from strings.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    **LOSSLESS_TIMESTAMP_OPTIONS,
}
WRITE_OPTIONS = {**_DIALECT, "quoteAll": "true", "emptyValue": ""}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

_JSON_READ_OPTIONS = {
    **LOSSLESS_TIMESTAMP_OPTIONS,
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}
_NESTED_TYPES = ArrayType | MapType | StructType


def encode(df: DataFrame) -> DataFrame:
    """Encode each column so that it can be written to CSV without loss."""
    return df.select([_encode_column(field) for field in df.schema])


def decode(df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse ``encode`` for the columns in ``schema``; other columns pass through."""
    return df.select(
        [
            _decode_column(schema[name]) if name in schema.names else quote_column(name)
            for name in df.columns
        ]
    )


def get_encoded_schema(schema: StructType) -> StructType:
    """Return the schema of a table as stored in its CSV files."""
    string_encoded = _NESTED_TYPES | BinaryType | VariantType
    types = {
        field.name: (
            StringType()
            if isinstance(field.dataType, string_encoded)
            else field.dataType
        )
        for field in schema
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _encode_column(field: StructField) -> Column | str:
    name = quote_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        value = expr(rf"if(startswith({name}, r'\'), r'\' || {name}, {name})")
    elif isinstance(data_type, BinaryType):
        value = F.hex(name)
    elif isinstance(data_type, _NESTED_TYPES | VariantType):
        value = to_json(
            _convert_maps(col(name), data_type, _to_json_type(data_type)),
            LOSSLESS_JSON_OPTIONS,
        )
    else:
        return name
    return value.alias(field.name)


def _decode_column(field: StructField) -> Column | str:
    name = quote_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        value = expr(rf"if(startswith({name}, r'\'), substring({name}, 2), {name})")
    elif isinstance(data_type, BinaryType):
        value = unhex(name)
    elif isinstance(data_type, VariantType):
        value = parse_json(name)
    elif isinstance(data_type, _NESTED_TYPES):
        json_type = _to_json_type(data_type)
        value = _convert_maps(
            from_json(name, json_type, _JSON_READ_OPTIONS), json_type, data_type
        )
    else:
        return name
    return value.alias(field.name)


def _to_json_type(data_type: DataType) -> DataType:
    """Replace maps that have non-string keys with arrays of entries, since JSON object keys must be strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_json_type(data_type.elementType), data_type.containsNull)
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _to_json_type(f.dataType), f.nullable, f.metadata)
                for f in data_type
            ]
        )
    if isinstance(data_type, MapType):
        if isinstance(data_type.keyType, StringType):
            return MapType(
                data_type.keyType,
                _to_json_type(data_type.valueType),
                data_type.valueContainsNull,
            )
        return _to_json_type(_map_entries_type(data_type))
    return data_type


def _map_entries_type(data_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )


def _convert_maps(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert between two types that differ only in using maps or arrays of entries."""
    if source_type == target_type:
        return value
    if isinstance(source_type, MapType):
        return _convert_maps(
            map_entries(value), _map_entries_type(source_type), target_type
        )
    if isinstance(target_type, MapType):
        return map_from_entries(
            _convert_maps(value, source_type, _map_entries_type(target_type))
        )
    if isinstance(source_type, ArrayType):
        return transform(
            value,
            lambda x: _convert_maps(
                x, source_type.elementType, target_type.elementType
            ),
        )
    fields = [
        _convert_maps(value[f.name], f.dataType, target_type[f.name].dataType).alias(
            f.name
        )
        for f in source_type
    ]
    return when(value.isNotNull(), struct(*fields))
