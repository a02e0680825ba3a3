"""Convert raw CSV exports to typed Parquet by schema inference, for when no target schema exists yet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, nullif, when
from pyspark.sql.types import StringType, StructField, StructType

from tablehaul.operators.csv_records import (
    LINEAGE_COLUMNS,
    validate_records,
    get_rejected_records,
)
from tablehaul.operators.csv_types import infer_schema
from tablehaul.sources.exports import Export
from tablehaul.sources.formats import FileFormat
from tablehaul.storage.folders import Folder

# Column metadata key that holds a renamed column's original CSV header name.
HEADER_NAME = "header"


def convert_with_inferred_types(
    records_df: DataFrame,
    output_folder: Folder,
    rejected_folder: Folder,
    keep_empty_text: bool = True,
) -> Export:
    """Write raw CSV records to a new Parquet export in ``output_folder``, using the narrowest types that fit.

    The output has the union of all header columns, plus lineage columns identifying each row's source record.
    Records that do not match their header go to ``rejected_folder``. Inference can be lossy: the string 007
    becomes the number 7, which ``count_csv_hazards`` can detect beforehand. Run this in a job session so that
    dates in a timestamp column are read as midnight UTC. If ``keep_empty_text`` is False, quoted empty fields
    become null, like unquoted ones.
    """
    export = Export(output_folder)
    export.refuse_existing()
    schema = infer_schema(records_df)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    get_rejected_records(records_df, string_schema, key=()).write.parquet(
        rejected_folder.uri
    )
    output_schema = _deduplicate_column_names(schema, taken=LINEAGE_COLUMNS)
    # Every value fits its inferred type, so try_cast only nulls out empty strings in non-string columns.
    valid_row = explode(
        when(isnull("reason"), array(col("row").try_cast(output_schema)))
    ).alias("typed")
    typed_df = validate_records(records_df, string_schema, key=()).select(
        *LINEAGE_COLUMNS, valid_row
    )

    def build_column(field: StructField) -> Column:
        value = col("typed")[field.name]
        allow_empty = keep_empty_text or field.dataType != StringType()
        return (value if allow_empty else nullif(value, lit(""))).alias(
            field.name, metadata=field.metadata
        )

    export.create(
        typed_df.select(*LINEAGE_COLUMNS, *map(build_column, output_schema)),
        FileFormat(),
        annotations=LINEAGE_COLUMNS,
    )
    return export


def _deduplicate_column_names(schema: StructType, taken: Sequence[str]) -> StructType:
    """Append underscores to duplicate or reserved (``taken``) column names, ignoring case as Spark does."""
    seen = {name.lower() for name in taken}
    fields = []
    for field in schema:
        name = field.name
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        metadata = None if name == field.name else {HEADER_NAME: field.name}
        fields.append(StructField(name, field.dataType, metadata=metadata))
    return StructType(fields)
