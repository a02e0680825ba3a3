"""Small DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablehaul.functions.rows import quote_columns


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project ``rows`` to the schema by column name, filling missing columns with null and casting mismatched types."""
    source_types = dict(rows.dtypes)
    if all(
        source_types.get(field.name) == field.dataType.simpleString()
        for field in schema
    ):
        # DataFrame.to would rebuild every array, map and struct even though the types already match.
        return (
            rows
            if rows.columns == schema.names
            else rows.select(quote_columns(schema.names))
        )
    return rows.to(schema.toNullable())


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns that identify these rows after a union."""
    return rows.select(
        *(lit(value).alias(name) for name, value in literals.items()), "*"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def aggregate_to_rows(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass and return each as a row, even if ``rows`` is empty."""
    return rows.agg(array(*agg_structs).alias("lines")).select(inline("lines"))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, defaulting to 0 for empty or all-null input."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in quote_columns(columns)
    ]
