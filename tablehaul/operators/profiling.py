"""Measuring a table before it is moved: its columns, its store partitions and its keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.frames import aggregate_to_rows, union_all
from tablehaul.functions.periods import epoch_micros_sql
from tablehaul.functions.rows import (
    to_comparable,
    has_null,
    columns_except,
    quote_column,
    quote_columns,
    row_struct,
)
from tablehaul.operators.ranking import rank_by_size
from tablehaul.storage.scratch import materialize

# A double keeps 15 significant decimal digits.
_DOUBLE_DIGITS = 15


def profile_columns(rows: DataFrame) -> DataFrame:
    """One row per column: ``row_count``, ``null_count`` and the exact ``distinct_count``.

    Text columns also get ``empty_count`` and ``max_bytes``, the UTF-8 length of the longest value.

    Several distinct counts in one aggregate would copy each row once per column, at the table's full
    width. Here the columns of one type are stacked into a single one, and each is read just once.
    """
    by_type = defaultdict(list)
    for field in rows.schema:
        by_type[field.dataType].append(field.name)
    return union_all(
        [
            _profile_columns_of_type(rows, names, data_type)
            for data_type, names in by_type.items()
        ]
    )


def _profile_columns_of_type(
    rows: DataFrame, names: Sequence[str], data_type: DataType
) -> DataFrame:
    cells = array(
        *(to_comparable(col(name), data_type) for name in quote_columns(names))
    )
    values = (
        rows.select(posexplode(cells).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )

    def profile(place: int, name: str) -> Column:
        def rows_where(test: str) -> str:
            return f"coalesce(sum(count) FILTER (WHERE place = {place} AND {test}), 0)"

        empty = longest = "NULL"
        if isinstance(data_type, StringType):
            empty = rows_where("value = ''")
            longest = f"max(octet_length(value)) FILTER (WHERE place = {place})"
        return struct(
            lit(name).alias("column_name"),
            expr(f"{rows_where('true')} AS row_count"),
            expr(f"{rows_where('value IS NULL')} AS null_count"),
            expr(f"count(value) FILTER (WHERE place = {place}) AS distinct_count"),
            expr(f"bigint({empty}) AS empty_count"),
            expr(f"bigint({longest}) AS max_bytes"),
        )

    return aggregate_to_rows(
        values, [profile(place, name) for place, name in enumerate(names)]
    )


def compute_partition_sizes(
    rows: DataFrame, partition_key: Sequence[str], row_bytes: Column, distinct: str
) -> DataFrame:
    """Measure every store partition: ``row_count``, ``payload_bytes``, ``row_share`` and ``size_rank``.

    ``distinct_values`` counts its different values of the column ``distinct``. That column is grouped by
    first, so even the widest partition is spread over many tasks.
    """
    sizes = materialize(
        rows.groupBy(quote_columns(partition_key)).agg(
            count("*").alias("row_count"),
            count_distinct(quote_column(distinct)).alias("distinct_values"),
            F.sum(row_bytes).alias("payload_bytes"),
        )
    )
    shared = sizes.withColumn(
        "row_share", col("row_count") / sizes.agg(F.sum("row_count")).scalar()
    )
    return rank_by_size(shared, "payload_bytes", "size_rank", spread_by=partition_key)


def find_key_collisions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys that several rows hold: ``row_count``, ``versions`` (different rows) and ``loses_data``.

    Rows with a null key column cannot be loaded at all and are ignored.
    """
    versions = rows.filter(~has_null(key)).groupBy(
        *quote_columns(key), row_struct(rows, columns_except(rows, key))
    )
    keys = (
        versions.agg(count("*").alias("_copies"))
        .groupBy(quote_columns(key))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
    )
    return keys.filter("row_count > 1").withColumn("loses_data", expr("versions > 1"))


def _csv_hazard_conditions(field: StructField) -> dict[str, str]:
    """What plain CSV with inferred types can do to a column's values, each with the test for it."""
    name = quote_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return {
            "empty": f"{name} = ''",
            "outer_blank": f"{name} <> '' AND least(left({name}, 1), right({name}, 1)) <= ' '",
            "line_break": rf"contains({name}, '\r') OR contains({name}, '\n')",
            "leading_zero": rf"{name} RLIKE r'\A0[0-9]++\z'",
        }
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return {"sub_millisecond": f"{epoch_micros_sql(name, data_type)} % 1000 <> 0"}
    if isinstance(data_type, DecimalType):
        digits = rf"btrim(regexp_replace(string({name}), r'E.*|[^0-9]', ''), '0')"
        return {"many_digits": f"length({digits}) > {_DOUBLE_DIGITS}"}
    return (
        {"raw_bytes": f"{name} IS NOT NULL"}
        if isinstance(data_type, BinaryType)
        else {}
    )


def count_csv_hazards(rows: DataFrame, id_column: str) -> DataFrame:
    """Count the values that a CSV export without a saved schema could damage, per ``column_name`` and ``hazard``.

    Returns ``checked_values`` (not null), ``affected_values`` and ``first_id``, the smallest affected id.
    """
    lines = [
        struct(
            lit(field.name).alias("column_name"),
            expr(f"'{hazard}' AS hazard"),
            expr(f"count({quote_column(field.name)}) AS checked_values"),
            expr(f"count_if({test}) AS affected_values"),
            expr(f"min(if({test}, {quote_column(id_column)}, NULL)) AS first_id"),
        )
        for field in rows.schema
        for hazard, test in _csv_hazard_conditions(field).items()
    ]
    return aggregate_to_rows(rows, lines)
