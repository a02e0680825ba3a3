"""Prepare upserts to a keyed target: deduplicate, fill missing columns, validate rows and build undo logs.

Keys are unique on both sides of every join in this module, so the joins have no hot keys.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    expr,
    isnotnull,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.errors import SchemaError
from tablehaul.frames import conform_to_schema
from tablehaul.functions.exact_casts import try_lossless_cast, needs_cast_check
from tablehaul.functions.periods import epoch_micros_sql
from tablehaul.functions.rows import (
    to_comparable,
    is_comparable,
    columns_except,
    quote_column,
    quote_columns,
    row_hash,
)

ACTION = "_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
RESTORE = "restore"

MISSING_COLUMNS = "_absent"
OUTDATED = "_outdated"
UNCASTABLE_COLUMNS = "_unfit_columns"


def conform(df: DataFrame, target_schema: StructType, key: Sequence[str]) -> DataFrame:
    """Cast staged columns to the target types. Raises ``SchemaError`` for unknown columns or missing key columns."""
    if unknown_columns := columns_except(df, target_schema.names):
        raise SchemaError(f"the target has no columns {unknown_columns}")
    if missing_key_columns := [name for name in key if name not in df.columns]:
        raise SchemaError(f"the export lacks the key columns {missing_key_columns}")
    return conform_to_schema(
        df, StructType([field for field in target_schema if field.name in df.columns])
    )


def build_safe_casts(
    staged_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Build a cast for each staged column that may not fit its target type. Lossy or invalid casts yield null."""
    type_pairs = {
        name: (staged_schema[name].dataType, target_schema[name].dataType)
        for name in staged_schema.names
        if name in target_schema.names
    }
    return {
        name: try_lossless_cast(col(quote_column(name)), *pair)
        for name, pair in type_pairs.items()
        if needs_cast_check(*pair)
    }


def split_by_castability(
    df: DataFrame, casts: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows with ``casts`` applied and uncast rows with failures listed in ``UNCASTABLE_COLUMNS``."""
    failed_columns = (
        when(isnotnull(quote_column(name)) & value.isNull(), name)
        for name, value in casts.items()
    )
    checked_df = df.withColumn(
        UNCASTABLE_COLUMNS, array_compact(array(*failed_columns))
    )
    valid_df = (
        checked_df.filter(size(UNCASTABLE_COLUMNS) == 0)
        .drop(UNCASTABLE_COLUMNS)
        .withColumns(dict(casts))
    )
    return valid_df, checked_df.filter(size(UNCASTABLE_COLUMNS) > 0)


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    newest_by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the latest row per key, ordered by ``newest_by`` descending with nulls last.

    Ties are broken by the smallest row in column order (or the smallest hash if rows contain maps), so the
    result is independent of input order. ``totals`` adds aggregates over all rows of each key. Using an
    aggregation instead of a window lets each task reduce a hot key to one row before the shuffle.
    """
    value_columns = columns_except(df, key)
    row = struct(*quote_columns(value_columns)).alias("row")
    sort_keys = [
        sort_key
        for name in newest_by
        for sort_key in _descending_sort_keys(name, df.schema[name].dataType)
    ]
    if is_comparable(df.schema):
        return _aggregate_by_key(df, key, F.min(struct(*sort_keys, row))["row"], totals)
    return _aggregate_by_key(
        df, key, min_by(row, struct(*sort_keys, row_hash(df, value_columns))), totals
    )


def _aggregate_by_key(
    df: DataFrame,
    key: Sequence[str],
    row_agg: Column,
    totals: Mapping[str, Column] | None,
) -> DataFrame:
    """Aggregate by key and unpack ``row_agg``, a struct of the non-key columns, preserving column order."""
    totals = totals or {}
    grouped_df = df.groupBy(quote_columns(key)).agg(
        row_agg.alias("_best"), *(total.alias(name) for name, total in totals.items())
    )
    return grouped_df.select(
        *(
            quote_column(name) if name in key else f"_best.{quote_column(name)}"
            for name in df.columns
        ),
        *totals,
    )


def _descending_sort_keys(name: str, data_type: DataType) -> list[Column]:
    """Return ascending sort keys equivalent to ordering the column descending with nulls last."""
    if isinstance(data_type, IntegralType):
        numeric_sql = quote_column(name)
    elif isinstance(data_type, TimestampType | TimestampNTZType | DateType):
        numeric_sql = epoch_micros_sql(quote_column(name), data_type)
    else:
        raise SchemaError(
            f"{name} cannot tell the newest row: it is neither a time nor an integer"
        )
    return [expr(f"{quote_column(name)} IS NULL"), expr(f"~{numeric_sql}")]


def collect_missing_columns(df: DataFrame) -> list[str]:
    """Return the sorted, distinct names in ``MISSING_COLUMNS``, or an empty list if ``df`` has no such column."""
    if MISSING_COLUMNS not in df.columns:
        return []
    return sorted(
        name for (name,) in df.select(explode(MISSING_COLUMNS)).distinct().collect()
    )


def fill_from_target(
    df: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    partially_missing: Collection[str] = (),
) -> DataFrame:
    """Fill missing columns with the target's values, or with null for new keys.

    Columns missing from ``df`` are filled in every row. Columns in ``partially_missing`` are filled only
    in rows that list them in ``MISSING_COLUMNS``. Explicitly staged nulls are preserved. Only the key and
    the columns to fill are read from the target.
    """
    fill_columns = [
        name
        for name in columns_except(target, key)
        if name in partially_missing or name not in df.columns
    ]
    if not fill_columns:
        return df.select(quote_columns(target.columns))
    target_values = target.select(
        *quote_columns(key), struct(*quote_columns(fill_columns)).alias("_stored")
    )

    def resolve_column(name: str) -> Column | str:
        if name not in fill_columns:
            return quote_column(name)
        fill_expr = col("_stored")[name]
        if name in df.columns:
            fill_expr = when(
                array_contains(MISSING_COLUMNS, name), fill_expr
            ).otherwise(col(quote_column(name)))
        return fill_expr.alias(name)

    return df.join(target_values, list(key), "left").select(
        [resolve_column(name) for name in target.columns]
    )


def flag_outdated(
    df: DataFrame, target: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Add an ``OUTDATED`` flag, true where the target's ``version_column`` is strictly greater. Nulls sort lowest."""
    column = quote_column(version_column)
    target_versions = target.filter(f"{column} IS NOT NULL").selectExpr(
        *quote_columns(key), f"{column} AS _stored"
    )
    outdated_sql = f"_stored IS NOT NULL AND ({column} IS NULL OR _stored > {column}) AS {OUTDATED}"
    return df.join(target_versions, list(key), "left").selectExpr(
        *quote_columns(df.columns), outdated_sql
    )


def join_source_and_target(
    source: DataFrame, target: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, packing each side's non-key columns into ``_source`` and ``_target`` structs.

    A struct is null if that side has no row for the key. ``_same`` is true when the structs are equal,
    using a null-safe comparison that ignores map entry order.
    """
    value_columns = quote_columns(columns_except(source, key))
    joined_df = source.select(
        *quote_columns(key), struct(*value_columns).alias("_source")
    ).join(
        target.select(*quote_columns(key), struct(*value_columns).alias("_target")),
        list(key),
        how,
    )
    left, right = (
        to_comparable(col(side), joined_df.schema[side].dataType)
        for side in ("_source", "_target")
    )
    return joined_df.withColumn("_same", left.eqNullSafe(right))


def compute_change_set(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that make ``target`` match ``source``, as key, ``ACTION`` and values."""
    action = f"CASE WHEN _target IS NULL THEN '{INSERT}' WHEN _source IS NULL THEN '{DELETE}' ELSE '{UPDATE}' END"
    changed_df = join_source_and_target(source, target, key, "full").filter("NOT _same")
    return changed_df.selectExpr(
        *quote_columns(key), f"{action} AS {ACTION}", "_source.*"
    )


def undo_log(df: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes that roll back an upsert of ``df``: delete inserted keys and restore updated rows."""
    action = f"if(_target IS NULL, '{DELETE}', '{RESTORE}')"
    changed_df = join_source_and_target(
        fill_from_target(df, target, key), target, key, "left"
    ).filter("NOT _same")
    return changed_df.selectExpr(
        *quote_columns(key), f"{action} AS {ACTION}", "_target.*"
    )
