"""Shared test helpers, including assertions that compare Spark results with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _normalize_value(value: object, digits: int) -> object:
    """Return a hashable representation in which NaN equals NaN and 0.0 differs from -0.0."""
    if isinstance(value, float):
        return (
            f"{round(value, digits):.{digits}g}"
            if math.isfinite(value) and digits < 17
            else repr(value)
        )
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item, digits)) for name, item in value.items()
        )
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item, digits) for item in value)
    return value


def row_multiset(table: pa.Table | DataFrame, digits: int = 17) -> Counter:
    """Return the rows as a multiset, with timestamps as microseconds and floats rounded to ``digits`` digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return Counter(
        _normalize_value(row, digits)
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    if pa.types.is_struct(data_type):
        return str({field.name: _type_name(field.type) for field in data_type})
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, digits: int = 17
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = row_multiset(actual, digits)
    expected_rows = row_multiset(expected, digits)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, digits: int = 17
) -> None:
    assert_same(actual, connect_duckdb(data_dir).sql(sql).to_arrow_table(), digits)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples sorted by ``repr``, with timezone-aware timestamps in UTC."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def local_path(uri: object) -> Path:
    return Path(str(uri).removeprefix("file:"))


def snapshot_files(folder: object) -> dict[Path, tuple[int, int]]:
    """Return each file's size and modification time, for asserting that a step left it unchanged."""
    files = [path for path in local_path(folder).rglob("*") if path.is_file()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
