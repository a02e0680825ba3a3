"""Planning date slices of a manageable size and auditing manually defined slices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    count,
    date_from_unix_date,
    element_at,
    expr,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from tablehaul.frames import create_small_df
from tablehaul.functions.periods import epoch_micros_sql, to_utc_date
from tablehaul.functions.rows import quote_column
from tablehaul.operators.selection import condition
from tablehaul.storage.scratch import materialize

_RANGES_SCHEMA = "first int, last int, depth int, row_count bigint"


def audit_slice_coverage(
    df: DataFrame, filters: Sequence[str], time_column: str
) -> DataFrame:
    """Group rows by the filters they match to reveal gaps and overlaps between slices.

    Returns ``matched`` (comma-separated, 1-based filter numbers), ``undated``, ``verdict`` (missed, once
    or repeated), ``row_count``, and the group's ``first_time`` and ``last_time``.
    """
    matched_filters = array_compact(
        array(
            *(
                when(condition(filter_sql), str(n))
                for n, filter_sql in enumerate(filters, 1)
            )
        )
    )
    matches_df = df.select(
        matched_filters.alias("passed"), col(quote_column(time_column)).alias("at")
    )
    coverage_df = matches_df.groupBy("passed", isnull("at").alias("undated")).agg(
        count("*").alias("row_count"),
        F.min("at").alias("first_time"),
        F.max("at").alias("last_time"),
    )
    verdict_sql = "CASE size(passed) WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict"
    matched_sql = "array_join(passed, ',') AS matched"
    return coverage_df.selectExpr(
        matched_sql, "undated", verdict_sql, "row_count", "first_time", "last_time"
    )


def bisect_dates(df: DataFrame, time_column: str, parts: int) -> DataFrame:
    """Bisect the UTC date range until each range is one day or has at most 1/``parts`` of the dated rows.

    Returns ``first_day`` and ``last_day`` (both inclusive), ``depth``, ``row_count`` and ``oversize``.

    A range's midpoint does not depend on the data, so every day's enclosing ranges are computed up front.
    A single aggregation then counts both halves of every range, with no need to iterate level by level.
    """
    dated_df = df.filter(f"{quote_column(time_column)} IS NOT NULL")
    daily_counts = materialize(
        dated_df.groupBy(
            unix_date(to_utc_date(quote_column(time_column))).alias("day")
        ).count()
    )
    first_day, last_day, total_rows = daily_counts.agg(
        F.min("day"), F.max("day"), F.sum("count")
    ).first()
    is_oversize = col("row_count") * parts > (total_rows or 0)
    should_split = is_oversize & expr("first < last")

    if total_rows is None or first_day == last_day or parts == 1:
        leaf_ranges = create_small_df(
            df.sparkSession,
            [(first_day, last_day, 0, total_rows)] if total_rows else [],
            _RANGES_SCHEMA,
        )
    else:
        split_sql = """inline(array(
            struct(first, middle - 1 AS last, depth + 1 AS depth, early_rows AS row_count),
            struct(middle AS first, last, depth + 1 AS depth, row_count - early_rows AS row_count)))"""
        leaf_ranges = (
            daily_counts.select(
                "*",
                posexplode(_enclosing_ranges(first_day, last_day)).alias(
                    "depth", "range"
                ),
            )
            .select(
                "day",
                "count",
                "depth",
                "range.*",
                _range_midpoint(col("range")).alias("middle"),
            )
            .groupBy("depth", "first", "middle", "last")
            .agg(
                F.sum("count").alias("row_count"),
                expr("sum(if(day < middle, count, 0)) AS early_rows"),
            )
            .filter(should_split)
            .selectExpr(split_sql)
            .filter(~should_split)
        )
    bounds = [
        date_from_unix_date(bound).alias(f"{bound}_day") for bound in ("first", "last")
    ]
    return leaf_ranges.select(
        *bounds, "depth", "row_count", is_oversize.alias("oversize")
    )


def _range_midpoint(day_range: Column) -> Column:
    """Return the first day of the range's second half."""
    return day_range["first"] + shiftright(
        day_range["last"] - day_range["first"] + 1, 1
    )


def _enclosing_ranges(first_day: int, last_day: int) -> Column:
    """Return the range containing ``day`` at each depth, from the full range down to the day itself."""

    def make_range(start: Column, end: Column) -> Column:
        return struct(start.alias("first"), end.alias("last"))

    def append_child_range(path: Column, _depth: Column) -> Column:
        parent = element_at(path, -1)
        midpoint = _range_midpoint(parent)
        child = when(
            col("day") < midpoint, make_range(parent["first"], midpoint - 1)
        ).otherwise(make_range(midpoint, parent["last"]))
        return concat(path, array(child))

    root_path = array(make_range(lit(first_day), lit(last_day))).cast(
        "array<struct<first:int,last:int>>"
    )
    return aggregate(
        sequence(lit(1), lit((last_day - first_day).bit_length())),
        root_path,
        append_child_range,
    )


def estimate_slice_bounds(
    df: DataFrame, time_column: str, slices: int, accuracy: int = 5000
) -> DataFrame:
    """Estimate the timestamps that split the dated rows into equally sized slices.

    Returns ``cut_no``, ``cut_at`` and ``dated_rows``. Each boundary is a timestamp present in the data,
    with a relative rank error of at most 1/``accuracy``.
    """
    micros_df = df.selectExpr(
        f"{epoch_micros_sql(quote_column(time_column), df.schema[time_column].dataType)} AS micros"
    ).dropna()
    quantiles = [index / slices for index in range(1, slices)]
    bounds, total_rows = micros_df.agg(
        percentile_approx("micros", quantiles, accuracy), count("*")
    ).first()
    bounds = bounds or []
    if any(abs(bound) >= 2**53 for bound in bounds):
        # percentile_approx uses doubles, which lose microsecond precision centuries away from the epoch.
        bounds = micros_df.selectExpr(
            *(
                f"max(micros) FILTER (WHERE double(micros) <= {bound}D)"
                for bound in bounds
            )
        ).first()
    bounds_df = create_small_df(
        df.sparkSession, enumerate(bounds, 1), "cut_no int, micros bigint"
    )
    return bounds_df.selectExpr(
        "cut_no", "timestamp_micros(micros) AS cut_at", f"{total_rows}L AS dated_rows"
    )
