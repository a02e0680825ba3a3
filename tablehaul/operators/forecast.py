"""Forecasts of the number of rows created during a migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablehaul.functions.rows import quote_columns
from tablehaul.storage.scratch import materialize_with_stats


def linear_forecast(
    monthly_counts: DataFrame,
    group_by: Sequence[str],
    lookback: int = 24,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each group's ``row_count`` per ``month`` using least-squares linear regression.

    The latest month across all groups is assumed to be incomplete. The model is fitted to the ``lookback``
    months before it and predicts the ``horizon`` months after it. Returns the grouping columns, ``month``,
    ``forecast_rows`` (clamped at 0), ``training_rows`` and ``fit_error``, the root mean squared error (RMSE).

    Empty months contribute nothing to the three regression sums, so the input can omit them. The sums
    are exact integers, which prevents rounding errors from dominating when residuals are small.
    """
    monthly_counts = materialize_with_stats(monthly_counts)
    with_latest_df = monthly_counts.withColumn(
        "latest", monthly_counts.agg(F.max("month")).scalar()
    )
    indexed_df = with_latest_df.selectExpr(
        *quote_columns(group_by),
        "latest",
        f"{lookback} + 12 * (year(month) - year(latest)) + month(month) - month(latest) AS place",
        "CAST(row_count AS DECIMAL(15)) AS y",
    )
    # x is twice the offset from the midpoint of the training window, so it is an integer and sums to 0.
    x = f"(2 * place - {lookback - 1})"
    xx = lookback * (lookback**2 - 1) // 3
    sums = (
        indexed_df.filter(f"place BETWEEN 0 AND {lookback - 1}")
        .groupBy(*quote_columns(group_by), "latest")
        .agg(expr("sum(y) AS y"), expr(f"sum({x} * y) AS xy"), expr("sum(y * y) AS yy"))
    )
    return sums.withColumn(
        "place", expr(f"explode(sequence({lookback + 1}, {lookback + horizon}))")
    ).selectExpr(
        *quote_columns(group_by),
        f"add_months(latest, place - {lookback}) AS month",
        f"greatest(0D, double({xx} * y + {lookback} * {x} * xy) / {lookback * xx}) AS forecast_rows",
        "bigint(y) AS training_rows",
        f"sqrt(double({lookback * xx} * yy - {xx} * y * y - {lookback} * xy * xy) / {lookback**2 * xx}) AS fit_error",
    )
