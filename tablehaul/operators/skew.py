"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tablehaul.functions.rows import quote_column, quote_columns
from tablehaul.input_size import can_broadcast

_SAMPLE_FRACTION = 0.02
_MAX_HOT_KEYS = 100
_SALTS_PER_TASK = 2


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. ``how`` is left, inner, left_semi or left_anti.

    The lookup table is broadcast if its input size is below the session's broadcast threshold. Otherwise a
    shuffle join is used, with hot keys salted by a hash of ``spread_by`` (columns that distinguish rows
    with the same key). Only the lookup rows for hot keys are replicated. The salt is deterministic, so a
    retried task assigns every row the same salt.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)

    # Equal values of different types hash differently, so cast both sides to df's key types before hashing.
    typed_key = (
        f"try_cast({quote_column(name)} AS {df.schema[name].dataType.simpleString()})"
        for name in on
    )
    key_hash = f"xxhash64({', '.join(typed_key)})"
    if not (salt_counts := _estimate_salt_counts(df, key_hash)):
        return df.join(lookup_df, list(on), how)
    cases = " ".join(
        f"WHEN {hash_value}L THEN {count}" for hash_value, count in salt_counts.items()
    )
    salt_count_sql = f"CASE {key_hash} {cases} ELSE 1 END"
    salted_df = df.withColumn(
        "_salt",
        expr(
            f"int(pmod(xxhash64({', '.join(quote_columns(spread_by))}), {salt_count_sql}))"
        ),
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _estimate_salt_counts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Estimate each hot key's salt count from a sample. Sampling error affects performance, not correctness."""
    sample_df = df.selectExpr(f"{key_hash} AS key_hash").sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    sample_size = key_counts.pop(None, 0)
    total_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        hash_value: math.ceil(count / sample_size * total_salts)
        for hash_value, count in key_counts.items()
    }
    return {hash_value: count for hash_value, count in salt_counts.items() if count > 1}
