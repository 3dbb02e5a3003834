"""Join helpers for null handling and size-aware broadcasting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: the maximum number of rows to broadcast, assuming a few short columns.
BROADCAST_ROWS_SETTING = "spark.skytally.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint only if it is within the broadcast row limit.

    Spark estimates a filtered table at its unfiltered size, and has already shuffled the other side
    of the join by the time it has runtime statistics. Counting the narrow side is far cheaper.
    """
    return F.broadcast(df) if _is_broadcastable(df) else df


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast; otherwise return all rows.

    Use before work whose output a later join filters anyway. Broadcast keys filter rows in the scan
    stage. A larger key set would require a shuffle and put all of a hot key's rows in one task.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if _is_broadcastable(keys_df)
        else df
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= get_broadcast_row_limit(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``keys_df``, which must be distinct."""
    flagged_keys = keys_df.withColumn(flag_col, F.lit(True))
    return df.join(flagged_keys, keys_df.columns, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def where_not_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter with SQL ``NOT IN`` semantics against a single-column DataFrame.

    A null in ``values_df`` removes every row, and a null in ``column`` is kept only if
    ``values_df`` is empty. Spark always broadcasts the values, so take them from a fixed-size table.
    """
    return df.filter(~F.col(column).isin(values_df))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)
