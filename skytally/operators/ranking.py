"""Top-k and frequency rankings. Callers must end ``order_by`` with a tiebreaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``position``.

    When filtering directly on a row number with ``k`` up to 1,000, Spark keeps only each task's top
    rows before the shuffle, so a skewed group costs no more than a small one.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each value of a column, most frequent first, with nulls last in a tie."""
    counts = df.groupBy(column).agg(F.count("*").alias(count_col))
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(column))
