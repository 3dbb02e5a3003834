"""Forward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordered import NextValue, OrderedGroups


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    take: str,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Add ``take`` from the first ``right`` row at or after each ``left`` row, or null if none.

    Rows match on equal, non-null ``on`` columns and are ordered by ``at``. Ties in ``right``
    resolve to the smallest ``take``, and ``row_key`` is the tiebreaker for ``left``. Both sides are
    unioned into one sorted sequence, which avoids generating candidate pairs.
    """
    deduplicated_right = (
        right.dropna(subset=[*on, at]).groupBy(*on, at).agg(F.min(take).alias(take))
    )
    combined_df = left.withColumn("_is_offer", F.lit(False)).unionByName(
        deduplicated_right.withColumn("_is_offer", F.lit(True)),
        allowMissingColumns=True,
    )
    ordered_groups = OrderedGroups.of(combined_df, on, [at, "_is_offer", *row_key])
    return (
        ordered_groups.scan(combined_df, **{take: NextValue(take)})
        .filter(~F.col("_is_offer"))
        .select(*left.columns, F.when(F.col(at).isNotNull(), F.col(take)).alias(take))
    )
