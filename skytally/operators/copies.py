"""Row deduplication and replication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import (
    has_skewed_key,
    get_shuffle_partitions,
    get_slice_rows,
)

COPIES_PER_CHUNK = 100_000


def deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order_by``. Use only when groups are known to be small.

    The result is partitioned by ``keys`` and sorted, so a downstream join or window on them needs
    no additional shuffle or sort.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    # Compare column by column, because a struct of them would be shuffled along with each row.
    is_duplicate = F.lag(F.lit(True), default=False).over(window)
    for name in order_by:
        is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return (
        df.withColumn("_is_copy", is_duplicate)
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    chunk: int = COPIES_PER_CHUNK,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows with large counts are first split into chunks, which are hash-partitioned across the
    cluster by chunk offset and the ``spread_by`` columns (all columns by default).
    """
    offset_col = f"_{count_col}_start"
    copy_col = f"_{count_col}_copy"
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk))
    num_copies = F.least(F.col(count_col) - F.col(offset_col), F.lit(chunk)).cast("int")
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(offset_col, F.explode(offsets))
        .repartition(
            get_shuffle_partitions(df.sparkSession),
            *(spread_by or df.columns),
            offset_col,
        )
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(True), num_copies)))
        .drop(count_col, offset_col, copy_col)
    )


def enrich_with_duplicate_skew(
    df: DataFrame, keys: Sequence[str], enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``enrich`` to ``df``, handling skew caused by duplicate rows.

    ``enrich`` may join and filter, but must process each row independently and keep its columns.
    Duplicates compress so well that adaptive query execution, which measures bytes, leaves them in
    one task. If ``keys`` are skewed, duplicates are collapsed into one row, enriched, and then
    replicated across the cluster.
    """
    if not has_skewed_key(df, keys):
        return enrich(df)
    deduplicated_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(
        enrich(deduplicated_df),
        "_copies",
        get_slice_rows(df.sparkSession),
        spread_by=keys,
    )
