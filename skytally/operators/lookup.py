"""Key lookups that use predicate pushdown to avoid a full scan of a large table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KEYS = 100_000
MAX_RANGES = 32


def look_up(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows matching ``keys_df``, a column of distinct integers that is cheap to read twice.

    Up to ``MAX_KEYS`` keys are covered by a few range predicates, which are pushed down to the file
    scan. If the files are sorted by the key, only row groups and pages in those ranges are read.
    Larger key sets fall back to a plain semi join.
    """
    (key_col,) = keys_df.columns
    sorted_keys = sorted(keys_df.limit(MAX_KEYS + 1).toArrow()[key_col].to_pylist())
    if len(sorted_keys) > MAX_KEYS:
        return df.join(keys_df, key_col, "left_semi")
    in_any_range = reduce(
        or_,
        (F.col(key_col).between(*bounds) for bounds in _covering_ranges(sorted_keys)),
        F.lit(False),
    )
    return df.filter(in_any_range).join(F.broadcast(keys_df), key_col, "left_semi")


def _covering_ranges(keys: list[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover the sorted keys, splitting at the widest gaps."""
    if not keys:
        return []
    indices_by_gap = sorted(range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i])
    boundaries = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(keys)]
    return [
        (keys[start], keys[stop - 1]) for start, stop in zip(boundaries, boundaries[1:])
    ]
