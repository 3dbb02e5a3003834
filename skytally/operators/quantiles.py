"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordered import GroupSum, OrderedGroups, RunningSum


def build_cumulative_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative and total weights that :func:`quantile` needs to a histogram.

    ``histogram`` has one row per group and value. Spark's built-in exact percentile collects a
    group's values in one task's memory. Counting equal values first and computing the running sum
    in slices avoids that.
    """
    groups = OrderedGroups.of(histogram, keys, [value_col])
    return groups.scan(
        histogram,
        weight_so_far=RunningSum(weight_col),
        group_weight=GroupSum(weight_col),
    )


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(q * n)`` of ``n``."""
    cumulative_weight = F.col("weight_so_far")
    total_weight = F.col("group_weight")
    reaches_quantile = (cumulative_weight > 0) & (
        cumulative_weight * q.denominator >= total_weight * q.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))
