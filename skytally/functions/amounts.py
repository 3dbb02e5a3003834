"""Monetary and ratio expressions. Monetary sums are exact; ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

MONEY_TOTAL = "decimal(20,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return to_money(F.sum(amount))


def fare_sum(fare: ColumnOrName) -> Column:
    """Sum stored fares, returning null if all are null. Optimized for the largest tables.

    Spark sums decimals of this precision as Java objects. Summing integer kopecks is equally exact,
    takes about half the time and shuffles fewer bytes. Supports up to 9e16 roubles per group.
    """
    kopecks = F.rint(as_column(fare).cast("double") * 100).cast("bigint")
    return (F.sum(kopecks) * Decimal("0.01")).cast(MONEY_TOTAL)


def zero_unless(condition: Column, value: ColumnOrName) -> Column:
    """Return ``value`` (even if null) when ``condition`` is true, otherwise 0."""
    return F.when(condition, as_column(value)).otherwise(0)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def wilson_lower_bound(
    proportion: ColumnOrName, sample_size: ColumnOrName, z: float
) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion at z-score ``z``."""
    proportion = as_column(proportion)
    correction = z * z / (2 * as_column(sample_size))
    margin = F.sqrt(
        2 * correction * proportion * (1 - proportion) + correction * correction
    )
    return F.greatest(proportion + correction - margin, F.lit(0.0)) / (
        1 + 2 * correction
    )


def fare_mean(fare: ColumnOrName) -> Column:
    """Average the non-null fares as a double, avoiding the six-digit scale of a decimal mean."""
    return ratio(fare_sum(fare), F.count(fare))
