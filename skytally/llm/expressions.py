"""Array and regex column expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOTALS_BLOCK_SIZE = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so sums are built in small blocks, each from its own offset.
    """

    def accumulate(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_TOTALS_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _TOTALS_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(F.lit(0), block_sums), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    accumulate(offset, block), 2, _TOTALS_BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``value`` and ``end`` (in code points).

    The pattern must not match an empty string. A null text has no matches.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            running_totals(lengths),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)
