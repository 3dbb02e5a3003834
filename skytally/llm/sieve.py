"""Selective joins between wide rows, such as texts, and a narrow table of join keys.

Small key sets are broadcast. Larger ones are summarized in a Bloom filter, capped at the session's
broadcast row limit, and only rows that pass the filter are shuffled for the exact join. If the keys
would saturate the filter, all rows are shuffled. Every strategy gives the same result. The keys are
read several times, so they should be materialized first.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import get_broadcast_row_limit, null_safe_join

# The Bloom filter has one row per 64-bit word. Each key sets this many bits in a single word.
_BITS_PER_KEY = 3
# Target and maximum keys per word, giving false positive rates of 1% and 50% respectively.
_ROOMY, _CROWDED = 4, 32
# Keys use far more memory than their Bloom filter, so they get only this fraction of the limit.
_MAX_BROADCAST_FRACTION = 1 / 16


def fetch_matches(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or semi join of ``df`` with ``lookup``."""
    if _fits_key_filter(lookup):
        return null_safe_join(df, F.broadcast(lookup), on, how)
    candidates, _ = split_by_key_filter(df, lookup.select(*on))
    return null_safe_join(candidates, lookup, on, how)


def drop_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match ``keys``, using a null-safe anti join."""
    if _fits_key_filter(keys):
        return null_safe_join(df, F.broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = split_by_key_filter(df, keys)
    return unmatched.union(null_safe_join(candidates, keys, keys.columns, "left_anti"))


def split_by_key_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that cannot, without shuffling it."""
    key_hash = F.xxhash64(*keys.columns)
    n_keys = max(1, keys.agg(F.approx_count_distinct(key_hash)).first()[0])
    n_words = min(math.ceil(n_keys / _ROOMY), get_broadcast_row_limit(df.sparkSession))
    # Key types must match, because equal numbers of different types hash differently.
    if n_keys > _CROWDED * n_words or df.select(keys.columns).dtypes != keys.dtypes:
        return df, df.limit(0)

    def make_bit_mask(index: int) -> Column:
        position = F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_id = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(make_bit_mask, range(_BITS_PER_KEY)))
    word_col, bits_col = (f"{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    bloom = F.broadcast(
        keys.groupBy(word_id.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    might_match = (F.col(word_col) == word_id) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_match, "left_semi"), df.join(
        bloom, might_match, "left_anti"
    )


def _fits_key_filter(keys: DataFrame) -> bool:
    return keys.count() <= _MAX_BROADCAST_FRACTION * get_broadcast_row_limit(
        keys.sparkSession
    )
