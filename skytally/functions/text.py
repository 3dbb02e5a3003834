"""String matching and formatting. Matching is case-sensitive and searches the entire string."""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column


def contains_any(text: ColumnOrName, keywords: Collection[str]) -> Column:
    """Check whether the text contains any keyword. Keywords are literals, not patterns."""
    return reduce(
        or_, (as_column(text).contains(word) for word in keywords), F.lit(False)
    )


def last_keyword(text: ColumnOrName, keywords: Collection[str]) -> Column:
    """Return the keyword that starts last in the text (longest on ties), or null if none match."""
    pattern = "|".join(
        re.escape(word) for word in sorted(keywords, key=len, reverse=True)
    )
    keyword = F.regexp_replace(text, rf"(?s)\A.*({pattern}).*\z", "$1")
    return F.when(contains_any(text, keywords), keyword)


def world_part(timezone: ColumnOrName) -> Column:
    """Extract a time zone's first non-empty segment (``Asia`` for ``Asia/Omsk``); null if none."""
    return F.regexp_substr(timezone, F.lit("[^/]+"))


def route_label(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Build a route label such as ``AAQ - SVO``, or null if either input is null."""
    return F.concat(origin, F.lit(" - "), destination)
