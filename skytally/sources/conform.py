"""Conform data from an external database, such as a JDBC source, to the declared schemas."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import MICROSECOND, timestamp_literal
from skytally.sources.schemas import SCHEMAS, SchemaError


def conform_to_schema(
    table: str, df: DataFrame, *, zone: str = "UTC", absent: Collection[str] = ()
) -> DataFrame:
    """Return ``df`` with exactly the columns and types declared for ``table``.

    Timezone-aware timestamps are converted to local time in ``zone``, which determines a flight's
    day and month. Numeric columns are cast, and an overflow fails the job. Columns listed in
    ``absent`` are optional and filled with nulls if missing.
    """
    missing = [
        name for name in SCHEMAS[table].names if name not in (*df.columns, *absent)
    ]
    if missing:
        raise SchemaError("; ".join(f"{table}.{name} is missing" for name in missing))

    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            # Convert via epoch microseconds so the session time zone has no effect.
            utc_time = timestamp_literal("1970-01-01") + F.lit(
                MICROSECOND
            ) * F.unix_micros(name)
            df = df.withColumn(
                name, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
            )
    return df.to(SCHEMAS[table])
