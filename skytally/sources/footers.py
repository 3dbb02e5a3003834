"""Detect missing columns and type mismatches in a table's Parquet or ORC files.

Spark infers a table's schema from one file and reads columns missing from other files as null. The
two checks here, a schema merge and a sentinel scan, run on the executors and cover every file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# One sentinel per declared type, so extreme that min/max statistics almost always rule it out.
_SENTINEL_DEFAULTS = {
    "boolean": "true",
    "int": "-2147483647",
    "bigint": "-9223372036854775807",
    "double": "-1e308",
    "decimal(10,2)": "-99999999.99",
    "string": "'\U0010ffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58'",
}


def find_schemas_to_validate(
    make_reader: Callable[[], DataFrameReader], location: str, expected: StructType
) -> Iterator[StructType]:
    """Yield schemas found at ``location``. If all match ``expected``, all non-empty files do."""
    try:
        schemas = [make_reader().option("mergeSchema", "true").load(location).schema]
    except (Py4JJavaError, PySparkException) as error:
        conflicting_ddls = re.findall(r'"(STRUCT<.*>)"', str(error))
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or not conflicting_ddls:
            raise
        schemas = [StructType.fromDDL(ddl) for ddl in conflicting_ddls]
    yield from schemas
    for file in _find_files_with_sentinels(make_reader(), location, expected):
        yield make_reader().load(file).schema


def _find_files_with_sentinels(
    reader: DataFrameReader, location: str, expected: StructType
) -> Iterator[str]:
    """Read missing columns as sentinel values and return the files that contain any sentinel.

    File statistics usually let Spark skip valid files.
    """
    sentinels = {
        field: _SENTINEL_DEFAULTS[field.dataType.simpleString()] for field in expected
    }
    fields_with_defaults = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": value})
        for field, value in sentinels.items()
    ]
    has_sentinel = reduce(
        or_, (F.col(f.name) == F.expr(value) for f, value in sentinels.items())
    )
    df = (
        reader.schema(StructType(fields_with_defaults))
        .load(location)
        .filter(has_sentinel)
    )
    files = df.select("_metadata.file_path").distinct()
    return (unquote(file) for (file,) in files.toLocalIterator())
