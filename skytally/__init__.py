"""Airline booking and operations analytics on PySpark.

Every job is a function ``job(spark, source, **parameters) -> DataFrame``, where ``source`` is the
location of the airline tables. See :mod:`skytally.sources.tables`.
"""

from skytally.session import build_session
from skytally.sources.tables import Catalog, Folder, Tables

__all__ = ["Catalog", "Folder", "Tables", "build_session"]
