"""Date, timestamp and interval expressions.

All timestamps are ``timestamp_ntz`` in a common time zone. They are never converted to zoned
timestamps, so results do not depend on the session time zone or daylight saving time.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

WINTER_MONTHS = (12, 1, 2)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DAY_MONTH_YEAR = r"\A *([0-9]{1,2})\.([0-9]{1,2})\.((?:19|[2-9][0-9])[0-9]{2}) *\z"


def timestamp_literal(value: str | date | datetime) -> Column:
    """Build a timestamp literal from a date, datetime or ISO string. Dates map to midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(time) * 12 + F.month(time)


def week_of(day: ColumnOrName) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(day, "week")


def in_months(time: ColumnOrName, months: Collection[int] = WINTER_MONTHS) -> Column:
    """Check whether a timestamp falls in one of ``months``, regardless of year."""
    return F.month(time).isin(list(months))


def in_year(time: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp is in ``year``, using a range predicate to allow data skipping."""
    return in_period(time, date(year, 1, 1), date(year + 1, 1, 1))


def in_period(time: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in the half-open range ``[start, end)``."""
    return (as_column(time) >= timestamp_literal(start)) & (
        as_column(time) < timestamp_literal(end)
    )


def between_midnights(time: ColumnOrName, start_date: str, end_date: str) -> Column:
    """Check whether a timestamp is between two day.month.year dates (both at 00:00), inclusive."""
    start, end = (
        datetime.strptime(day.strip(), "%d.%m.%Y") for day in (start_date, end_date)
    )
    return as_column(time).between(timestamp_literal(start), timestamp_literal(end))


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed interval from ``start`` to ``end``."""
    return as_column(end) - as_column(start)


def whole(unit: timedelta, interval: Column) -> Column:
    """Convert an interval to an integer number of units, truncating toward zero."""
    return F.call_function("div", interval, F.lit(unit))


def interval_to_units(unit: timedelta, interval: Column) -> Column:
    """Convert an interval to a fractional number of units."""
    return whole(MICROSECOND, interval) / (unit / MICROSECOND)


def hour_part(interval: Column) -> Column:
    """Extract the hour field of a day-time interval (-23 to 23)."""
    return F.extract(F.lit("HOUR"), interval).cast("int")


def minute_part(interval: Column) -> Column:
    """Extract the minute field of a day-time interval (-59 to 59)."""
    return F.extract(F.lit("MINUTE"), interval).cast("int")


def clock_minutes(interval: Column) -> Column:
    """Convert an interval's hour and minute fields to signed minutes: 1 day 02:05:40 gives 125."""
    return (whole(MINUTE, interval) % (DAY // MINUTE)).cast("int")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a manually entered day.month.year date, returning null if invalid or before 1900.

    Leading zeros and surrounding spaces are optional. The year must have four digits.
    """
    text = as_column(text)
    ymd_text = F.regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return F.when(text.rlike(_DAY_MONTH_YEAR), ymd_text.try_cast("date"))


def format_day(time: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd.MM.yyyy``, e.g. ``05.03.2015``."""
    return F.date_format(day_of(time), "dd.MM.yyyy")
