"""Wall-clock arithmetic on timezone-naive (``timestamp_ntz``) values.

``date_format``, ``timestampdiff`` and ``unix_micros`` all use the session time zone, which would
put the duration of a visit spanning a DST transition off by an hour. These helpers do not depend
on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, lit, month, substring, year

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed, fractional minutes, or null if either is null."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def sum_micros(micros: Column) -> Column:
    """Sum durations as decimals, since a ``bigint`` sum would overflow at a few billion hours."""
    return F.sum(micros.cast("decimal(18,0)"))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(timestamp: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years on the ``as_of`` date, negative if it precedes ``birth_date``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)

    return floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000)
