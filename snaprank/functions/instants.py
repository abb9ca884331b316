"""Column functions for the ISO-8601 `Date` strings that name a snapshot instant.

All results are independent of the session time zone: the accepted strings end in `Z`, so
the instant is UTC and its calendar day is the first ten characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a Date string: yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 9
# digits, then Z.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

_MICROS_PER_DAY = 86_400_000_000


def date_shape_ok(date: Column) -> Column:
    """True when the string has the accepted Date shape (null stays null)."""
    return date.rlike(DATE_PATTERN)


def parse_instant(date: Column) -> Column:
    """Instant named by a Date string, cut to whole microseconds; null if it is not one.

    Only strings of the accepted shape are parsed, so offsets and date-only strings give
    null, and so do impossible calendar values such as February 30th.
    """
    return F.when(date_shape_ok(date), date.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_string_day(date: Column) -> Column:
    """UTC day of an accepted Date string: its first ten characters."""
    return F.substring(date, 1, 10).cast("date")
