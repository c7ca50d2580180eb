"""Date parsing and formatting expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first payload dates: one or two digit day and month, four digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_nav_date(c) -> Column:
    """``d-M-yyyy`` text to a date; NULL unless it names a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d-M-yyyy"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it names a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date(c) -> Column:
    """A date formatted as year-month-day text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))


def date_lit(value) -> Column:
    """A date literal from a ``date``, ISO text, or ``None`` for today."""
    if value is None:
        return F.current_date()
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def lookback_cutoff(as_of, days: int) -> Column:
    """``as_of`` minus ``days`` calendar days (the start of a trailing window)."""
    return F.date_sub(date_lit(as_of), days)


def weekdays_between(start, end) -> Column:
    """Monday-to-Friday days in the closed range [start, end] (0 when end < start).

    Counted by arithmetic over whole weeks plus the remainder from a Monday
    anchor, so no calendar rows are generated.
    """
    monday = F.lit(dt.date(1970, 1, 5))

    def upto(day_index):
        # weekdays in [monday, monday + day_index], floor arithmetic so that
        # indexes before the anchor also work
        weeks = F.floor((day_index + 1) / 7)
        rem = (day_index + 1) - weeks * 7
        return weeks * 5 + F.least(rem, F.lit(5))

    s = F.datediff(_col(start), monday)
    e = F.datediff(_col(end), monday)
    n = upto(e) - upto(s - 1)
    return F.when(_col(end) >= _col(start), n).otherwise(F.lit(0)).cast("long")
