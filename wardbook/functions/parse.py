"""Strict parsers for intake text.

Intake values arrive as text. These expressions accept exactly the documented
forms and give null for anything else, so a bad value never raises inside a
task and never slips through as a guess (Spark's lenient casts accept words
such as ``NaN`` or ``Infinity``; the patterns here do not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A zero-padded date, optionally with a time of day: YYYY-MM-DD[ HH:MM[:SS]].
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"

# A loose date as typed into a filter: year-month-day, month and day one or two digits.
LOOSE_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_decimal_text(c: Column) -> Column:
    """DOUBLE for decimal text such as ``-12.5``, ``1.2e4`` or ``.5``; null otherwise.

    Numbers too large for a DOUBLE, such as ``1e400``, are null as well.
    """
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_datetime_text(c: Column) -> Column:
    """Seconds since 1970-01-01 00:00 (wall clock, no zone) for ``YYYY-MM-DD[ HH:MM[:SS]]``; null otherwise.

    Impossible calendar days (``2022-02-30``) and times (``24:00``) are null. No
    time of day means midnight. Working in plain seconds keeps elapsed time
    simple arithmetic, independent of the session time zone; :func:`day_of`
    gives back the calendar day.
    """
    shaped = c.rlike(DATETIME_PATTERN)
    # The pattern fixed the shape, so a plain date cast only has to reject
    # impossible calendar days; it is much cheaper than a formatter.
    day = F.substring(c, 1, 10).try_cast("date")
    has_time = F.length(c) > 10
    hh = F.substring(c, 12, 2).try_cast("int")
    mi = F.substring(c, 15, 2).try_cast("int")
    ss = F.when(F.length(c) > 16, F.substring(c, 18, 2).try_cast("int")).otherwise(F.lit(0))
    time_ok = ~has_time | ((hh <= 23) & (mi <= 59) & (ss <= 59))
    secs_of_day = F.when(has_time, hh * 3600 + mi * 60 + ss).otherwise(F.lit(0))
    epoch = F.unix_date(day).cast("bigint") * 86400 + secs_of_day
    return F.when(shaped & time_ok, epoch)


def day_of(epoch_seconds: Column) -> Column:
    """Calendar day of a wall-clock seconds value from :func:`parse_datetime_text`."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def parse_loose_date(c: Column) -> Column:
    """DATE for ``YYYY-M-D`` with one- or two-digit month and day on a real calendar day."""
    y = F.regexp_extract(c, LOOSE_DATE_PATTERN, 1)
    m = F.regexp_extract(c, LOOSE_DATE_PATTERN, 2)
    d = F.regexp_extract(c, LOOSE_DATE_PATTERN, 3)
    padded = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(LOOSE_DATE_PATTERN), F.try_to_date(padded, "yyyy-MM-dd"))
