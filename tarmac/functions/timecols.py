"""Column expressions over wall-clock timestamps.

All of them are native Spark expressions, so they stay inside whole-stage
code generation. Minutes are signed doubles with microsecond precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock time token: hour 0-23 with one or two digits, minute with two.
CLOCK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed minutes from ``earlier`` to ``later``; null when either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier) if isinstance(earlier, str) else earlier,
                            F.col(later) if isinstance(later, str) else later) / F.lit(60_000_000.0)


def add_minutes(ts: Column | str, minutes: Column | str | float) -> Column:
    """``ts`` plus a (possibly fractional) number of minutes, keeping the NTZ type."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    mins = F.col(minutes) if isinstance(minutes, str) else (minutes if isinstance(minutes, Column) else F.lit(minutes))
    return F.timestamp_add("MICROSECOND", (mins * F.lit(60_000_000)).cast("long"), ts)


def weekday_monday_first(ts: Column | str) -> Column:
    """Day of week with Monday 1 and Sunday 7."""
    return F.weekday(ts) + F.lit(1)


def weekday_sunday_first(ts: Column | str) -> Column:
    """Day of week with Sunday 1 and Saturday 7."""
    return F.dayofweek(ts)


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_sub(day, F.weekday(day))


def clock_time_on(day: Column, token: Column) -> Column:
    """Combine a date with an ``H:mm``/``HH:mm`` token; null when the token is not a clock time."""
    valid = token.rlike(CLOCK_TIME_PATTERN)
    hour = F.regexp_extract(token, CLOCK_TIME_PATTERN, 1).cast("int")
    minute = F.regexp_extract(token, CLOCK_TIME_PATTERN, 2).cast("int")
    return F.when(valid & day.isNotNull(),
                  F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                           hour, minute, F.lit(0)))


def iso_day(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; null when it does not parse."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, "yyyy-MM-dd")
