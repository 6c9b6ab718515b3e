"""Parsing of the free-text status of a feed record.

A status such as ``Landed 23:50 (11/04/2025)`` carries the actual time and,
when the actual day differs from the scheduled one, a ``d/M/yyyy`` date in
brackets. Letters are dropped, so ``At gate 14:05``, ``Dep 09:42`` and the
estimate ``Est at 16:10`` all read as a time. Cancellations, blanks and
impossible times or dates become null rather than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.timecols import clock_time_on, iso_day

ASCII_LETTERS = "[a-zA-Z]"
OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(status: Column | str) -> Column:
    """The status with ASCII letters removed and outer white space trimmed."""
    return F.regexp_replace(F.regexp_replace(_col(status), ASCII_LETTERS, ""), OUTER_SPACE, "")


def actual_time(status: Column | str, feed_date: Column | str) -> Column:
    """Actual timestamp read from a status, on the record's date unless the status names one.

    The first token of the cleaned status must be a clock time. With more
    tokens, the last one less its first and last character (the brackets)
    must be a valid ``d/M/yyyy`` date.
    """
    cleaned = clean_status(status)
    tokens = F.split(cleaned, r"\s+")
    first = F.element_at(tokens, 1)
    last = F.element_at(tokens, -1)
    named_day = F.try_to_date(last.substr(F.lit(2), F.length(last) - F.lit(2)), "d/M/yyyy")
    day = F.when(F.size(tokens) == 1, iso_day(feed_date)).otherwise(named_day)
    return F.when(cleaned.isNotNull() & (cleaned != ""), clock_time_on(day, first))


def status_shape(status: Column | str) -> Column:
    """The grammar of a status: letters kept, digits as ``9``, white space runs as one space, trimmed."""
    shaped = F.regexp_replace(F.regexp_replace(_col(status), "[0-9]", "9"), r"\s+", " ")
    return F.regexp_replace(shaped, r"^ | $", "")
