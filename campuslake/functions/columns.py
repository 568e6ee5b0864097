"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python code touches rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ticket states in the tables reflect this day: events that start before it have taken place.
STATES_AS_OF = dt.date(2025, 6, 30)

EPOCH_DAY = dt.date(1970, 1, 1)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(c) -> Column:
    """Status text compared ignoring case and trailing spaces ('confirmed ' is Confirmed)."""
    return F.lower(F.rtrim(col(c)))


def status_is(c, *values: str) -> Column:
    """True when the normalised status is one of ``values``; NULL status gives NULL."""
    return normalized_status(c).isin([v.lower() for v in values])


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both wall-clock times).

    Both times are truncated to the minute and subtracted, so 10:00:59 to
    10:01:00 is 1 and an end before the start gives a negative number.  Only
    the date, hour and minute fields are used, which keeps the value
    independent of the session time zone and of daylight-saving changes.
    """
    s, e = col(start), col(end)
    days = F.datediff(F.to_date(e), F.to_date(s))
    return (days * 1440 + (F.hour(e) - F.hour(s)) * 60 + (F.minute(e) - F.minute(s))).cast("int")


def hours_since_epoch(ts) -> Column:
    """Whole hours from 1970-01-01 00:00 to a wall-clock time, from its fields only."""
    t = col(ts)
    return F.datediff(F.to_date(t), F.lit(EPOCH_DAY)).cast("long") * 24 + F.hour(t)


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(col(c), "UTF-16LE")) / 2).cast("int")


def utf8_length(c) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(col(c))


def fits_decimal(c, precision: int, scale: int) -> Column:
    """True when a non-null value converts to decimal(precision, scale).

    The value is rounded half away from zero to ``scale`` digits first, so 1.005
    fits decimal(5,2) as 1.01 while 1000.00 does not.  Text that is not a
    number does not fit.
    """
    return col(c).try_cast(T.DecimalType(precision, scale)).isNotNull()


def truncated_average(total, count) -> Column:
    """Integer mean truncated toward zero (4.5 gives 4, -4.5 gives -4); NULL when count is 0."""
    t, n = col(total).cast("long"), col(count).cast("long")
    # remainder takes the sign of the dividend, so t - t % n is the product of n
    # and the quotient truncated toward zero; the division below is then exact
    return F.when(n > 0, ((t - t % n) / n).cast("long")).cast("int")


def normalized_email(c) -> Column:
    """Email with surrounding white space removed and lower-cased (Unicode-aware)."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def is_past_event(start_col, as_of: dt.date = STATES_AS_OF) -> Column:
    """An event has taken place when it starts before midnight of ``as_of``."""
    return col(start_col) < F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
