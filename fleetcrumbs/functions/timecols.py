"""Date and time column expressions: operating dates, timestamps, clock times.

All are built-in expressions, so they stay inside whole-stage code generation
and literal bounds fold into constants that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The operating-date text before the first ':' is day (1-2 digits),
# English month abbreviation in any case, and a four-digit year.
_OPD_SHAPE = r"^[0-9]{1,2}[A-Za-z]{3}[0-9]{4}$"
_OPD_PATTERN = "dMMMyyyy"


def operating_date(opd_text: Column) -> Column:
    """Parse ``09JAN2023:00:00:00`` style text into a date.

    Null when the text is null, has no ':', or the part before the first ':'
    is not a real date in the shape above.
    """
    head = F.substring_index(opd_text, ":", 1)
    parsed = F.call_function("try_to_date", head, F.lit(_OPD_PATTERN))
    return F.when(opd_text.contains(":") & head.rlike(_OPD_SHAPE), parsed)


def event_timestamp(op_date: Column, act_time: Column) -> Column:
    """Midnight of ``op_date`` plus ``act_time`` seconds, as zone-less local time.

    Values past 86,400 roll into the next day and negative ones into the
    previous day; an out-of-range sum gives null rather than an error.
    """
    seconds = F.call_function("try_multiply", F.expr("INTERVAL '1' SECOND"), act_time)
    return F.call_function("try_add", op_date.cast("timestamp_ntz"), seconds)


def epoch_seconds(op_date: Column, act_time: Column) -> Column:
    """Whole seconds since 1970-01-01 of ``event_timestamp``, as a long."""
    return F.unix_date(op_date).cast("bigint") * F.lit(86400) + act_time


def service_day(ts: Column) -> Column:
    """``Saturday``, ``Sunday`` or ``Weekday`` by the weekday of ``ts``; null for null."""
    dow = F.dayofweek(ts)
    return (F.when(dow == 7, F.lit("Saturday"))
            .when(dow == 1, F.lit("Sunday"))
            .when(dow.isNotNull(), F.lit("Weekday")))


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal; dates mean their midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def clock_micros(ts: Column) -> Column:
    """Time of day of ``ts`` in microseconds: ``ts`` minus midnight of its own date."""
    minutes = F.hour(ts).cast("bigint") * 60 + F.minute(ts).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def clock_value(value: dt.time | str) -> int:
    """A clock time as microseconds after midnight."""
    t = value if isinstance(value, dt.time) else dt.time.fromisoformat(str(value))
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def clock_between(ts: Column, start: dt.time | str, end: dt.time | str,
                  end_inclusive: bool = True) -> Column:
    """Clock time of ``ts`` in ``[start, end]``, or ``[start, end)`` when strict."""
    micros = clock_micros(ts)
    lo, hi = clock_value(start), clock_value(end)
    upper = (micros <= F.lit(hi)) if end_inclusive else (micros < F.lit(hi))
    return (micros >= F.lit(lo)) & upper


def date_in_range(ts: Column, first: dt.date | str, last: dt.date | str | None) -> Column:
    """Calendar date of ``ts`` in ``[first, last]`` (open-ended when ``last`` is None).

    Written as a half-open range on ``ts`` itself so it reaches the Parquet
    scan as a pushed filter.
    """
    lo = ntz_literal(as_date(first))
    cond = ts >= lo
    if last is not None:
        hi = ntz_literal(as_date(last) + dt.timedelta(days=1))
        cond = cond & (ts < hi)
    return cond


def date_in_list(ts: Column, days: Iterable[dt.date | str]) -> Column:
    """Calendar date of ``ts`` is one of ``days``: an OR of one-day ranges."""
    cond = None
    for day in days:
        one = date_in_range(ts, day, day)
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
