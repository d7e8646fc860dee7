"""Calendar expressions on zone-less timestamps.

Month starts are computed on the date and cast back to ``timestamp_ntz`` so
that no session time zone leaks into a value that has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start_date(ts: Column) -> Column:
    """First day of the month holding ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_start(ts: Column) -> Column:
    """First instant of the month holding ``ts``, as ``timestamp_ntz``."""
    return month_start_date(ts).cast("timestamp_ntz")


def next_month_start(ts: Column) -> Column:
    """First instant of the month after the one holding ``ts``."""
    return F.add_months(month_start_date(ts), 1).cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """Month as ``YYYY-MM``."""
    return F.date_format(ts, "yyyy-MM")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def in_half_open(ts: Column, lo, hi) -> Column:
    """``lo <= ts < hi``; ``between`` would also take ``hi``. Either bound may be None."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (ts >= ts_literal(lo))
    if hi is not None:
        cond = cond & (ts < ts_literal(hi))
    return cond


def whole_hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole hours, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)
