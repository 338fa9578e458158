"""Date and period expressions.

Filters are written as plain timestamp ranges so that Catalyst can push them into the
Parquet scan (``PushedFilters``); ``to_date(ts) BETWEEN a AND b`` is equivalent but does not
reach the reader.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.model import Period


def ts_lit(value: date | datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone), midnight for a date."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_lit(value: date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def on_dates(ts: Column | str, start: date, end: date) -> Column:
    """Calendar date of ``ts`` lies in [start, end]; 23:59:59 on ``end`` is inside, null is out."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_lit(start)) & (ts < ts_lit(end + timedelta(days=1)))


def in_period(ts: Column | str, period: Period) -> Column:
    return on_dates(ts, period.start, period.end)


def since(ts: Column | str, floor: date) -> Column:
    """Calendar date of ``ts`` is on or after ``floor``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts >= ts_lit(floor)


def before(ts: Column | str, limit: datetime | date) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts < ts_lit(limit)


def event_date(ts: Column | str) -> Column:
    return F.to_date(ts)


def month_start(ts: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_key(ts: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    d = F.to_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def month_key_of_index(idx: Column) -> Column:
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.date_format(F.make_date(year, month, F.lit(1)), "yyyy-MM")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (negative if end is earlier)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


def seconds_between(a: Column, b: Column) -> Column:
    """Absolute difference in whole seconds, rounded down."""
    return F.floor(F.abs(micros_between(a, b)) / F.lit(1_000_000)).cast("bigint")
