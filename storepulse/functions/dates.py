"""Date helpers: inclusive ranges, month starts, week starts and date series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | None

# Bounds used in SQL text when a range is open on one side.
SQL_MIN_DATE = "0001-01-01"
SQL_MAX_DATE = "9999-12-31"


def to_date(value: DateLike) -> dt.date | None:
    """Accept a date, a datetime or ISO text ('2021-01-31' or '2021-01-31 12:00:00')."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("T", " ")
    return dt.date.fromisoformat(text[:10])


def in_range(col: Column, start: DateLike = None, end: DateLike = None) -> Column:
    """``start <= col <= end`` with either bound dropped when None; null dates never match."""
    cond = col.isNotNull()
    lo, hi = to_date(start), to_date(end)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond


def month_start(col: Column) -> Column:
    """First day of the calendar month of a date column."""
    return F.trunc(col, "month")


def first_of_month(day: DateLike) -> dt.date:
    d = to_date(day)
    return d.replace(day=1)


def next_month(day: DateLike) -> dt.date:
    d = first_of_month(day)
    return (d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1))


def week_start(col: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", col).cast("date")
