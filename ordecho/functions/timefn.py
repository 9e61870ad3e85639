"""Date and time expressions.  All day boundaries are UTC midnights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day`` (folded into scan filters)."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def day_bounds(first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """00:00 UTC of ``first`` and of the day after ``last`` (a half-open span)."""
    return utc_midnight(first), utc_midnight(last + dt.timedelta(days=1))


def day_start(day_col: Column) -> Column:
    """Timestamp of 00:00 UTC on a date column (session zone is UTC)."""
    return day_col.cast("timestamp")


def rounded_gap_days(ts: Column, prev: Column) -> Column:
    """Elapsed time from ``prev`` to ``ts`` in days, rounded half up.

    Integer microsecond arithmetic, so 30.5 days becomes 31 exactly and the
    result agrees across engines; NULL when either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", prev, ts)
    return F.floor((micros + F.lit(MICROS_PER_DAY // 2)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_days(ts: Column, prev: Column) -> Column:
    """Unrounded elapsed days (seconds / 86400) as a double."""
    return F.timestamp_diff("MICROSECOND", prev, ts).cast("double") / F.lit(float(MICROS_PER_DAY))


def lookback_filter(ts: str, first: dt.date, last: dt.date, days: int) -> Column:
    """Rows inside the lookback of any date in [first, last], both ends exclusive.

    A date D covers ``D - days 00:00 < ts < D + 1 day 00:00``; the literals are
    pushed down to the Parquet scan.
    """
    lo = utc_midnight(first - dt.timedelta(days=days))
    hi = utc_midnight(last + dt.timedelta(days=1))
    return (F.col(ts) > lo) & (F.col(ts) < hi)


def covered_report_dates(ts: Column, first: dt.date, last: dt.date, days: int) -> Column:
    """Array of report dates in [first, last] whose lookback contains ``ts``.

    A row at time t is in the window of D for D from date(t) to date(t)+days,
    except that a row exactly at midnight is outside the window of
    date(t)+days.  The array is NULL when no date of the range covers t.
    """
    day = F.to_date(ts)
    return dates_covering_day(day, ts == day.cast("timestamp"), first, last, days)


def dates_covering_day(day: Column, at_midnight: Column, first: dt.date, last: dt.date,
                       days: int) -> Column:
    """Like :func:`covered_report_dates` for a row known by its UTC date and
    whether it lies exactly at midnight (lets callers pre-aggregate by day)."""
    lo = F.greatest(day, F.lit(first))
    hi = F.least(F.date_add(day, F.when(at_midnight, days - 1).otherwise(days)), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi))


def in_lookback(ts: Column, report_date: Column, days: int) -> Column:
    """``ts`` lies in the lookback window of ``report_date``."""
    return (ts > day_start(F.date_sub(report_date, days))) & (
        ts < day_start(F.date_add(report_date, 1)))


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """All dates from ``first`` to ``last`` inclusive."""
    if last < first:
        return []
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
