"""Date and time expressions.

All times are zone-less wall-clock values (``timestamp_ntz``). Literals are
built from ISO strings so that no session or process time zone is involved,
and comparisons stay constant-folded and pushable to the parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = datetime | date | str


def _iso(value: TimeLike) -> str:
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, date):
        return f"{value.isoformat()} 00:00:00"
    return value


def to_datetime(value: TimeLike) -> datetime:
    """A Python ``datetime`` for a datetime, a date (midnight) or an ISO string."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def to_date(value: TimeLike) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.fromisoformat(value).date()


def ntz(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(_iso(value)).cast("timestamp_ntz")


def day_of(col: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(col)


def week_start(col: Column | str) -> Column:
    """The Monday on or before the day of ``col``, as a date."""
    return F.trunc(F.to_date(col), "week")


def week_start_time(col: Column | str) -> Column:
    """Monday 00:00 of the calendar week of ``col``, as ``timestamp_ntz``."""
    return week_start(col).cast("timestamp_ntz")


def first_monday_on_or_after(day: TimeLike) -> date:
    d = to_date(day)
    return d + timedelta(days=(7 - d.weekday()) % 7)


def on_days(col: Column | str, first_day: TimeLike, last_day: TimeLike) -> Column:
    """``col`` falls on a day from ``first_day`` to ``last_day``, both included.

    Written as a half-open range on the raw timestamp so it is pushed to the scan.
    """
    col = F.col(col) if isinstance(col, str) else col
    end = to_date(last_day) + timedelta(days=1)
    return (col >= ntz(to_date(first_day))) & (col < ntz(end))


def between_times(col: Column | str, start: TimeLike | None, end: TimeLike | None) -> Column:
    """``start <= col <= end``; either bound may be open (``None``)."""
    col = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ntz(start))
    if end is not None:
        cond = cond & (col <= ntz(end))
    return cond


def in_trailing_window(col: Column | str, as_of: TimeLike, lookback: timedelta) -> Column:
    """``as_of - lookback < col <= as_of``."""
    col = F.col(col) if isinstance(col, str) else col
    end = to_datetime(as_of)
    return (col > ntz(end - lookback)) & (col <= ntz(end))


def strict_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` strictly: four-digit year (0001 to 9999), two-digit
    month and day, a real calendar date and nothing else (no spaces).
    Otherwise NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(
        col.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(col, "yyyy-MM-dd"),
    )


def scheduled_run(col: Column | str, first_run: TimeLike, step: timedelta) -> Column:
    """The run that picks up a change at ``col`` when runs happen at
    ``first_run + k * step`` and each covers ``(run - step, run]``.

    This is the first run at or after ``col``; it can lie before ``first_run``
    (``k < 0``) for changes older than the schedule, which callers filter out.
    """
    col = F.col(col) if isinstance(col, str) else col
    step_us = int(step.total_seconds() * 1_000_000)
    start = ntz(first_run)
    offset_us = F.timestamp_diff("MICROSECOND", start, col)
    slots = F.ceil(offset_us / F.lit(step_us)).cast("long")
    return F.timestamp_add("SECOND", slots * F.lit(step_us // 1_000_000), start)
