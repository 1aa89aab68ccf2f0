"""Reporting calendar: Sunday-to-Saturday weeks, report months and labels.

Two flavours of each helper exist. The plain-Python ones turn a run's
reporting date into literal bounds, so the period filter can be pushed into
the Parquet scan. The ``Column`` ones compute the same values from a column
of dates, for jobs that read many runs at once.
"""

from __future__ import annotations

import calendar as _pycal
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shift_audit.functions.text import col_of

# Output formats of the two reports: weekly week label, monthly week label,
# history stamp of a run date and stamp of a report month.
WEEK_LABEL_FORMAT = "MM/dd/yyyy"
MONTH_WEEK_LABEL_FORMAT = "yyyy-MM-dd"
DAY_STAMP_FORMAT = "MM_dd_yyyy"
MONTH_STAMP_FORMAT = "MM_yyyy"


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_micros(ts: str) -> Column:
    """Microseconds from the epoch to a local wall time, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")


def wall_time(micros: str) -> Column:
    """Local wall time of a number that ``wall_micros`` gave."""
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def to_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def sunday_on_or_before(d: date) -> date:
    # date.weekday(): Monday is 0 and Sunday is 6.
    return d - timedelta(days=(d.weekday() + 1) % 7)


def previous_week(as_of: date | str) -> date:
    """Sunday that starts the week before the week holding ``as_of``."""
    return sunday_on_or_before(to_date(as_of)) - timedelta(days=7)


def previous_month(as_of: date | str) -> tuple[date, date]:
    """First and last day of the calendar month before the month of ``as_of``."""
    d = to_date(as_of)
    last = d.replace(day=1) - timedelta(days=1)
    return last.replace(day=1), last


def month_end(month_start: date) -> date:
    return month_start.replace(day=_pycal.monthrange(month_start.year, month_start.month)[1])


def month_week_starts(month_start: date | str) -> list[date]:
    """Sundays of the weeks whose Saturday falls in the month (4 or 5 weeks).

    The first week may start in the previous month; days after the last
    Saturday belong to the next month's report, so consecutive months tile
    the calendar.
    """
    m = to_date(month_start).replace(day=1)
    first_saturday = m + timedelta(days=(5 - m.weekday()) % 7)
    last = month_end(m)
    starts = []
    sat = first_saturday
    while sat <= last:
        starts.append(sat - timedelta(days=6))
        sat += timedelta(days=7)
    return starts


def history_date(as_of: date | str) -> date:
    """Date a run's previous report is kept under, for a twice-weekly cadence.

    A Monday run files under the previous Thursday, a Thursday run under the
    previous Monday, and any other day under itself.
    """
    d = to_date(as_of)
    if d.weekday() == 0:
        return d - timedelta(days=4)
    if d.weekday() == 3:
        return d - timedelta(days=3)
    return d


def weeks_between(first_sunday: date | str, last_sunday: date | str) -> list[date]:
    a, b = to_date(first_sunday), to_date(last_sunday)
    out = []
    while a <= b:
        out.append(a)
        a += timedelta(days=7)
    return out


# ---------------------------------------------------------------- columns


def ntz_literal(value: datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal that Catalyst folds and pushes to the scan."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def week_start_of(c: str | Column) -> Column:
    """Sunday of the Sunday-to-Saturday week holding a date or timestamp."""
    c = col_of(c)
    return F.date_sub(F.to_date(c), F.dayofweek(c) - 1)


def previous_week_col(as_of: str | Column) -> Column:
    return F.date_sub(week_start_of(as_of), 7)


def previous_month_start_col(as_of: str | Column) -> Column:
    return F.add_months(F.trunc(col_of(as_of), "month"), -1)


def month_of_week_col(week_start: str | Column) -> Column:
    """Report month of a week: the month holding its Saturday."""
    return F.trunc(F.date_add(col_of(week_start), 6), "month")


def month_week_starts_col(month_start: str | Column) -> Column:
    """Array of the Sundays of a month's weeks (Saturday in the month)."""
    m = col_of(month_start)
    first_saturday = F.next_day(F.date_sub(m, 1), "Sat")
    saturdays = F.sequence(first_saturday, F.last_day(m), F.expr("INTERVAL 7 DAYS"))
    return F.transform(saturdays, lambda s: F.date_sub(s, 6))


def history_date_col(as_of: str | Column) -> Column:
    d = col_of(as_of)
    dow = F.dayofweek(d)  # Sunday 1 ... Saturday 7
    return F.when(dow == 2, F.date_sub(d, 4)).when(dow == 5, F.date_sub(d, 3)).otherwise(d)


def week_label_col(week_start: str | Column, style: str) -> Column:
    """``MM/dd/yyyy-MM/dd/yyyy`` (weekly) or ``yyyy-MM-dd to yyyy-MM-dd`` (monthly)."""
    s = col_of(week_start)
    e = F.date_add(s, 6)
    if style == "weekly":
        return F.concat(
            F.date_format(s, WEEK_LABEL_FORMAT), F.lit("-"), F.date_format(e, WEEK_LABEL_FORMAT)
        )
    return F.concat(
        F.date_format(s, MONTH_WEEK_LABEL_FORMAT),
        F.lit(" to "),
        F.date_format(e, MONTH_WEEK_LABEL_FORMAT),
    )


def week_label(week_start: date, style: str) -> str:
    e = week_start + timedelta(days=6)
    if style == "weekly":
        return f"{week_start:%m/%d/%Y}-{e:%m/%d/%Y}"
    return f"{week_start:%Y-%m-%d} to {e:%Y-%m-%d}"
