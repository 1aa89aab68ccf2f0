"""Calendar dates covered by shifts, and distinct covered days per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import email_key


def covered_dates(
    start: str | Column = "start_ts",
    end: str | Column = "end_ts",
    reversed_shift: str = "none",
    cap_days: int | None = None,
) -> Column:
    """Array of the dates a shift covers, from its start date to its end date.

    An end at exactly midnight still covers that date, and dates are not
    clipped to any week. A null start or end gives null (no dates). An end
    date before the start date gives null under ``reversed_shift="none"`` and
    the start date alone under ``"start_day"``.

    ``cap_days`` stops the sequence after that many dates. Callers that only
    ask whether a person reached ``cap_days`` distinct dates get the same
    answer with the cap, and a shift typed years late no longer expands into
    thousands of rows.
    """
    s = F.to_date(start)
    e = F.to_date(end)
    last = e if cap_days is None else F.least(e, F.date_add(s, cap_days - 1))
    dates = F.when(s.isNotNull() & e.isNotNull() & (e >= s), F.sequence(s, last))
    if reversed_shift == "start_day":
        dates = dates.when(s.isNotNull() & e.isNotNull() & (e < s), F.array(s))
    elif reversed_shift != "none":
        raise ValueError(f"unknown reversed_shift {reversed_shift!r}")
    return dates


def covered_day_mask(week_start: str | Column, cap_days: int, reversed_shift: str = "none") -> Column:
    """The dates of ``covered_dates`` as bits of a long, bit 0 being the week's Sunday.

    Each shift starts in the week and sets at most ``cap_days`` bits, so a mask
    has room for caps up to 57. Masks of several shifts combine with ``bit_or``;
    their bit count says exactly whether ``cap_days`` dates are covered.
    """
    if not 1 <= cap_days <= 57:
        raise ValueError(f"cap_days must lie between 1 and 57, not {cap_days}")
    if reversed_shift not in ("none", "start_day"):
        raise ValueError(f"unknown reversed_shift {reversed_shift!r}")
    length = F.datediff(F.to_date("end_ts"), F.to_date("start_ts")) + 1
    backwards = F.lit(1 if reversed_shift == "start_day" else 0)
    days = F.when(length >= 1, F.least(length, F.lit(cap_days))).when(length < 1, backwards).otherwise(0)
    ones = F.call_function("shiftleft", F.lit(1).cast("bigint"), days) - 1
    return F.call_function("shiftleft", ones, F.datediff(F.to_date("start_ts"), week_start))


def shift_days(shifts: DataFrame, reversed_shift: str = "none") -> DataFrame:
    """One row per (shift row, covered date); a shift with no date keeps one null row."""
    return shifts.select(
        "row_id", F.explode_outer(covered_dates("start_ts", "end_ts", reversed_shift)).alias("day")
    )


def days_worked(
    shifts: DataFrame,
    keys: list[str],
    reversed_shift: str = "none",
    cap_days: int | None = None,
) -> DataFrame:
    """Distinct covered dates and shift rows per group of ``keys``.

    Shifts without dates still count as rows, so a group whose shifts cover
    nothing reports ``days_worked`` 0 rather than vanishing. The distinct
    count is aggregated map-side on (keys, day) before the shuffle, so a
    person holding a large share of all rows does not overload one task.
    """
    exploded = shifts.select(
        *keys,
        F.posexplode_outer(covered_dates("start_ts", "end_ts", reversed_shift, cap_days)).alias(
            "_pos", "day"
        ),
    )
    # Each shift is counted once, on its first date or on its null row.
    first_of_shift = F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1).otherwise(0)
    per_day = exploded.groupBy(*keys, "day").agg(F.sum(first_of_shift).alias("_n"))
    return per_day.groupBy(*keys).agg(
        F.count("day").alias("days_worked"), F.sum("_n").cast("bigint").alias("shifts")
    )


def days_worked_per_week(shifts: DataFrame) -> DataFrame:
    """Distinct covered dates per (trimmed lower-cased email, Sunday week of the start).

    Weeks are whole half-open days, covered dates outside the week count, and
    ``shifts`` counts the rows that started in the week.
    """
    keyed = shifts.filter(F.col("start_ts").isNotNull()).select(
        email_key("email").alias("email"),
        week_start_of("start_ts").alias("week_start"),
        "start_ts",
        "end_ts",
    ).filter(F.col("email").isNotNull())
    return days_worked(keyed, ["email", "week_start"]).select(
        "email", "week_start", "days_worked", "shifts"
    )
