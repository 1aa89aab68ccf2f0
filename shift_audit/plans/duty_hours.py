"""Duty-hour limits recomputed from shift times.

The logging system marks a shift ``In Violation`` and the reports relay that
flag. This job checks the common duty-hour limits from the times themselves,
so an office can see breaches the flag missed and flags without a breach:

* ``80 Hr``: more than 80 duty hours per week, averaged over four weeks;
* ``Day Off``: fewer than one duty-free day in seven, averaged over four
  weeks (fewer than 4 free days in 28);
* ``Call``: in-house call more often than every third night, averaged over
  four weeks (more than 9 calls in 28 days);
* ``24+``: a continuous shift longer than 24 hours plus 4 hours of handover.

Resubmitted entries are first reduced to their current version, so a shift
entered twice is not counted twice. Every step aggregates per (email, week)
before any window, in one aggregation that also counts duty dates, and the
four-week windows run over at most one row per person and week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.functions.calendar import wall_micros, wall_time, week_start_of
from shift_audit.functions.text import contains_ignore_case, email_key, is_flagged, strip
from shift_audit.operators.coverage import covered_dates

# Duty-hour limits: weekly hours averaged over four weeks, free days per
# four weeks, calls per four weeks, longest continuous shift (24 h + 4 h).
MAX_AVERAGE_WEEKLY_HOURS = 80.0
MIN_DAYS_OFF_PER_4_WEEKS = 4
MAX_CALLS_PER_4_WEEKS = 9
MAX_CONTINUOUS_HOURS = 28.0
# A shift counts as a call when its work type says so or it lasts a day.
CALL_TEXT = "call"
CALL_MIN_HOURS = 24.0
MICROS_PER_HOUR = 3_600_000_000
# A longer shift has a mistyped end; it is set aside rather than counted.
LONGEST_PLAUSIBLE_HOURS = 48


def is_plausible(max_hours: float = LONGEST_PLAUSIBLE_HOURS) -> Column:
    """Whether a shift's end lies close enough to its start to be believed."""
    return wall_micros("end_ts") - wall_micros("start_ts") <= max_hours * MICROS_PER_HOUR


def current_shifts(shifts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Timed shifts, one per (email, start): the latest update, then the larger row_id.

    ``carry`` names further columns to keep from the chosen version.
    """
    keyed = shifts.withColumn("email", email_key("email")).filter(
        F.col("email").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & (F.col("end_ts") > F.col("start_ts"))
    )
    base = ("row_id", "end_ts", "work_type", "in_violation")
    kept = base + tuple(c for c in carry if c not in base)
    version = F.struct(*kept)
    return keyed.groupBy("email", "start_ts").agg(
        F.max_by(version, F.struct("updated_ts", "row_id")).alias("_v")
    ).select("email", "start_ts", *[F.col(f"_v.{c}").alias(c) for c in kept])


def duty_hour_rule_evaluation(
    shifts: DataFrame,
    weeks: list[date] | None = None,
    carry: tuple[str, ...] = (),
    max_hours: float = LONGEST_PLAUSIBLE_HOURS,
) -> DataFrame:
    """Per (email, week with a shift): hours, four-week figures and recomputed breaches.

    A shift of more than ``max_hours`` has a mistyped end. It adds no hours, call or
    duty day, and is counted in ``shifts_set_aside``.

    ``carry`` names shift columns to report per week, taken from the week's
    first current shift (earliest start, then smallest row_id).
    """
    current = current_shifts(shifts, carry)
    length = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / F.lit(MICROS_PER_HOUR)
    hours = F.when(is_plausible(max_hours), length)
    per_shift = current.select(
        "email",
        week_start_of("start_ts").alias("week_start"),
        hours.alias("hours"),
        (hours.isNotNull() & (contains_ignore_case("work_type", CALL_TEXT) | (hours >= CALL_MIN_HOURS))).alias("is_call"),
        is_flagged("in_violation").alias("flagged"),
        F.when(hours.isNotNull(), covered_dates("start_ts", "end_ts")).alias("dates"),
        F.struct("start_ts", "row_id").alias("_order"),
        *carry,
    )
    if weeks:
        per_shift = per_shift.filter(F.col("week_start").isin(list(weeks)))
    # Each shift gives one row for its own week and one per duty date, the
    # date credited to the week that holds it, so a single aggregation per
    # (email, week) yields both the shift figures and the distinct duty days.
    marks = F.concat(
        F.array(F.struct(F.col("week_start").alias("week"), F.lit(None).cast("date").alias("day"))),
        F.transform(
            F.coalesce(F.col("dates"), F.array().cast("array<date>")),
            lambda d: F.struct(week_start_of(d).alias("week"), d.alias("day")),
        ),
    )
    entries = per_shift.select(
        "email", "hours", "is_call", "flagged", "_order", *carry, F.explode(marks).alias("_m")
    )
    own = F.col("_m.day").isNull()
    combined = (
        entries.groupBy("email", F.col("_m.week").alias("week_start"))
        .agg(
            F.sum(F.when(own, F.col("hours"))).alias("hours"),
            F.count_if(own & F.col("is_call")).alias("calls"),
            F.max(F.when(own, F.col("hours"))).alias("longest_shift_hours"),
            F.count_if(own & F.col("flagged")).alias("flagged_shifts"),
            F.count_if(own).alias("shifts"),
            F.count_if(own & F.col("hours").isNull()).alias("shifts_set_aside"),
            F.size(F.collect_set("_m.day")).alias("duty_days"),
            *[F.min_by(c, F.when(own, F.col("_order"))).alias(c) for c in carry],
        )
        .fillna({"hours": 0.0})
    )
    week_index = (F.datediff("week_start", F.lit(date(1970, 1, 4))) / 7).cast("long")
    last_4 = Window.partitionBy("email").orderBy(week_index).rangeBetween(-3, 0)
    rolled = combined.select(
        "*",
        (F.sum("hours").over(last_4) / 4).alias("avg_weekly_hours_4w"),
        (F.lit(28) - F.sum("duty_days").over(last_4)).alias("days_off_4w"),
        F.sum("calls").over(last_4).alias("calls_4w"),
    )
    breaches = F.array_compact(
        F.array(
            F.when(F.col("avg_weekly_hours_4w") > MAX_AVERAGE_WEEKLY_HOURS, F.lit("80 Hr")),
            F.when(F.col("days_off_4w") < MIN_DAYS_OFF_PER_4_WEEKS, F.lit("Day Off")),
            F.when(F.col("calls_4w") > MAX_CALLS_PER_4_WEEKS, F.lit("Call")),
            F.when(F.col("longest_shift_hours") > MAX_CONTINUOUS_HOURS, F.lit("24+")),
        )
    )
    return rolled.filter(F.col("shifts") > 0).select(
        "email",
        "week_start",
        "shifts",
        "shifts_set_aside",
        F.round("hours", 2).alias("hours"),
        F.round("avg_weekly_hours_4w", 2).alias("avg_weekly_hours_4w"),
        F.col("days_off_4w").cast("bigint").alias("days_off_4w"),
        F.col("calls_4w").cast("bigint").alias("calls_4w"),
        F.round("longest_shift_hours", 2).alias("longest_shift_hours"),
        breaches.alias("breaches"),
        "flagged_shifts",
        *carry,
    )


def duty_hour_breach_reconciliation(shifts: DataFrame) -> DataFrame:
    """Per (program, month): person-weeks where the logged flag and the recomputed breaches differ.

    Each person-week with a shift counts once, under the program of its
    first shift and the month holding its Sunday. A week is flagged when
    the logging system flagged any of its current shifts, and breached when
    any limit above fails for it. ``agreement`` is the share of person-weeks
    where both say the same.
    """
    weeks = duty_hour_rule_evaluation(shifts, carry=("program",))
    flagged = F.col("flagged_shifts") > 0
    breached = F.size("breaches") > 0
    per_month = weeks.groupBy(
        strip("program").alias("program"), F.trunc("week_start", "month").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("person_weeks"),
        F.count_if(flagged).alias("flagged_weeks"),
        F.count_if(breached).alias("breach_weeks"),
        F.count_if(flagged & breached).alias("flagged_and_breached"),
        F.count_if(flagged & ~breached).alias("flag_without_breach"),
        F.count_if(breached & ~flagged).alias("breach_without_flag"),
    )
    disagree = F.col("flag_without_breach") + F.col("breach_without_flag")
    return per_month.withColumn(
        "agreement", F.round((F.col("person_weeks") - disagree) / F.col("person_weeks"), 4)
    )


# Minimum time off between the end of one shift and the start of the next.
MIN_REST_HOURS = 8.0


def short_rest_between_shifts(
    shifts: DataFrame, min_rest_hours: float = MIN_REST_HOURS, block_hours: int = 24
) -> DataFrame:
    """Shifts that start less than ``min_rest_hours`` after the trainee's previous shift ended.

    The previous end is the latest end among the trainee's shifts that
    started earlier (current versions only; ties in start broken by
    row_id). Shifts starting before that end overlap instead, and are left
    to the overlap check. The running maximum is computed per (email, time
    block) with a carry-in from earlier blocks, so one trainee's log is
    spread over many small window partitions rather than one.
    """
    width = block_hours * MICROS_PER_HOUR
    current = current_shifts(shifts).filter(is_plausible()).select(
        "row_id",
        "email",
        "start_ts",
        "end_ts",
        wall_micros("start_ts").alias("s"),
        wall_micros("end_ts").alias("e"),
    ).withColumn("block", F.floor(F.col("s") / F.lit(width)))
    # Latest end of every earlier block, per email: one row per (email, block).
    per_block = current.groupBy("email", "block").agg(F.max("e").alias("block_end"))
    earlier = Window.partitionBy("email").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("email", "block", F.max("block_end").over(earlier).alias("carry_end"))
    before = (
        Window.partitionBy("email", "block")
        .orderBy("s", "row_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = current.join(carry, ["email", "block"]).withColumn(
        "_prev_e", F.greatest(F.max("e").over(before), F.col("carry_end"))
    )
    rest = (F.col("s") - F.col("_prev_e")) / F.lit(MICROS_PER_HOUR)
    return with_prev.filter(
        F.col("_prev_e").isNotNull() & (F.col("_prev_e") <= F.col("s")) & (rest < min_rest_hours)
    ).select(
        "row_id",
        "email",
        "start_ts",
        wall_time("_prev_e").alias("previous_end"),
        F.round(rest, 2).alias("rest_hours"),
    )
