"""The four compliance detectors, shared by the weekly and monthly reports.

A detector reads shifts that were already placed in reporting weeks (see
``shifts_in_weeks``) and returns one row per finding. Every finding carries
``period`` (the week for weekly reports, the month for monthly ones),
``email`` and ``week_start``, so many weeks or months are audited in one
pass with the week as a grouping column instead of one scan per week.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import (
    month_of_week_col,
    ntz_literal,
    week_label_col,
    week_start_of,
)
from shift_audit.functions.text import (
    col_of,
    contains_ignore_case,
    email_key,
    is_flagged,
    split_person_name,
    strip,
)
from shift_audit.operators.coverage import days_worked
from shift_audit.policy import Policy
from shift_audit.sources.tables import START_WEEK

# Finding kinds, in the order a weekly identity consults them.
RESQ = "resq"
VIOLATION = "violation"
NO_ENTRY = "no_entry"
PARTIAL = "partial"
MISSING_KINDS = (NO_ENTRY, PARTIAL)


def period_of(week_start: str | Column, policy: Policy) -> Column:
    """Report period a week belongs to: itself, or the month of its Saturday."""
    ws = col_of(week_start)
    return ws if policy.label_style == "weekly" else month_of_week_col(ws)


def prepare_shifts(shifts: DataFrame, policy: Policy) -> DataFrame:
    """Key shifts by the policy's email form and drop rows without an email."""
    return shifts.withColumn("email", email_key("email", trim=policy.trim_emails)).filter(
        F.col("email").isNotNull()
    )


def shifts_in_weeks(shifts: DataFrame, week_starts: list[date], policy: Policy) -> DataFrame:
    """Keep shifts whose start lies in one of the weeks and tag them.

    A shift belongs to the week of its start, from Sunday 00:00 up to the
    policy's last start time. A log stored by start week is read for these
    weeks only (see ``sources.sinks.store_shifts_by_week``); any other log is
    read whole, since Parquet statistics do not prune timestamps without zone.
    """
    if not week_starts:
        raise ValueError("at least one week is required")
    if START_WEEK in shifts.columns:
        shifts = shifts.filter(F.col(START_WEEK).isin(list(week_starts))).drop(START_WEEK)
    offset = policy.last_start_offset
    lo = datetime.combine(min(week_starts), datetime.min.time())
    hi = datetime.combine(max(week_starts), datetime.min.time()) + offset
    ws = week_start_of("start_ts")
    last_start = F.to_timestamp_ntz(ws) + F.make_dt_interval(
        F.lit(offset.days),
        F.lit(offset.seconds // 3600),
        F.lit((offset.seconds // 60) % 60),
        F.lit(offset.seconds % 60 + offset.microseconds / 1_000_000).cast("decimal(18,6)"),
    )
    return (
        shifts.filter((F.col("start_ts") >= ntz_literal(lo)) & (F.col("start_ts") <= ntz_literal(hi)))
        .withColumn("week_start", ws)
        .filter(F.col("week_start").isin(list(week_starts)) & (F.col("start_ts") <= last_start))
        .withColumn("period", period_of("week_start", policy))
    )


def is_watched_work_type(policy: Policy) -> Column:
    if policy.work_type_match == "exact":
        return F.coalesce(F.col("work_type") == F.lit(policy.watched_work_type), F.lit(False))
    if policy.work_type_match == "contains":
        return contains_ignore_case("work_type", policy.watched_work_type)
    raise ValueError(f"unknown work_type_match {policy.work_type_match!r}")


def violation_message(policy: Policy) -> Column:
    """``MM/dd/yyyy <rule text>`` from the shift start.

    Without rule text the message is null, or uses the policy's stand-in
    text. The rule text is never split, so two rules stay in one message.
    """
    rule = F.col("rules_violated")
    if policy.null_rule_text is not None:
        rule = F.coalesce(rule, F.lit(policy.null_rule_text))
    message = F.concat(F.date_format("start_ts", "MM/dd/yyyy"), F.lit(" "), rule)
    return strip(message) if policy.strip_messages else message


def shift_identity(policy: Policy) -> list[Column]:
    """Identity columns shown for a shift: split name, program, coordinator email."""
    last_name, first_name = split_person_name("person")
    return [
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.col("program").alias("program"),
        F.lower("admin_email").alias("admin_email"),
    ]


def resq_findings(week_shifts: DataFrame, policy: Policy) -> DataFrame:
    """Shifts of the watched work type, one finding per shift row."""
    return week_shifts.filter(is_watched_work_type(policy)).select(
        "period", "row_id", "email", "week_start", "work_type", "start_ts", *shift_identity(policy)
    )


def violation_findings(week_shifts: DataFrame, policy: Policy) -> DataFrame:
    """Shifts already flagged as violations, with their dated message."""
    return week_shifts.filter(is_flagged("in_violation")).select(
        "period",
        "row_id",
        "email",
        "week_start",
        violation_message(policy).alias("message"),
        *shift_identity(policy),
    )


def roster_people(roster: DataFrame, policy: Policy) -> DataFrame:
    """Roster rows that can be chased: chiefs dropped (null status kept), email keyed."""
    status = F.col("status")
    return (
        roster.filter(status.isNull() | ~status.isin(*policy.excluded_statuses))
        .withColumn("email", email_key("email", trim=policy.trim_emails))
        .filter(F.col("email").isNotNull())
    )


def no_entry_findings(
    people: DataFrame, week_shifts: DataFrame, week_starts: list[date], policy: Policy
) -> DataFrame:
    """(roster person, week) pairs with no shift started in that week.

    The roster's distinct emails are paired with the requested weeks by
    exploding a literal array (a handful of dates), then an anti join on
    (email, week) removes pairs that have a shift.
    """
    weeks = F.array(*[F.lit(w) for w in week_starts])
    pairs = (
        people.select("email")
        .distinct()
        .select("email", F.explode(weeks).alias("week_start"))
    )
    logged = week_shifts.select("email", "week_start").distinct()
    return (
        pairs.join(logged, ["email", "week_start"], "left_anti")
        .withColumn("period", period_of("week_start", policy))
        .withColumn("week_label", week_label_col("week_start", policy.label_style))
        .select("period", "email", "week_start", "week_label")
    )


def partial_coverage_findings(week_shifts: DataFrame, policy: Policy) -> DataFrame:
    """(person, week) pairs whose shifts cover fewer than ``min_days`` dates.

    Anyone with a shift counts, on the roster or not, and every work type
    covers dates. Each shift is expanded to at most ``min_days`` dates: the
    verdict "fewer than min_days" and the reported count of people below it
    are the same with or without the cap.
    """
    counted = days_worked(
        week_shifts.select("period", "email", "week_start", "start_ts", "end_ts"),
        ["period", "email", "week_start"],
        reversed_shift=policy.reversed_shift,
        cap_days=policy.min_days,
    )
    return (
        counted.filter(F.col("days_worked") < policy.min_days)
        .withColumn("week_label", week_label_col("week_start", policy.label_style))
        .select("period", "email", "week_start", "week_label", "days_worked")
    )
