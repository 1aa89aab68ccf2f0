"""Detector outputs of one reporting period, row by row, for review and monitoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import month_week_starts, previous_month, previous_week
from shift_audit.operators import detectors as d
from shift_audit.operators.person_week import no_entry_weeks, person_week_summary
from shift_audit.plans.reports import findings_for_weeks
from shift_audit.policy import MONTHLY, WEEKLY, Policy


def period_weeks(as_of: date, policy: Policy) -> list[date]:
    """Weeks a run audits: the previous week, or the weeks of the previous month."""
    if policy.label_style == "weekly":
        return [previous_week(as_of)]
    return month_week_starts(previous_month(as_of)[0])


def week_shifts(shifts: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    return d.shifts_in_weeks(d.prepare_shifts(shifts, policy), period_weeks(as_of, policy), policy)


def resq_findings(shifts: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    return d.resq_findings(week_shifts(shifts, as_of, policy), policy).select(
        "row_id", "email", "week_start", "work_type"
    )


def violation_findings(shifts: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    return d.violation_findings(week_shifts(shifts, as_of, policy), policy).select(
        "row_id", "email", "week_start", "message"
    )


def no_entry_findings(shifts: DataFrame, roster: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    weeks = period_weeks(as_of, policy)
    found = d.no_entry_findings(
        d.roster_people(roster, policy), week_shifts(shifts, as_of, policy), weeks, policy
    )
    cols = ["email", "week_start"] + ([] if policy.label_style == "weekly" else ["week_label"])
    return found.select(*cols)


def partial_coverage_findings(shifts: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    found = d.partial_coverage_findings(week_shifts(shifts, as_of, policy), policy)
    if policy.label_style == "weekly":
        return found.select("email", "week_start", "days_worked")
    return found.select("email", "week_start", "week_label", "days_worked")


def person_identity(shifts: DataFrame, roster: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    """Name, program and coordinator email shown for each person with a finding."""
    return findings_for_weeks(shifts, roster, period_weeks(as_of, policy), policy).select(
        "email", "first_name", "last_name", "program", "admin_email"
    )


def weekly_person_findings(shifts: DataFrame, roster: DataFrame, as_of: date) -> DataFrame:
    return findings_for_weeks(shifts, roster, period_weeks(as_of, WEEKLY), WEEKLY).select(
        "email",
        "first_name",
        "last_name",
        "admin_email",
        "program",
        "resq",
        "missing_weeks",
        "violations",
    )


def distinct_shift_starts(shifts: DataFrame, as_of: date) -> DataFrame:
    """Distinct start timestamps per person in the weekly reporting week."""
    return (
        week_shifts(shifts, as_of, WEEKLY)
        .groupBy("email")
        .agg(F.count_distinct("start_ts").alias("starts"))
    )


def _long(one_row: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame of counts into (kind, findings) rows."""
    entries = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("findings")) for k in kinds]
    )
    return one_row.select(F.inline(entries))


def finding_counts(
    shifts: DataFrame, roster: DataFrame, weekly_as_of: date, monthly_as_of: date
) -> DataFrame:
    """Finding rows per detector and preset, from one aggregation per preset."""
    parts = []
    for policy, as_of in ((WEEKLY, weekly_as_of), (MONTHLY, monthly_as_of)):
        weeks = period_weeks(as_of, policy)
        ws = week_shifts(shifts, as_of, policy)
        summary = person_week_summary(ws, policy)
        from_shifts = summary.agg(
            F.coalesce(F.sum("resq_shifts"), F.lit(0)).cast("bigint").alias("resq"),
            F.coalesce(F.sum("flagged_shifts"), F.lit(0)).cast("bigint").alias("violation"),
            F.count_if(F.col("days_worked") < policy.min_days).alias("partial"),
        )
        no_entry = no_entry_weeks(d.roster_people(roster, policy), summary, weeks, policy).agg(
            F.count(F.lit(1)).alias("no_entry")
        )
        counts = _long(from_shifts, ("resq", "violation", "partial")).unionByName(
            _long(no_entry, ("no_entry",))
        )
        parts.append(counts.select(F.lit(policy.name).alias("preset"), "kind", "findings"))
    return parts[0].unionByName(parts[1])
