"""Weekly and monthly notification lists, their summaries and program counts.

Both reports run the same detectors over a set of reporting weeks. A single
report is the one-period case of a backfill: the week (weekly) or the month
of the weeks' Saturdays (monthly) is a grouping column named ``period``, so
auditing thirteen weeks is one job, not thirteen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import month_week_starts, previous_month, previous_week, to_date
from shift_audit.functions.text import strip
from shift_audit.operators.contacts import attach_directors, attach_program_contacts, program_contacts
from shift_audit.operators.detectors import prepare_shifts, roster_people, shifts_in_weeks
from shift_audit.operators.person_week import person_findings, person_week_summary, summary_of
from shift_audit.policy import MONTHLY, WEEKLY, Policy

WEEKLY_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "admin_email",
    "program",
    "resq",
    "missing_weeks",
    "violations",
    "director_first_name",
    "director_last_name",
    "director_email",
)

MONTHLY_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "program",
    "admin_email",
    "resq",
    "violations",
    "missing_weeks",
    "directory_program",
    "director_first_name",
    "director_last_name",
    "director_email",
    "admin_first_name",
    "admin_last_name",
    "directory_admin_email",
)

PROGRAM_COUNT_COLUMNS = (
    "program",
    "trainee_count",
    "directory_program",
    "director_first_name",
    "director_last_name",
    "director_email",
    "admin_first_name",
    "admin_last_name",
    "admin_email",
)

# Text an accredited program name contains.
ACCREDITED_MARKER = "ACGME"


# ------------------------------------------------------------------ findings


def findings_for_weeks(
    shifts: DataFrame, roster: DataFrame, week_starts: list[date], policy: Policy
) -> DataFrame:
    """Per-person findings of every period the weeks make up."""
    week_shifts = shifts_in_weeks(prepare_shifts(shifts, policy), week_starts, policy)
    summary = person_week_summary(week_shifts, policy)
    return person_findings(roster_people(roster, policy), summary, week_starts, policy)


def weekly_findings(
    shifts: DataFrame, roster: DataFrame, week_starts: list[date], policy: Policy = WEEKLY
) -> DataFrame:
    """Weekly person findings for each given week, ``period`` being the week's Sunday."""
    return findings_for_weeks(shifts, roster, sorted(set(week_starts)), policy)


def monthly_findings(
    shifts: DataFrame, roster: DataFrame, month_starts: list[date], policy: Policy = MONTHLY
) -> DataFrame:
    """Monthly person findings for each given month, ``period`` being the month's first day."""
    weeks = sorted({w for m in month_starts for w in month_week_starts(m)})
    return findings_for_weeks(shifts, roster, weeks, policy)


# ------------------------------------------------------------------ scope


def _literal_array(values) -> Column:
    if values is None:
        return F.lit(None).cast("array<string>")
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def scope_reason(
    marker: Column | str | None,
    excluded: Column | list[str] | None,
    allowed: Column | list[str] | None,
) -> Column:
    """First scope rule a weekly row fails, or null when it stays listed.

    Each rule can be off (a null marker or list). The marker is matched
    case-sensitively anywhere in the program; the other two compare exactly.
    """
    marker = marker if isinstance(marker, Column) else F.lit(marker).cast("string")
    excluded = excluded if isinstance(excluded, Column) else _literal_array(excluded)
    allowed = allowed if isinstance(allowed, Column) else _literal_array(allowed)
    program, email = F.col("program"), F.col("email")
    no_marker = marker.isNotNull() & ~F.coalesce(F.instr(program, marker) > 0, F.lit(False))
    is_excluded = excluded.isNotNull() & F.coalesce(F.array_contains(excluded, email), F.lit(False))
    not_allowed = allowed.isNotNull() & ~F.coalesce(F.array_contains(allowed, program), F.lit(False))
    return (
        F.when(no_marker, F.lit("no_marker"))
        .when(is_excluded, F.lit("excluded_email"))
        .when(not_allowed, F.lit("not_allowed"))
    )


# ------------------------------------------------------------------ weekly


def weekly_unscoped(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, week_starts: list[date]
) -> DataFrame:
    """Weekly lists of the given weeks after the director join, before scope filters."""
    findings = weekly_findings(shifts, roster, week_starts)
    return attach_directors(findings, directory).withColumnRenamed("period", "week_start")


def weekly_compliance_report(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    as_of: date | str,
    marker: str | None = ACCREDITED_MARKER,
    excluded_emails: list[str] | None = None,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Notification list for the Sunday-to-Saturday week before ``as_of``."""
    week = previous_week(as_of)
    rows = weekly_unscoped(shifts, roster, directory, [week])
    reason = scope_reason(marker, excluded_emails, allowed_programs)
    return rows.filter(reason.isNull()).select(*WEEKLY_COLUMNS)


def weekly_report_backfill(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    week_starts: list[date],
    marker: str | None = ACCREDITED_MARKER,
) -> DataFrame:
    """Weekly lists of many weeks in one job, each row tagged with its week_start."""
    rows = weekly_unscoped(shifts, roster, directory, week_starts)
    return rows.filter(scope_reason(marker, None, None).isNull()).select(
        "week_start", *WEEKLY_COLUMNS
    )


def weekly_lists_from_states(
    states: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    week_starts: list[date],
    marker: str | None = ACCREDITED_MARKER,
) -> DataFrame:
    """``weekly_report_backfill`` from stored person-week states instead of shifts."""
    findings = person_findings(roster_people(roster, WEEKLY), summary_of(states), week_starts, WEEKLY)
    rows = attach_directors(findings, directory).withColumnRenamed("period", "week_start")
    return rows.filter(scope_reason(marker, None, None).isNull()).select("week_start", *WEEKLY_COLUMNS)


def weekly_scope_exclusions(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    as_of: date | str,
    marker: str | None = ACCREDITED_MARKER,
    excluded_emails: list[str] | None = None,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Rows the weekly scope filters removed, each with the first rule it failed."""
    rows = weekly_unscoped(shifts, roster, directory, [previous_week(as_of)])
    reason = scope_reason(marker, excluded_emails, allowed_programs)
    return rows.select("email", "program", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ------------------------------------------------------------------ monthly


def monthly_person_findings(
    shifts: DataFrame,
    roster: DataFrame,
    month_start: date | str,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Monthly findings of one month before contacts; program not trimmed."""
    m = to_date(month_start).replace(day=1)
    rows = monthly_findings(shifts, roster, [m])
    if allowed_programs is not None:
        rows = rows.filter(F.col("program").isin(list(allowed_programs)))
    return rows.select(
        "email",
        "first_name",
        "last_name",
        "program",
        "admin_email",
        "resq",
        "violations",
        "missing_weeks",
    )


def monthly_lists(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    month_starts: list[date],
    allowed_programs: Column | list[str] | None = None,
) -> DataFrame:
    """Monthly lists of the given months with contacts; ``period`` is the month."""
    rows = monthly_findings(shifts, roster, month_starts)
    if allowed_programs is not None:
        allowed = (
            allowed_programs
            if isinstance(allowed_programs, Column)
            else _literal_array(allowed_programs)
        )
        rows = rows.filter(F.coalesce(F.array_contains(allowed, F.col("program")), F.lit(False)))
    rows = rows.withColumn("program", strip("program"))
    return attach_program_contacts(rows, program_contacts(directory))


def monthly_compliance_report(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    as_of: date | str,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Notification list over the weeks of the month before ``as_of``'s month."""
    month, _ = previous_month(as_of)
    return monthly_lists(shifts, roster, directory, [month], allowed_programs).select(
        *MONTHLY_COLUMNS
    )


def monthly_report_backfill(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, month_starts: list[date]
) -> DataFrame:
    rows = monthly_lists(shifts, roster, directory, month_starts)
    return rows.withColumnRenamed("period", "month_start").select("month_start", *MONTHLY_COLUMNS)


def monthly_program_counts(
    report: DataFrame, directory: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Report rows per program (null program is a group) with program contacts."""
    counts = report.groupBy(*keys, "program").agg(F.count(F.lit(1)).alias("trainee_count"))
    joined = attach_program_contacts(counts, program_contacts(directory))
    return joined.select(
        *keys,
        *[("directory_admin_email" if c == "admin_email" else c) for c in PROGRAM_COUNT_COLUMNS],
    ).withColumnRenamed("directory_admin_email", "admin_email")


def program_counts_all_programs(report: DataFrame, directory: DataFrame) -> DataFrame:
    """Report rows per directory program (trimmed, case-sensitive), zero when absent."""
    domain = (
        directory.select(strip("program").alias("program"))
        .filter(F.col("program").isNotNull())
        .distinct()
    )
    counts = report.groupBy("program").agg(F.count(F.lit(1)).alias("trainee_count"))
    return domain.join(counts, "program", "left").select(
        "program", F.coalesce("trainee_count", F.lit(0)).cast("bigint").alias("trainee_count")
    )
