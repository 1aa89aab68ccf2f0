"""Publishing the weekly and monthly reports as period tables.

A run writes its detail (ordered by email), its one-row summary and, for
the monthly report, its program counts (ordered by program) under the
period, replacing whatever an earlier run of the same period wrote. A
weekly run also files the previous run's detail under the twice-weekly
history date, so earlier lists stay readable by date.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_audit.functions.calendar import history_date, month_week_starts, previous_month, previous_week, to_date
from shift_audit.operators.detectors import shifts_in_weeks
from shift_audit.operators.rollups import report_summary
from shift_audit.plans import reports
from shift_audit.policy import MONTHLY, WEEKLY, Policy
from shift_audit.sources.sinks import period_path, read_period_table, write_period

WEEKLY_DETAIL = "weekly_detail"
WEEKLY_SUMMARY = "weekly_summary"
WEEKLY_HISTORY = "weekly_history"
MONTHLY_DETAIL = "monthly_detail"
MONTHLY_SUMMARY = "monthly_summary"
MONTHLY_COUNTS = "monthly_program_counts"
# What each run read, under its reporting date.
CONSUMED_SHIFTS = "consumed_shifts"
CONSUMED_ROSTER = "consumed_roster"


def weekly_detail_path(root: str, as_of: date) -> str:
    return period_path(root, WEEKLY_DETAIL, "as_of", as_of)


def monthly_detail_path(root: str, as_of: date) -> str:
    """Folder of the monthly report published on ``as_of``, named for the month before."""
    return period_path(root, MONTHLY_DETAIL, "month_start", previous_month(as_of)[0])


def _previous_run(spark: SparkSession, root: str, as_of: date) -> date | None:
    """Latest earlier run date with a stored weekly detail, if any."""
    try:
        stored = read_period_table(spark, root, WEEKLY_DETAIL).select("as_of").distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    earlier = [to_date(str(r.as_of)) for r in stored.collect() if to_date(str(r.as_of)) < as_of]
    return max(earlier) if earlier else None


def _keep_inputs(
    shifts: DataFrame, roster: DataFrame, weeks: list[date], policy: Policy, root: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Store the roster and the shifts of the report's weeks, and return them as stored."""
    spark = shifts.sparkSession
    used = shifts_in_weeks(shifts, weeks, policy).drop("week_start", "period")
    stored = []
    for rows, table in ((used, CONSUMED_SHIFTS), (roster, CONSUMED_ROSTER)):
        path = write_period(rows, root, f"{policy.name}_{table}", "as_of", as_of)
        stored.append(spark.read.schema(rows.schema).parquet(path))
    return stored[0], stored[1]


def publish_weekly_report(
    spark: SparkSession,
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    as_of: date | str,
    root: str,
    marker: str | None = reports.ACCREDITED_MARKER,
    excluded_emails: list[str] | None = None,
    allowed_programs: list[str] | None = None,
    keep_inputs: bool = True,
) -> str:
    """Write a weekly run's detail and summary, and keep the previous detail as history.

    With ``keep_inputs`` the roster and the week's shifts are stored under the run's date.
    """
    as_of = to_date(as_of)
    if keep_inputs:
        shifts, roster = _keep_inputs(shifts, roster, [previous_week(as_of)], WEEKLY, root, as_of)
    previous = _previous_run(spark, root, as_of)
    if previous is not None:
        kept = spark.read.parquet(weekly_detail_path(root, previous))
        write_period(kept, root, WEEKLY_HISTORY, "history_date", history_date(as_of), ["email"])
    report = reports.weekly_compliance_report(
        shifts, roster, directory, as_of, marker, excluded_emails, allowed_programs
    ).persist()
    path = write_period(report, root, WEEKLY_DETAIL, "as_of", as_of, ["email"])
    write_period(report_summary(report), root, WEEKLY_SUMMARY, "as_of", as_of)
    report.unpersist()
    return path


def publish_monthly_report(
    spark: SparkSession,
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    as_of: date | str,
    root: str,
    allowed_programs: list[str] | None = None,
    keep_inputs: bool = True,
) -> str:
    """Write a monthly run's detail, summary and program counts under its month.

    With ``keep_inputs`` the roster and the month's shifts are stored under the run's date.
    """
    as_of = to_date(as_of)
    month = previous_month(as_of)[0]
    if keep_inputs:
        shifts, roster = _keep_inputs(shifts, roster, month_week_starts(month), MONTHLY, root, as_of)
    report = reports.monthly_compliance_report(
        shifts, roster, directory, to_date(as_of), allowed_programs
    ).persist()
    path = write_period(report, root, MONTHLY_DETAIL, "month_start", month, ["email"])
    write_period(report_summary(report), root, MONTHLY_SUMMARY, "month_start", month)
    counts = reports.monthly_program_counts(report, directory)
    write_period(counts, root, MONTHLY_COUNTS, "month_start", month, ["program"])
    report.unpersist()
    return path


def read_history(spark: SparkSession, root: str, day: date | str) -> DataFrame:
    """One history date's stored list; only that date's folder is read."""
    return spark.read.parquet(period_path(root, WEEKLY_HISTORY, "history_date", to_date(day))).withColumn(
        "history_date", F.lit(to_date(day))
    )
