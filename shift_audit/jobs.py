"""Runnable jobs: each reads the tables under ``data_dir`` and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)`` and is
lazy: nothing runs until the caller writes or collects the result. The
reporting dates default to the runs of the sample period the bundled
examples cover (weekly 2024-11-18, monthly 2024-12-02); pass ``as_of`` to
audit any other period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shift_audit.functions.calendar import to_date
from shift_audit.plans import reports
from shift_audit.policy import MONTHLY, WEEKLY
from shift_audit.sources.tables import (
    AUDIT_RUNS,
    EXPORT_CELLS,
    EXPORT_WORKBOOKS,
    ROSTER,
    SHIFT_LOG,
    SHIFT_REPORT_COLUMNS,
    read_directory,
    read_roster,
    read_shifts,
    read_table,
)

DEFAULT_WEEKLY_AS_OF = date(2024, 11, 18)
DEFAULT_MONTHLY_AS_OF = date(2024, 12, 2)
DEFAULT_AUDIT_MONTH = date(2024, 11, 1)
# Sundays of the first and last week of the sample shift span.
SPAN_FIRST_WEEK = date(2024, 9, 29)
SPAN_LAST_WEEK = date(2024, 12, 22)
# Months audited by the monthly backfill.
BACKFILL_MONTHS = (date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1))


def _inputs(spark: SparkSession, data_dir: str):
    return read_shifts(spark, data_dir), read_roster(spark, data_dir), read_directory(spark, data_dir)


# ------------------------------------------------------------ weekly report


def weekly_compliance_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_WEEKLY_AS_OF,
    marker: str | None = reports.ACCREDITED_MARKER,
    excluded_emails: list[str] | None = None,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Weekly notification list with program director contacts."""
    shifts, roster, directory = _inputs(spark, data_dir)
    return reports.weekly_compliance_report(
        shifts, roster, directory, to_date(as_of), marker, excluded_emails, allowed_programs
    )


def weekly_report_summary(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_WEEKLY_AS_OF
) -> DataFrame:
    """One-cell text summary of the weekly list, one line per program."""
    from shift_audit.operators.rollups import report_summary

    return report_summary(weekly_compliance_report(spark, data_dir, as_of))


# ------------------------------------------------------------ monthly report


def monthly_compliance_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_MONTHLY_AS_OF,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Monthly notification list with program and coordinator contacts."""
    shifts, roster, directory = _inputs(spark, data_dir)
    return reports.monthly_compliance_report(
        shifts, roster, directory, to_date(as_of), allowed_programs
    )


def monthly_program_counts(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_MONTHLY_AS_OF
) -> DataFrame:
    """Rows of the monthly list per program, with the program's contacts."""
    report = monthly_compliance_report(spark, data_dir, as_of)
    return reports.monthly_program_counts(report, read_directory(spark, data_dir))


def monthly_report_summary(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_MONTHLY_AS_OF
) -> DataFrame:
    """One-cell text summary of the monthly list, one line per program."""
    from shift_audit.operators.rollups import report_summary

    return report_summary(monthly_compliance_report(spark, data_dir, as_of))


def program_counts_all_programs(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_MONTHLY_AS_OF
) -> DataFrame:
    """Monthly list counts for every directory program, zero where nobody is listed."""
    report = monthly_compliance_report(spark, data_dir, as_of)
    return reports.program_counts_all_programs(report, read_directory(spark, data_dir))


def monthly_person_findings(
    spark: SparkSession,
    data_dir: str,
    month_start: date | str = DEFAULT_AUDIT_MONTH,
    allowed_programs: list[str] | None = None,
) -> DataFrame:
    """Findings of any month, one row per person, before contacts."""
    shifts, roster, _ = _inputs(spark, data_dir)
    return reports.monthly_person_findings(shifts, roster, to_date(month_start), allowed_programs)


# ------------------------------------------------------------ backfills


def span_weeks() -> list[date]:
    from shift_audit.functions.calendar import weeks_between

    return weeks_between(SPAN_FIRST_WEEK, SPAN_LAST_WEEK)


def weekly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly lists of every week of the span, computed together."""
    shifts, roster, directory = _inputs(spark, data_dir)
    return reports.weekly_report_backfill(shifts, roster, directory, span_weeks())


def monthly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lists of October to December 2024, computed together."""
    shifts, roster, directory = _inputs(spark, data_dir)
    return reports.monthly_report_backfill(shifts, roster, directory, list(BACKFILL_MONTHS))


def weekly_scope_exclusions(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_WEEKLY_AS_OF
) -> DataFrame:
    """Weekly rows removed by the scope filters, with the first failing rule."""
    shifts, roster, directory = _inputs(spark, data_dir)
    return reports.weekly_scope_exclusions(shifts, roster, directory, to_date(as_of))


# ------------------------------------------------------------ detector outputs


def _findings():
    from shift_audit.plans import findings

    return findings


def resq_findings_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Reporting-week shifts whose work type is exactly the watched category."""
    return _findings().resq_findings(read_shifts(spark, data_dir), to_date(as_of), WEEKLY)


def resq_findings_monthly(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Shifts of the previous month's weeks whose work type mentions the watched category."""
    return _findings().resq_findings(read_shifts(spark, data_dir), to_date(as_of), MONTHLY)


def violation_findings_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Flagged shifts of the reporting week with their dated message."""
    return _findings().violation_findings(read_shifts(spark, data_dir), to_date(as_of), WEEKLY)


def violation_findings_monthly(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Flagged shifts of the previous month's weeks with their dated message."""
    return _findings().violation_findings(read_shifts(spark, data_dir), to_date(as_of), MONTHLY)


def no_entry_findings_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Roster trainees with no shift started in the reporting week."""
    return _findings().no_entry_findings(
        read_shifts(spark, data_dir), read_roster(spark, data_dir), to_date(as_of), WEEKLY
    )


def no_entry_findings_monthly(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Roster trainees and weeks of the previous month with no shift started."""
    return _findings().no_entry_findings(
        read_shifts(spark, data_dir), read_roster(spark, data_dir), to_date(as_of), MONTHLY
    )


def partial_coverage_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """People whose reporting-week shifts cover fewer than five dates."""
    return _findings().partial_coverage_findings(read_shifts(spark, data_dir), to_date(as_of), WEEKLY)


def partial_coverage_monthly(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """People and weeks of the previous month covering fewer than five dates."""
    return _findings().partial_coverage_findings(read_shifts(spark, data_dir), to_date(as_of), MONTHLY)


def weekly_person_identity(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Identity the weekly report shows for each person with a finding."""
    return _findings().person_identity(
        read_shifts(spark, data_dir), read_roster(spark, data_dir), to_date(as_of), WEEKLY
    )


def monthly_person_identity(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Identity the monthly report shows for each person with a finding."""
    return _findings().person_identity(
        read_shifts(spark, data_dir), read_roster(spark, data_dir), to_date(as_of), MONTHLY
    )


def weekly_person_findings(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Weekly findings, one row per person, before contacts and scope filters."""
    return _findings().weekly_person_findings(
        read_shifts(spark, data_dir), read_roster(spark, data_dir), to_date(as_of)
    )


def distinct_shift_starts(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """Distinct shift start times per person in the reporting week."""
    return _findings().distinct_shift_starts(read_shifts(spark, data_dir), to_date(as_of))


def finding_counts(
    spark: SparkSession,
    data_dir: str,
    weekly_as_of=DEFAULT_WEEKLY_AS_OF,
    monthly_as_of=DEFAULT_MONTHLY_AS_OF,
) -> DataFrame:
    """Finding rows per detector under both presets, for monitoring."""
    return _findings().finding_counts(
        read_shifts(spark, data_dir),
        read_roster(spark, data_dir),
        to_date(weekly_as_of),
        to_date(monthly_as_of),
    )


# ------------------------------------------------------------ log and roster checks


def _analytics():
    from shift_audit.plans import analytics

    return analytics


def clean_shift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shift log with keyed emails, split names and a boolean flag."""
    return _analytics().clean_shift_log(read_table(spark, data_dir, SHIFT_LOG))


def shift_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that cannot be placed or counted reliably, with each reason."""
    return _analytics().shift_log_quarantine(read_table(spark, data_dir, SHIFT_LOG))


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last roster line per trainee email."""
    return _analytics().current_roster(read_table(spark, data_dir, ROSTER))


def never_logged_trainees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster trainees with no shift anywhere in the log."""
    return _analytics().never_logged_trainees(read_table(spark, data_dir, ROSTER), read_shifts(spark, data_dir))


def unrostered_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who log shifts but are on no roster line."""
    return _analytics().unrostered_loggers(read_shifts(spark, data_dir), read_table(spark, data_dir, ROSTER))


def roster_shift_program_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift programs that differ from the trainee's roster program."""
    return _analytics().roster_shift_program_mismatch(
        read_shifts(spark, data_dir), read_table(spark, data_dir, ROSTER)
    )


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails seen in several spellings across the log and roster."""
    return _analytics().email_variant_groups(
        read_shifts(spark, data_dir), read_table(spark, data_dir, ROSTER)
    )


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory programs listed on more than one line."""
    return _analytics().directory_conflicts(read_directory(spark, data_dir))


def program_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory prepared for the monthly contact join."""
    from shift_audit.operators.contacts import program_contacts as prepare

    return prepare(read_directory(spark, data_dir))


def programs_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs in use that the directory gives no contacts for."""
    return _analytics().programs_without_contacts(
        read_directory(spark, data_dir), read_table(spark, data_dir, ROSTER), read_shifts(spark, data_dir)
    )


def duplicate_shift_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries submitted more than once with identical content."""
    return _analytics().duplicate_shift_entries(read_table(spark, data_dir, SHIFT_LOG))


def duplicate_shift_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry of a duplicate group with the group's first row_id and size."""
    return _analytics().duplicate_shift_members(read_table(spark, data_dir, SHIFT_LOG))


def missing_hours_risk(spark: SparkSession, data_dir: str, week_start: date | str = SPAN_LAST_WEEK) -> DataFrame:
    """Chance that each trainee misses or under-logs a week, as known before it begins."""
    from shift_audit.plans.risk import missing_hours_risk as estimate

    shifts = read_shifts(spark, data_dir, ("email", "start_ts", "end_ts", "logged_ts"))
    return estimate(shifts, read_roster(spark, data_dir), to_date(week_start))


def latest_shift_versions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current version of each shift, after merging the log into a stored table.

    The table lies in ``store_dir``, by default a new folder in the shared checkpoint folder.
    """
    from shift_audit.plans.current_shifts import current_shifts, merge_shifts
    from shift_audit.session import new_work_dir

    columns = ("row_id", "email", "start_ts", "end_ts", "work_type", "in_violation", "updated_ts")
    root = store_dir or new_work_dir(spark, "current-shifts")
    merge_shifts(read_shifts(spark, data_dir, columns), root)
    return current_shifts(spark, root)


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates each logged shift covers."""
    from shift_audit.operators.coverage import shift_days as expand

    return expand(read_shifts(spark, data_dir, ("row_id", "start_ts", "end_ts")))


def days_worked_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct covered dates per person and week across the whole log."""
    from shift_audit.operators.coverage import days_worked_per_week as per_week

    return per_week(read_shifts(spark, data_dir, ("email", "start_ts", "end_ts")))


def hours_logged_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per person and week from shift times beside the reported hours."""
    return _analytics().hours_logged_per_week(
        read_shifts(spark, data_dir, ("email", "start_ts", "end_ts", "hours_worked"))
    )


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weeks with shifts logged after the week's report was due."""
    return _analytics().late_entries(read_shifts(spark, data_dir, ("email", "start_ts", "logged_ts")))


def violation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged shifts per program, month and rule text."""
    return _analytics().violation_rule_counts(read_shifts(spark, data_dir))


def resq_usage_by_program_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched-type shifts per program, week and spelling."""
    return _analytics().resq_usage_by_program_week(read_shifts(spark, data_dir))


def approx_trainees_per_program_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trainees per program and week."""
    return _analytics().approx_trainees_per_program_week(read_shifts(spark, data_dir))


def approx_logging_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile logging delay per program and month."""
    return _analytics().approx_logging_lag_quantiles(
        read_shifts(spark, data_dir, ("program", "end_ts", "logged_ts"))
    )


def person_week_compliance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every trainee in every week of the span."""
    return _analytics().person_week_compliance_matrix(
        read_shifts(spark, data_dir), read_table(spark, data_dir, ROSTER), span_weeks()
    )


def program_weekly_compliance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster trainees per program and week by status, with the complete share."""
    a = _analytics()
    roster = read_table(spark, data_dir, ROSTER)
    matrix = a.person_week_compliance_matrix(read_shifts(spark, data_dir), roster, span_weeks())
    return a.program_weekly_compliance_rates(matrix, roster)


def repeat_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster trainees who missed three or more weeks, with their longest run."""
    a = _analytics()
    matrix = a.person_week_compliance_matrix(
        read_shifts(spark, data_dir), read_table(spark, data_dir, ROSTER), span_weeks()
    )
    return a.repeat_missing_hours(matrix)


def month_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of every requested monthly report."""
    return _analytics().month_weeks(read_table(spark, data_dir, AUDIT_RUNS))


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting period, labels and history date of every requested run."""
    return _analytics().report_periods(read_table(spark, data_dir, AUDIT_RUNS))


# ------------------------------------------------------------ follow-ups


def notification_batches(spark: SparkSession, data_dir: str, as_of=DEFAULT_WEEKLY_AS_OF) -> DataFrame:
    """One mail batch per director or coordinator address of the weekly list."""
    from shift_audit.plans.followups import notification_batches as batches

    return batches(weekly_compliance_report(spark, data_dir, as_of))


def report_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined or left the weekly list from one week to the next."""
    from shift_audit.plans.followups import report_changes_between_runs as changes

    return changes(weekly_report_backfill(spark, data_dir), span_weeks())


def weekly_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly list membership beside the weekly lists of the same weeks."""
    from shift_audit.plans.followups import weekly_monthly_reconciliation as reconcile

    return reconcile(
        weekly_report_backfill(spark, data_dir),
        monthly_report_backfill(spark, data_dir),
        list(BACKFILL_MONTHS),
    )


def weekly_lists_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly list as it stood when due, compared with the list today's log gives."""
    from shift_audit.plans.followups import weekly_lists_as_sent as compare

    shifts = read_shifts(spark, data_dir, (*SHIFT_REPORT_COLUMNS, "logged_ts"))
    return compare(shifts, read_roster(spark, data_dir), read_directory(spark, data_dir), span_weeks())


# ------------------------------------------------------------ export ingestion


def ingest_shift_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shift rows from the cells of accepted shift export workbooks."""
    from shift_audit.sources.exports import ingest_shift_exports as ingest

    return ingest(read_table(spark, data_dir, EXPORT_CELLS))


def ingest_roster_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed roster rows from the cells of accepted roster export workbooks."""
    from shift_audit.sources.exports import ingest_roster_exports as ingest

    return ingest(read_table(spark, data_dir, EXPORT_CELLS))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report per export file."""
    from shift_audit.sources.exports import export_file_audit as audit

    return audit(read_table(spark, data_dir, EXPORT_CELLS))


# ------------------------------------------------------------ requested runs


def run_requested_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of every executed audit request, computed in one job."""
    from shift_audit.plans.runs import requested_audits

    shifts, roster, directory = _inputs(spark, data_dir)
    manifest, _, _ = requested_audits(shifts, roster, directory, read_table(spark, data_dir, AUDIT_RUNS))
    return manifest


def weekly_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly request's previous report under its history date."""
    from shift_audit.plans.runs import weekly_report_history as history

    shifts, roster, directory = _inputs(spark, data_dir)
    return history(shifts, roster, directory, read_table(spark, data_dir, AUDIT_RUNS))


# ------------------------------------------------------------ identities


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, provider numbers and institution IDs grouped into identities."""
    from shift_audit.operators.identity_graph import link_identities as link

    shifts = read_shifts(spark, data_dir, ("email", "npi"))
    roster = read_table(spark, data_dir, ROSTER).select("email", "npi", "person_id")
    return link(shifts, roster).drop("_identity_rank")


def match_people_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in the log matched to roster trainees by name and program alone."""
    from shift_audit.operators.name_match import match_people_by_name as match

    shifts = read_shifts(spark, data_dir, ("email", "person", "program"))
    return match(shifts, read_roster(spark, data_dir, ("row_id", "person_id", "last_name", "first_name", "program")))


def attribute_keyless_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift entries without an email attributed through linked identities."""
    from shift_audit.operators.identity_graph import attribute_keyless_shifts as attribute
    from shift_audit.operators.identity_graph import link_identities as link

    shifts = read_shifts(spark, data_dir, ("row_id", "email", "npi"))
    roster = read_table(spark, data_dir, ROSTER).select("email", "npi", "person_id")
    return attribute(shifts, link(shifts, roster))


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose times overlap another entry of the same trainee."""
    from shift_audit.operators.overlaps import overlapping_shifts as overlaps

    return overlaps(read_shifts(spark, data_dir, ("row_id", "email", "start_ts", "end_ts")))


def on_duty_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trainees on duty per program, over all time."""
    from shift_audit.operators.duty_census import countable_shifts, duty_census

    log = read_shifts(spark, data_dir, ("row_id", "email", "program", "start_ts", "end_ts", "updated_ts"))
    return duty_census(countable_shifts(log, ["program"]))


def copied_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weeks whose shift times repeat an earlier week of the same trainee."""
    from shift_audit.operators.copied_weeks import copied_weeks as find
    from shift_audit.operators.duty_census import countable_shifts

    return find(countable_shifts(read_shifts(spark, data_dir, ("row_id", "email", "start_ts", "end_ts", "updated_ts")), []))


def program_compliance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each program's share of missed weeks changed most, and how likely chance explains it."""
    from shift_audit.plans.compliance_breaks import program_compliance_breaks as breaks

    return breaks(program_weekly_compliance_rates(spark, data_dir))


def duty_hour_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duty-hour limits recomputed from shift times, beside the logged flags."""
    from shift_audit.plans.duty_hours import duty_hour_rule_evaluation as evaluate

    return evaluate(
        read_shifts(
            spark,
            data_dir,
            ("row_id", "email", "work_type", "start_ts", "end_ts", "in_violation", "updated_ts"),
        )
    )


def duty_hour_breach_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program and month, logged violation flags against breaches recomputed from times."""
    from shift_audit.plans.duty_hours import duty_hour_breach_reconciliation as reconcile

    return reconcile(
        read_shifts(
            spark,
            data_dir,
            ("row_id", "email", "program", "work_type", "start_ts", "end_ts", "in_violation", "updated_ts"),
        )
    )


def short_rest_between_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts starting less than eight hours after the trainee's previous shift ended."""
    from shift_audit.plans.duty_hours import short_rest_between_shifts as short_rest

    return short_rest(
        read_shifts(spark, data_dir, ("row_id", "email", "work_type", "start_ts", "end_ts", "in_violation", "updated_ts"))
    )


def publish_reports_from_workbooks(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Weekly and monthly reports published for every export date of the workbooks.

    They are written below ``reports_dir``, by default a new folder in the shared
    checkpoint folder.
    """
    from shift_audit.plans.workbook_runs import newest_files, publish_workbook_reports
    from shift_audit.session import new_work_dir

    files = newest_files(read_table(spark, data_dir, EXPORT_WORKBOOKS))
    root = reports_dir or new_work_dir(spark, "published-reports")
    return publish_workbook_reports(spark, files, read_directory(spark, data_dir), root)


def publish_reports_from_folder(
    spark: SparkSession, data_dir: str, workbooks_dir: str, reports_dir: str
) -> DataFrame:
    """Weekly and monthly reports published from a folder of .xlsx exports, one run per export date.

    ``data_dir`` holds the program directory. The workbooks stay where they are, and
    running the job again replaces the outputs of their dates in ``reports_dir``.
    """
    from shift_audit.plans.workbook_runs import publish_workbook_reports
    from shift_audit.sources.workbooks import read_workbooks

    return publish_workbook_reports(
        spark, read_workbooks(spark, workbooks_dir), read_directory(spark, data_dir), reports_dir
    )


def roster_history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trainee's program and status over successive roster workbooks."""
    from shift_audit.plans.workbook_runs import newest_files, roster_history

    return roster_history(newest_files(read_table(spark, data_dir, EXPORT_WORKBOOKS)))


def shift_log_from_exports(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One log from successive export workbooks, each shift with its trainee's roster line of that day.

    The log is kept in ``store_dir``, by default a new folder in the shared checkpoint folder.
    """
    from shift_audit.plans.current_shifts import shift_log_from_exports as merged_log
    from shift_audit.plans.workbook_runs import newest_files
    from shift_audit.session import new_work_dir

    files = newest_files(read_table(spark, data_dir, EXPORT_WORKBOOKS))
    return merged_log(spark, files, store_dir or new_work_dir(spark, "exported-shifts"))
