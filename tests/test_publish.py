"""Publishing reports: reruns replace a period, history keeps the previous list."""

from datetime import date

from edge_fixture import ALLOWED, edge_tables

from shift_audit.plans.publish import publish_monthly_report, publish_weekly_report, read_history
from shift_audit.sources.sinks import read_period_table


def test_weekly_publish_and_history(spark, scratch_dir):
    shifts, roster, directory = edge_tables(spark)
    publish_weekly_report(
        spark, shifts, roster, directory, "2024-01-15", scratch_dir,
        excluded_emails=["test@x.test"], allowed_programs=ALLOWED,
    )
    first = read_period_table(spark, scratch_dir, "weekly_detail").collect()
    assert [r.email for r in first] == sorted(r.email for r in first)
    assert len(first) == 7
    # Thursday's run keeps Monday's list under Monday.
    publish_weekly_report(spark, shifts, roster, directory, "2024-01-18", scratch_dir, allowed_programs=["B-ACGME"])
    history = read_history(spark, scratch_dir, date(2024, 1, 15)).collect()
    assert len(history) == 7 and {r.history_date for r in history} == {date(2024, 1, 15)}
    # A rerun of Thursday after the data changed replaces its list, even with nothing left.
    fixed = shifts.filter("email <> 'late@x.test' or email is null")
    fixed_roster = roster.filter("email <> 'late@x.test' or email is null")
    publish_weekly_report(spark, fixed, fixed_roster, directory, "2024-01-18", scratch_dir, allowed_programs=["B-ACGME"])
    thursday = read_period_table(spark, scratch_dir, "weekly_detail").filter("as_of = '2024-01-18'")
    assert thursday.count() == 0
    summary = read_period_table(spark, scratch_dir, "weekly_summary").filter("as_of = '2024-01-18'").collect()
    assert [r.full_summary for r in summary] == [""]


def test_monthly_publish(spark, scratch_dir):
    shifts, roster, directory = edge_tables(spark)
    publish_monthly_report(spark, shifts, roster, directory, "2024-02-05", scratch_dir, allowed_programs=ALLOWED)
    publish_monthly_report(spark, shifts, roster, directory, "2024-02-05", scratch_dir, allowed_programs=ALLOWED)
    detail = read_period_table(spark, scratch_dir, "monthly_detail").collect()
    assert len(detail) == 8 and {str(r.month_start) for r in detail} == {"2024-01-01"}
    counts = read_period_table(spark, scratch_dir, "monthly_program_counts").collect()
    assert [(r.program, r.trainee_count) for r in counts] == [("A-ACGME", 6), ("B-ACGME", 1), ("C-Other", 1)]
