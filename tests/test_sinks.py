"""Writers replace a period's output on a rerun, also when the new result is empty."""

from datetime import date, datetime

from edge_fixture import edge_tables

from shift_audit.plans.runs import write_history, write_requested_audits
from shift_audit.sources.sinks import read_period_table, write_period

RUNS_SCHEMA = (
    "run_id bigint, as_of date, cadence string, requested_ts timestamp_ntz, requested_by string, "
    "allowed_programs array<string>, excluded_emails array<string>, program_marker string"
)


def _runs(spark):
    rows = [
        (1, date(2024, 1, 15), "weekly", datetime(2024, 1, 15, 8), "office", None, ["test@x.test"], "ACGME"),
        (2, date(2024, 1, 15), "weekly", datetime(2024, 1, 15, 9), "office", None, None, "ACGME"),
        (3, date(2024, 1, 18), "weekly", datetime(2024, 1, 18, 8), "office", ["B-ACGME"], None, None),
        (4, date(2024, 2, 5), "monthly", datetime(2024, 2, 5, 8), "office", ["A-ACGME", "B-ACGME", "C-Other"], None, None),
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def test_write_period_replaces_with_empty(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    write_period(df, scratch_dir, "detail", "as_of", "2024-01-15")
    write_period(df.filter("n > 1"), scratch_dir, "detail", "as_of", "2024-01-15")
    write_period(df, scratch_dir, "detail", "as_of", "2024-01-22")
    rows = read_period_table(spark, scratch_dir, "detail").collect()
    assert [(str(r.as_of), r.n) for r in rows] == [("2024-01-22", 1)]


def test_requested_runs_write_and_rerun(spark, scratch_dir):
    shifts, roster, directory = edge_tables(spark)
    manifest = {r.run_id: r for r in write_requested_audits(shifts, roster, directory, _runs(spark), scratch_dir).collect()}
    # Two requests for the same date and cadence run once: the later one.
    assert sorted(manifest) == [2, 3, 4]
    assert manifest[3].detail_rows == 2 and manifest[3].summary == "B-ACGME → 2 trainees"
    assert manifest[4].period_start == date(2023, 12, 31) and manifest[4].period_end == date(2024, 1, 27)
    weekly = read_period_table(spark, scratch_dir, "weekly_detail")
    assert weekly.filter("as_of = '2024-01-15'").count() == manifest[2].detail_rows
    counts = read_period_table(spark, scratch_dir, "monthly_program_counts").collect()
    assert sorted((r.program, r.trainee_count) for r in counts) == [("A-ACGME", 6), ("B-ACGME", 1), ("C-Other", 1)]
    # Rerun after the late trainee's coordinator fixed the roster: their rows go.
    fixed_shifts = shifts.filter("email <> 'late@x.test' or email is null")
    fixed_roster = roster.filter("email <> 'late@x.test' or email is null")
    write_requested_audits(fixed_shifts, fixed_roster, directory, _runs(spark), scratch_dir)
    again = read_period_table(spark, scratch_dir, "weekly_detail").filter("as_of = '2024-01-18'")
    assert again.count() == 0
    summary = read_period_table(spark, scratch_dir, "weekly_summary").filter("as_of = '2024-01-18'").collect()
    assert [r.full_summary for r in summary] == [""]


def test_history_keeps_previous_reports(spark, scratch_dir):
    shifts, roster, directory = edge_tables(spark)
    dates = write_history(shifts, roster, directory, _runs(spark), scratch_dir)
    # The Thursday request files the Monday report under the Monday.
    assert dates == [date(2024, 1, 15)]
    stored = read_period_table(spark, scratch_dir, "weekly_history").collect()
    assert {r.email for r in stored} >= {"absent@x.test", "viol@x.test"}
