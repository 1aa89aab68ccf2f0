"""Properties that hold for any input: partitioning, monotonic coverage, counts."""

import os
from datetime import date, datetime, timedelta

from edge_fixture import edge_tables
from pyspark.sql import functions as F

from shift_audit.operators.coverage import days_worked_per_week
from shift_audit.plans import reports
from shift_audit.plans.findings import no_entry_findings, partial_coverage_findings
from shift_audit.policy import MONTHLY, WEEKLY
from shift_audit.sources.tables import read_directory, read_roster, read_shifts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    shifts, roster, directory = read_shifts(spark, data_dir), read_roster(spark, data_dir), read_directory(spark, data_dir)
    base = _rows(reports.weekly_compliance_report(shifts, roster, directory, date(2024, 11, 18)))
    shuffled = _rows(
        reports.weekly_compliance_report(
            shifts.repartition(7, "row_id"), roster.repartition(3), directory.repartition(2), date(2024, 11, 18)
        )
    )
    assert base == shuffled
    monthly = _rows(reports.monthly_compliance_report(shifts, roster, directory, date(2024, 12, 2)))
    monthly_shuffled = _rows(reports.monthly_compliance_report(shifts.repartition(5), roster, directory, date(2024, 12, 2)))
    assert monthly == monthly_shuffled


def test_adding_a_shift_never_lowers_days_worked(spark):
    shifts, _, _ = edge_tables(spark)
    before = {(r.email, r.week_start): r.days_worked for r in days_worked_per_week(shifts).collect()}
    extra = spark.createDataFrame(
        [(99, "viol@x.test", "Viol, Val", datetime(2024, 1, 9, 20), datetime(2024, 1, 11, 4), "Clinical", "No", None, "A-ACGME", "a@x.test")],
        shifts.schema,
    )
    after = {(r.email, r.week_start): r.days_worked for r in days_worked_per_week(shifts.unionByName(extra)).collect()}
    assert all(after[k] >= v for k, v in before.items())


def test_no_entry_and_partial_are_disjoint(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    shifts, roster = read_shifts(spark, data_dir), read_roster(spark, data_dir)
    for policy, as_of in ((WEEKLY, date(2024, 11, 18)), (MONTHLY, date(2024, 12, 2))):
        missing = no_entry_findings(shifts, roster, as_of, policy).select("email", "week_start")
        partial = partial_coverage_findings(shifts, as_of, policy).select("email", "week_start")
        assert missing.join(partial, ["email", "week_start"]).count() == 0


def test_program_counts_sum_to_report_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    shifts, roster, directory = read_shifts(spark, data_dir), read_roster(spark, data_dir), read_directory(spark, data_dir)
    report = reports.monthly_compliance_report(shifts, roster, directory, date(2024, 12, 2)).persist()
    counts = reports.monthly_program_counts(report, directory)
    # Counted rows fan out again through the same contact join.
    per_program = {r.program: r.trainee_count for r in counts.select("program", "trainee_count").distinct().collect()}
    assert sum(per_program.values()) == report.count()
    assert all(v > 0 for v in per_program.values())


def test_backfill_equals_single_weeks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    shifts, roster, directory = read_shifts(spark, data_dir), read_roster(spark, data_dir), read_directory(spark, data_dir)
    weeks = [date(2024, 10, 6), date(2024, 11, 10)]
    backfill = reports.weekly_report_backfill(shifts, roster, directory, weeks)
    for w in weeks:
        single = reports.weekly_compliance_report(shifts, roster, directory, w + timedelta(days=7))
        assert _rows(backfill.filter(F.col("week_start") == F.lit(w)).drop("week_start")) == _rows(single)


def test_duplicate_members_match_duplicate_groups(spark, data_root):
    """Exploding each group's row_ids gives exactly the per-entry membership rows."""
    from shift_audit.plans.analytics import duplicate_shift_entries, duplicate_shift_members
    from shift_audit.sources.tables import read_table

    shifts = read_table(spark, os.path.join(data_root, "odd"), "shift_log")
    grouped = duplicate_shift_entries(shifts).select(
        "first_row_id", F.explode("row_ids").alias("row_id"), "copies"
    )
    members = duplicate_shift_members(shifts)
    assert members.count() > 0
    assert grouped.exceptAll(members).count() == 0 and members.exceptAll(grouped).count() == 0
