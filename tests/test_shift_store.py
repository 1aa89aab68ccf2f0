"""A shift log stored by start week gives the same report from one week's folder."""

from edge_fixture import edge_tables

from shift_audit.jobs import weekly_compliance_report
from shift_audit.plans import reports
from shift_audit.sources.sinks import store_shifts_by_week
from shift_audit.sources.tables import table_path


def test_report_reads_its_week_only(spark, scratch_dir, capsys):
    shifts, roster, directory = edge_tables(spark)
    store_shifts_by_week(shifts, scratch_dir)
    roster.write.parquet(table_path(scratch_dir, "roster"))
    directory.write.parquet(table_path(scratch_dir, "program_directory"))
    report = weekly_compliance_report(spark, scratch_dir, as_of="2024-01-15")
    expected = reports.weekly_compliance_report(shifts, roster, directory, "2024-01-15")
    assert sorted(map(repr, report.collect())) == sorted(map(repr, expected.collect()))
    report.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(start_week" in plan or "PartitionFilters: [(start_week" in plan
