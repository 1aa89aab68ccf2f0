"""Time zones, mistyped ends, empty request lists and unreadable stores."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from shift_audit.operators.overlaps import overlapping_shifts
from shift_audit.plans import publish
from shift_audit.plans.analytics import unrostered_loggers
from shift_audit.plans.duty_hours import duty_hour_rule_evaluation, short_rest_between_shifts
from shift_audit.plans.runs import weekly_report_history
from shift_audit.sources.tables import read_directory, read_roster, read_shifts, read_table

SCHEMA = (
    "row_id long, email string, start_ts timestamp_ntz, end_ts timestamp_ntz, work_type string, "
    "in_violation string, updated_ts timestamp_ntz"
)


def _shifts(spark, times):
    rows = [(i, "a@x", start, end, "Ward", "No", start) for i, (start, end) in enumerate(times)]
    return spark.createDataFrame(rows, SCHEMA)


def test_durations_do_not_depend_on_the_time_zone(spark):
    # The clocks in New York went back at two in the night of 3 November 2024.
    night = datetime(2024, 11, 2, 22), datetime(2024, 11, 3, 6)
    shifts = _shifts(spark, [night, (datetime(2024, 11, 2, 23), datetime(2024, 11, 3, 7)), (datetime(2024, 11, 3, 10), datetime(2024, 11, 3, 12))])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r["overlap_seconds"] for r in overlapping_shifts(shifts).collect()} == {7 * 3600}
        rest = short_rest_between_shifts(shifts).collect()
        assert [(r["previous_end"], r["rest_hours"]) for r in rest] == [(datetime(2024, 11, 3, 7), 3.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_end_typed_a_year_late_changes_nothing_else(spark):
    good = [(datetime(2024, 10, d, 7), datetime(2024, 10, d, 15)) for d in (7, 8, 14, 15)]
    good += [(datetime(2024, 10, 15, 18), datetime(2024, 10, 15, 22))]
    late = (datetime(2024, 10, 9, 7), datetime(2025, 10, 9, 15))
    before, after = (
        {r["week_start"]: r.asDict() for r in duty_hour_rule_evaluation(_shifts(spark, times)).collect()}
        for times in (good, [*good, late])
    )
    assert [r["shifts_set_aside"] for _, r in sorted(after.items())] == [1, 0]
    for week, row in after.items():
        assert row | {"shifts": 0, "shifts_set_aside": 0} == before[week] | {"shifts": 0, "shifts_set_aside": 0}
    assert short_rest_between_shifts(_shifts(spark, [*good, late])).count() == 1


def test_history_without_weekly_requests_is_empty(spark, data_root):
    folder = f"{data_root}/sf0.001"
    runs = read_table(spark, folder, "audit_runs")
    inputs = read_shifts(spark, folder), read_roster(spark, folder), read_directory(spark, folder)
    none = weekly_report_history(*inputs, runs.filter("cadence = 'monthly'"))
    assert none.count() == 0
    assert none.dtypes == weekly_report_history(*inputs, runs).dtypes


def test_only_a_missing_store_means_no_previous_run(spark, scratch_dir, monkeypatch):
    day = datetime(2024, 11, 18).date()
    assert publish._previous_run(spark, f"{scratch_dir}/none", day) is None
    monkeypatch.setattr(publish, "read_period_table", lambda *a: spark.sql("SELECT missing"))
    with pytest.raises(AnalysisException):
        publish._previous_run(spark, scratch_dir, day)


def test_programs_are_gathered_for_unrostered_people_only(spark):
    day = datetime(2024, 10, 7)
    rows = [("a@x", f" P{i % 2}", day.replace(day=7 + i)) for i in range(6)] + [("a@x", None, None), ("b@x", "P0", day)]
    shifts = spark.createDataFrame(rows, "email string, program string, start_ts timestamp_ntz")
    roster = spark.createDataFrame([("B@x ", "Active")], "email string, status string")
    found = unrostered_loggers(shifts, roster)
    assert [tuple(r) for r in found.collect()] == [("a@x", 7, day, day.replace(day=12), ["P0", "P1"])]
    # The lists are made above the join, from one row per person and program.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_" in plan and "collect_" not in plan[plan.index("Join LeftAnti") :]
