"""Streams consume arriving files once, across restarts, and end where batch jobs end."""

import os
from datetime import date, datetime

import pytest
from edge_fixture import edge_tables
from pyspark.sql import functions as F

from shift_audit.operators.coverage import days_worked_per_week
from shift_audit.operators.person_week import person_week_states
from shift_audit.plans.reports import weekly_report_backfill
from shift_audit.sources import snapshot
from shift_audit.streaming import incremental, missing_hours, person_weeks, shift_stream


def _arrivals(spark, landing, parts):
    """Append shift rows to the landing folder as new files."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)


def _shifts(spark):
    shifts, _, _ = edge_tables(spark)
    return shifts.withColumn("logged_ts", F.col("start_ts") + F.expr("INTERVAL 3 DAYS"))


def test_alerts_once_across_restarts(spark, scratch_dir):
    shifts = _shifts(spark)
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "alerts"))
    first, second = shifts.filter("row_id <= 8"), shifts.filter("row_id > 8")
    _arrivals(spark, landing, [first])
    shift_stream.run_violation_alerts(spark, landing, shifts.schema, ckpt, out)
    _arrivals(spark, landing, [second])
    shift_stream.run_violation_alerts(spark, landing, shifts.schema, ckpt, out)
    shift_stream.run_violation_alerts(spark, landing, shifts.schema, ckpt, out)
    got = sorted((r.row_id, r.message) for r in spark.read.parquet(out).collect())
    expected = sorted((r.row_id, r.message) for r in shift_stream.violation_alerts(shifts).collect())
    assert got == expected
    assert (12, "01/08/2024 80 Hr") in got and (13, "01/10/2024 nan") in got


def test_coverage_stream_matches_batch(spark, scratch_dir):
    shifts = _shifts(spark)
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "coverage"))
    # Late entries: an old week's shift arrives last.
    parts = [shifts.filter("row_id not in (3, 10)"), shifts.filter("row_id = 3"), shifts.filter("row_id = 10")]
    for part in parts:
        _arrivals(spark, landing, [part])
        shift_stream.run_weekly_coverage(spark, landing, shifts.schema, ckpt, out)
    shift_stream.run_weekly_coverage(spark, landing, shifts.schema, ckpt, out)
    got = sorted(tuple(r) for r in shift_stream.read_weekly_coverage(spark, out).collect())
    expected = sorted(tuple(r) for r in days_worked_per_week(shifts).collect())
    assert got == expected


def test_coverage_of_long_shifts_is_counted_without_listing_their_dates(spark):
    rows = [
        ("a", "2024-01-09 20:00", "2024-01-30 08:00"),
        ("a", "2024-01-07 08:00", "2024-01-07 18:00"),
        ("a", "2024-01-13 08:00", "2024-01-20 00:00"),
        ("b", "2024-01-13 08:00", "2035-01-13 18:00"),
        ("b", "2024-01-08 08:00", "2024-01-09 18:00"),
        ("c", "2024-01-10 08:00", "2024-01-09 18:00"),
        ("d", "2024-01-10 08:00", None),
        ("d", "2024-01-13 08:00", "2024-01-14 08:00"),
    ]
    shifts = spark.createDataFrame(rows, "email string, start_ts string, end_ts string").select(
        "email", F.to_timestamp_ntz("start_ts").alias("start_ts"), F.to_timestamp_ntz("end_ts").alias("end_ts"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    updates = shift_stream.weekly_coverage_updates(shifts)
    assert sorted(map(tuple, updates.collect())) == sorted(map(tuple, days_worked_per_week(shifts).collect()))
    assert "Generate" not in updates._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "run", [incremental.run_incremental_weekly_reports, person_weeks.run_person_week_lists]
)
def test_kept_lists_equal_backfill(spark, scratch_dir, run):
    """Entries before and after the kept weeks change nothing; a week without entries has its list."""
    shifts, roster, directory = edge_tables(spark)
    shifts = shifts.withColumn("logged_ts", F.col("start_ts"))
    weeks = [date(2024, 1, 7), date(2024, 1, 14), date(2024, 1, 28), date(2024, 2, 4)]
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "out"))
    for part in ("row_id % 3 = 0", "row_id % 3 = 1", "row_id % 3 = 2 and row_id < 9", "row_id % 3 = 2 and row_id >= 9"):
        _arrivals(spark, landing, [shifts.filter(part)])
        run(spark, landing, shifts.schema, roster, directory, weeks, ckpt, out)
    run(spark, landing, shifts.schema, roster, directory, weeks, ckpt, out)
    got = sorted(map(repr, incremental.read_weekly_lists(spark, out).collect()))
    expected = sorted(map(repr, weekly_report_backfill(shifts, roster, directory, weeks).collect()))
    assert got == expected
    assert any("2024, 2, 4" in row for row in got)


def test_snapshot_consumes_each_file_once(spark, scratch_dir):
    schema = "row_id bigint, file_name string, sheet_row int, cells array<string>"
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "snap"))
    files = {
        "hours_10_14_2024_a.xlsx": [(1, 1, ["h"]), (2, 2, ["x"])],
        "active_10_21_2024_a.xlsx": [(3, 1, ["h"]), (4, 2, ["y"])],
    }
    for name, rows in files.items():
        df = spark.createDataFrame([(r, name, s, c) for r, s, c in rows], schema).drop("file_name")
        df.coalesce(1).write.parquet(os.path.join(landing, f"file_name={name}"))
        snapshot.run_snapshot(spark, landing, ckpt, out)
        snapshot.run_snapshot(spark, landing, ckpt, out)
    got = sorted((r.run_date, r.file_name, r.sheet_row) for r in snapshot.read_snapshot(spark, out).collect())
    assert got == [
        (date(2024, 10, 14), "hours_10_14_2024_a.xlsx", 1),
        (date(2024, 10, 14), "hours_10_14_2024_a.xlsx", 2),
        (date(2024, 10, 21), "active_10_21_2024_a.xlsx", 1),
        (date(2024, 10, 21), "active_10_21_2024_a.xlsx", 2),
    ]
    assert os.path.isdir(landing)  # sources stay in place


def _planned_adaptively(df):
    return df._jdf.queryExecution().executedPlan().toString().startswith("AdaptiveSparkPlan")


def test_arrived_entries_are_aggregated_adaptively(spark, scratch_dir, monkeypatch):
    """The partitions of a small batch follow from its size, not from the session's partition count."""
    shifts, roster, directory = edge_tables(spark)
    shifts = shifts.withColumn("logged_ts", F.col("start_ts"))
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "out"))
    _arrivals(spark, landing, [shifts])
    adaptive = []

    def states(*args):
        made = person_week_states(*args)
        adaptive.append(_planned_adaptively(made))
        return made

    monkeypatch.setattr(person_weeks, "person_week_states", states)
    person_weeks.run_person_week_lists(
        spark, landing, shifts.schema, roster, directory, [date(2024, 1, 7)], ckpt, out
    )
    assert adaptive == [True]


def test_missing_hours_alerts_change_in_one_commit_per_arrival(spark, scratch_dir):
    """Made-up trainees: a completes the week late, b was in time, c never logs anything."""
    week = date(2024, 1, 7)
    schema = "email string, start_ts timestamp_ntz, end_ts timestamp_ntz, logged_ts timestamp_ntz"

    def entry(email, day, logged):
        return email, datetime(2024, 1, day, 8), datetime(2024, 1, day, 16), logged

    parts = [
        [entry("b@x", day, datetime(2024, 1, 13)) for day in range(7, 12)]
        + [entry("a@x", day, datetime(2024, 1, 13)) for day in range(7, 10)],
        [entry("z@x", 20, datetime(2024, 1, 20))],
        [entry("a@x", day, datetime(2024, 1, day + 11)) for day in (10, 11, 11)],
    ]
    roster = spark.createDataFrame([(i, f"{n}@x", "Resident") for i, n in enumerate("abc")], "row_id long, email string, status string")
    landing, ckpt, out = (os.path.join(scratch_dir, p) for p in ("landing", "ckpt", "out"))
    found = []
    for part in parts:
        _arrivals(spark, landing, [spark.createDataFrame(part, schema)])
        for _ in range(2):  # the second run finds nothing new
            missing_hours.run_missing_hours_alerts(
                spark, landing, spark.createDataFrame([], schema).schema, roster, [week], ckpt, out
            )
        found.append(sorted((r.email, r.days_at_due, r.closed_ts) for r in missing_hours.read_alerts(spark, out).collect()))
    open_alerts = [("a@x", 3, None), ("c@x", 0, None)]
    assert found == [[], open_alerts, [("a@x", 3, datetime(2024, 1, 22)), ("c@x", 0, None)]]
    assert spark.read.parquet(os.path.join(out, "manifest")).agg(F.max("commit")).first()[0] == len(parts)
