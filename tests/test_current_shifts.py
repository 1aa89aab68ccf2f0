"""Stored shift logs: merges in any order, repeats, compaction and roster lines (made-up entries)."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from test_workbook_runs import _files

from shift_audit.plans.analytics import latest_shift_versions
from shift_audit.plans.current_shifts import (
    compact_shifts,
    current_shifts,
    merge_shifts,
    roster_on_day,
    shift_log_from_exports,
    store_clean_log,
)
from shift_audit.sources.keyed_store import unused_parts

SCHEMA = (
    "row_id long, email string, start_ts timestamp_ntz, end_ts timestamp_ntz, work_type string, "
    "in_violation string, updated_ts timestamp_ntz"
)


def made_up_entries():
    rng = random.Random(4)
    rows = []
    for k in range(60):
        start = datetime(2024, 11, 3, 8) + timedelta(days=rng.choice([0, 1, 8, 20]))
        email = rng.choice([" A@x.test", "a@x.test", "b@x.test", None])
        updated = datetime(2024, 12, 1) + timedelta(days=rng.randint(0, 2))
        rows.append((k, email, rng.choice([start, start, None]), start + timedelta(hours=k), str(k), None, updated))
    return rows


def test_merges_in_any_order_and_again(spark, scratch_dir):
    rows = made_up_entries()
    expected = sorted(latest_shift_versions(spark.createDataFrame(rows, SCHEMA)).collect())
    order = [rows[20:], rows[:30], rows[10:40]]
    for place, batches in enumerate((order, order[::-1])):
        root = os.path.join(scratch_dir, str(place))
        for batch in batches:
            merge_shifts(spark.createDataFrame(batch, SCHEMA), root)
        stored = current_shifts(spark, root)
        assert sorted(stored.select(*expected[0].__fields__).collect()) == expected

    before = stored.persist()
    parts = unused_parts(spark, root)
    compact_shifts(spark, root)
    assert parts == [] and len(unused_parts(spark, root)) >= 4
    merge_shifts(spark.createDataFrame(rows, SCHEMA), root)
    assert sorted(current_shifts(spark, root).collect()) == sorted(before.collect())


def test_a_merge_that_stops_changes_nothing(spark, scratch_dir, monkeypatch):
    from shift_audit.sources import keyed_store

    rows = made_up_entries()
    merge_shifts(spark.createDataFrame(rows[:20], SCHEMA), scratch_dir)
    before = sorted(current_shifts(spark, scratch_dir).collect())
    commit = keyed_store._commit
    monkeypatch.setattr(keyed_store, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_shifts(spark.createDataFrame(rows, SCHEMA), scratch_dir)
    assert sorted(current_shifts(spark, scratch_dir).collect()) == before
    monkeypatch.setattr(keyed_store, "_commit", commit)
    merge_shifts(spark.createDataFrame(rows, SCHEMA), scratch_dir)
    assert sum(r["versions"] for r in current_shifts(spark, scratch_dir).collect()) == sum(r[1] is not None and r[2] is not None for r in rows)


def test_log_from_workbooks_again(spark, scratch_dir):
    for _ in range(2):
        (row,) = shift_log_from_exports(spark, _files(spark), scratch_dir).collect()
        assert (row.email, row.start_ts, row.end_ts) == ("jo@x.test", datetime(2024, 1, 8, 8), datetime(2024, 1, 8, 12))
        assert (row.in_violation, row.first_export, row.last_export) == ("Yes", date(2024, 1, 15), date(2024, 1, 15))
        assert row.roster_program is None


def test_roster_line_of_the_day(spark):
    days = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]
    dates = spark.createDataFrame([(d,) for d in days], "export_date date")
    periods = spark.createDataFrame(
        [("2", days[0], days[1], "a", "P", "x"), ("1", days[1], None, "a", "Q", "y"), ("3", days[1], days[2], "a", "R", "z")],
        "person_id string, valid_from date, valid_to date, email string, program string, status string",
    )
    starts = {datetime(2023, 12, 31, 23): None, datetime(2024, 1, 7, 23): "P", datetime(2024, 1, 8): "Q", datetime(2024, 2, 1): "Q"}
    shifts = spark.createDataFrame([("a", s) for s in starts] + [("b", s) for s in starts], "email string, start_ts timestamp_ntz")
    got = roster_on_day(shifts, periods, dates).collect()
    assert {r.start_ts: r.roster_program for r in got if r.email == "a"} == starts
    assert [r.roster_program for r in got if r.email == "b"] == [None] * 4


def test_quarantine_is_written_beside_the_clean_log(spark, scratch_dir, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "shift_log.parquet"))
    for rows in (log, log.filter("row_id % 2 = 0")):
        store_clean_log(rows, scratch_dir)
        clean, doubtful = (spark.read.parquet(os.path.join(scratch_dir, t)) for t in ("clean_shifts", "quarantined_shifts"))
        assert clean.count() + doubtful.select("row_id").distinct().count() >= rows.select("row_id").distinct().count()
        assert clean.join(doubtful, "row_id").count() == 0
        assert clean.filter("start_ts is null or end_ts is null or end_ts < start_ts or email is null").count() == 0
