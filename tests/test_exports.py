"""Typed tables from made-up export cells, including malformed files."""

from datetime import date, datetime

from pyspark.sql import functions as F

from shift_audit.sources import exports
from shift_audit.sources.sinks import load_exports, read_loaded_exports

SCHEMA = "row_id bigint, file_name string, sheet_row int, cells array<string>"
HOURS_HEADER = [f"h{i}" for i in range(26)]


def _shift_cells(npi, start, end, hours="4.00", email="A@X.test"):
    row = [None] * 26
    row[0], row[1], row[5], row[6], row[7] = npi, "Doe, Jo", start, end, hours
    row[9], row[20], row[21], row[23] = "10/28/2024", "2024-10-13 14:30:00", "10/12/2024 3:30 PM", email
    return row


def _cells(spark):
    good = "hours_10_14_2024_site1.xlsx"
    wide = "hours_10_21_2024_site2.xlsx"
    roster = "active_10_14_2024_site1.xlsx"
    rows = [
        (1, good, 1, HOURS_HEADER),
        (2, good, 2, _shift_cells("1", "10/12/2024 10:30", "10/12/2024 2:30 PM")),
        (3, good, 3, _shift_cells("2", "2024-10-12 05:00:00", "TBD", hours="x")),
        (4, good, 4, HOURS_HEADER),  # header repeated mid-file
        (5, good, 5, _shift_cells("3", "2/30/2024 10:00", "45234.5")),  # impossible date, serial number
        (6, good, 6, _shift_cells("4", "10/13/2024 12:15 AM", "10/13/2024 12:45 PM")),
        (7, good, 7, [None] * 26),  # trailing empty row
        (8, wide, 1, HOURS_HEADER + ["extra"]),
        (9, wide, 2, _shift_cells("5", "10/20/2024 8:00", "10/20/2024 9:00") + [None]),
        (10, roster, 1, [f"r{i}" for i in range(14)]),
        (11, roster, 2, ["T1", "Doe", "Jo", None, "1", "A@X.test", "Dept", "P-ACGME", "Dir", "Resident", "7/1/2023", "2026-06-30", "c@x.test", "Co, Ord"]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_shift_exports_bind_and_parse(spark):
    out = {r.sheet_row: r for r in exports.ingest_shift_exports(_cells(spark)).collect()}
    assert sorted(out) == [2, 3, 5, 6]
    assert out[2].start_ts == datetime(2024, 10, 12, 10, 30) and out[2].end_ts == datetime(2024, 10, 12, 14, 30)
    assert out[3].end_ts is None and out[3].hours_worked is None
    assert out[5].start_ts is None and out[5].end_ts is None
    assert out[6].start_ts == datetime(2024, 10, 13, 0, 15)
    assert out[2].rotation_start == date(2024, 10, 28)
    assert out[2].email == "A@X.test"  # text copied unchanged
    assert out[2].hours_worked == 4.0


def test_roster_exports(spark):
    rows = exports.ingest_roster_exports(_cells(spark)).collect()
    assert len(rows) == 1
    assert rows[0].program_start == date(2023, 7, 1) and rows[0].program_end == date(2026, 6, 30)


def test_file_audit_and_rejections(spark):
    audit = {r.file_name: r for r in exports.export_file_audit(_cells(spark)).collect()}
    good = audit["hours_10_14_2024_site1.xlsx"]
    assert (good.kind, good.header_cells, good.accepted) == ("hours", 26, True)
    assert (good.data_rows, good.blank_rows, good.repeated_headers, good.bad_timestamps) == (4, 1, 1, 3)
    wide = audit["hours_10_21_2024_site2.xlsx"]
    assert (wide.accepted, wide.header_cells, wide.bad_timestamps) == (False, 27, 0)
    rejected = exports.rejected_files(_cells(spark)).collect()
    assert [r.file_name for r in rejected] == ["hours_10_21_2024_site2.xlsx"]


def test_loading_twice_adds_no_rows(spark, scratch_dir):
    cells = _cells(spark)
    load_exports(cells, "hours", scratch_dir)
    load_exports(cells, "hours", scratch_dir)
    loaded = read_loaded_exports(spark, scratch_dir, "hours")
    assert loaded.count() == 4
    assert loaded.select("export_date").distinct().collect()[0].export_date == date(2024, 10, 14)
    quarantined = spark.read.parquet(f"{scratch_dir}/hours_quarantine").collect()
    assert [r.file_name for r in quarantined] == ["hours_10_21_2024_site2.xlsx"]


def test_export_date_from_file_name(spark):
    df = spark.createDataFrame([("hours_11_04_2024_site00d.xlsx",), ("odd.xlsx",)], "f string")
    assert [r.d for r in df.select(exports.export_date("f").alias("d")).collect()] == [date(2024, 11, 4), None]
    assert df.select(F.lit(1)).count() == 2
