"""From workbooks to published reports and roster periods (made-up trainees and files)."""

import os
from datetime import date

from edge_fixture import edge_tables
from test_workbooks import _workbook

from shift_audit.plans.workbook_runs import publish_workbook_reports, roster_history
from shift_audit.sources.exports import ROSTER_EXPORT_COLUMNS, SHIFT_EXPORT_COLUMNS

FILES = "file_name string, content binary"


def _sheet(columns, rows):
    """A workbook without cell addresses; numbers are stored as dates, texts in place."""

    def cell(value):
        if value is None:
            return "<c/>"
        if isinstance(value, float):
            return f'<c s="1"><v>{value}</v></c>'
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    names = [name for name, _ in columns]
    lines = [names, *([row.get(name) for name in names] for row in rows)]
    body = "".join("<row>" + "".join(map(cell, line)) + "</row>" for line in lines)
    return _workbook(f"<sheetData>{body}</sheetData>", [], date_style=True)


def _person(person_id, email, program="A-ACGME", status="Resident"):
    return {"person_id": person_id, "last_name": "Doe", "email": email, "program": program, "status": status, "admin_email": "a@x.test"}


def _files(spark):
    # 45299 is 8 January 2024: five days from eight o'clock, then one flagged day.
    long = {"person": "Doe, Jo", "email": "JO@x.test", "program": "A-ACGME", "admin_email": "a@x.test", "start_ts": 45299 + 1 / 3, "end_ts": 45303.75}
    flagged = long | {"in_violation": "Yes", "rules_violated": "80 Hr", "end_ts": 45299.5}
    people = [_person("1", "jo@x.test"), _person("2", "al@x.test")]
    moved = [_person(" 1 ", "jo@x.test", "B-ACGME"), _person("3", "new@x.test")]
    wide = (*SHIFT_EXPORT_COLUMNS, ("extra", "string"))
    return spark.createDataFrame(
        [
            ("hours_01_15_2024_a.xlsx", bytearray(_sheet(SHIFT_EXPORT_COLUMNS, [long, flagged]))),
            ("active_01_15_2024_a.xlsx", bytearray(_sheet(ROSTER_EXPORT_COLUMNS, people))),
            # Deliberately broken files.
            ("hours_01_15_2024_b.xlsx", bytearray(_sheet(SHIFT_EXPORT_COLUMNS, [long])[:200])),
            ("hours_01_15_2024_c.xlsx", bytearray(_sheet(wide, [long]))),
            ("~$hours_01_15_2024_a.xlsx", bytearray(b"lock")),
            ("hours_13_45_2024_a.xlsx", bytearray(_sheet(SHIFT_EXPORT_COLUMNS, [long]))),
            ("active_01_22_2024_a.xlsx", bytearray(_sheet(ROSTER_EXPORT_COLUMNS, moved))),
            ("active_01_22_2024_b.xlsx", None),
        ],
        FILES,
    )


def test_reports_from_workbooks(spark, scratch_dir):
    _, _, directory = edge_tables(spark)
    for _ in range(2):  # publishing again replaces the same outputs
        rows = publish_workbook_reports(spark, _files(spark), directory, scratch_dir).collect()
        weekly = {r.email: (r.missing_weeks, r.violations) for r in rows if r.cadence == "weekly"}
        assert weekly == {
            "jo@x.test": (None, "01/08/2024 80 Hr"),
            "al@x.test": ("01/07/2024-01/13/2024", None),
        }
        assert {r.as_of for r in rows} == {date(2024, 1, 15)}
    rejected = spark.read.parquet(os.path.join(scratch_dir, "quarantined_workbooks")).collect()
    reasons = {r.file_name: r.reason for r in rejected}
    assert len(reasons) == len(rejected) == 5
    assert reasons["hours_01_15_2024_c.xlsx"] == "header has 27 cells"
    assert reasons["~$hours_01_15_2024_a.xlsx"] == reasons["hours_13_45_2024_a.xlsx"] == "not the name of an export"
    assert reasons["hours_01_15_2024_b.xlsx"].startswith("not a readable workbook")


def test_roster_periods(spark):
    got = {(r.person_id, r.valid_from): (r.valid_to, r.program) for r in roster_history(_files(spark)).collect()}
    first, second = date(2024, 1, 15), date(2024, 1, 22)
    assert got == {
        ("1", first): (second, "A-ACGME"),
        ("1", second): (None, "B-ACGME"),
        ("2", first): (second, "A-ACGME"),
        ("3", second): (None, "A-ACGME"),
    }
