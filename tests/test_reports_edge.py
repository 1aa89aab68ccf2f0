from datetime import date

from edge_fixture import ALLOWED, edge_tables

from shift_audit.operators.rollups import report_summary
from shift_audit.plans import reports

WK = "01/07/2024-01/13/2024"
W1 = "2023-12-31 to 2024-01-06"
W2 = "2024-01-07 to 2024-01-13"
W3 = "2024-01-14 to 2024-01-20"
W4 = "2024-01-21 to 2024-01-27"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_report_matches_hand_derived_rows(spark):
    shifts, roster, directory = edge_tables(spark)
    report = reports.weekly_compliance_report(
        shifts, roster, directory, date(2024, 1, 15),
        excluded_emails=["test@x.test"], allowed_programs=ALLOWED,
    )
    cols = ["email", "first_name", "last_name", "program", "resq", "violations", "missing_weeks", "director_email"]
    assert _rows(report, cols) == sorted([
        ("absent@x.test", "Abe", "Absent", "A-ACGME", None, None, WK, "D1@x.test"),
        ("blank@x.test", "Bo", "Blank", "A-ACGME", None, "", None, "D1@x.test"),
        ("chief@x.test", None, "Chief", "A-ACGME", "Yes", None, WK, "D1@x.test"),
        ("ghost@x.test", "Gus", "Ghost", "A-ACGME", None, None, WK, "D1@x.test"),
        ("late@x.test", "Lee", "Late", "B-ACGME", None, None, WK, "d2@x.test"),
        ("late@x.test", "Lee", "Late", "B-ACGME", None, None, WK, "d3@x.test"),
        ("viol@x.test", "Val", "Viol", "A-ACGME", None, "01/08/2024 80 Hr", None, "D1@x.test"),
    ])
    assert list(report.columns) == list(reports.WEEKLY_COLUMNS)
    summary = report_summary(report).collect()
    assert [r.full_summary for r in summary] == ["A-ACGME → 5 trainees\nB-ACGME → 2 trainees"]


def test_monthly_report_matches_hand_derived_rows(spark):
    shifts, roster, directory = edge_tables(spark)
    report = reports.monthly_compliance_report(
        shifts, roster, directory, date(2024, 2, 5), allowed_programs=ALLOWED
    )
    cols = ["email", "first_name", "last_name", "program", "resq", "violations", "missing_weeks", "director_email"]
    all4 = ", ".join([W1, W2, W3, W4])
    assert _rows(report, cols) == sorted([
        ("absent@x.test", "Abe", "Later", "A-ACGME", None, None, all4, "D1@x.test"),
        ("blank@x.test", "Bo", "Blank", "A-ACGME", None, "01/08/2024 nan", None, "D1@x.test"),
        ("chief@x.test", None, "Chief", "A-ACGME", "Yes", None, W2, "D1@x.test"),
        ("late@x.test", "Lee", "Late", "B-ACGME", None, None, all4, "d2@x.test"),
        ("other@x.test", "Oli", "Other", "C-Other", None, None, all4, "d4@x.test"),
        ("sat@x.test", "Sam", "Sat", "A-ACGME", "Yes", None, all4, "D1@x.test"),
        ("test@x.test", "Tes", "Test", "A-ACGME", None, None, all4, "D1@x.test"),
        ("viol@x.test", "Val", "Viol", "A-ACGME", None,
         "01/08/2024 80 Hr, 01/10/2024 nan, 12/31/2023 Day Off", ", ".join([W3, W4]), "D1@x.test"),
    ])
    assert list(report.columns) == list(reports.MONTHLY_COLUMNS)
    counts = reports.monthly_program_counts(report, directory)
    assert _rows(counts, ["program", "trainee_count"]) == [("A-ACGME", 6), ("B-ACGME", 1), ("C-Other", 1)]
