import os
import shutil

import pytest
from test_workbook_runs import _files

from shift_audit.__main__ import _value, available_jobs, main
from shift_audit import jobs


def test_jobs_are_listed():
    found = available_jobs()
    assert "weekly_compliance_report" in found and "overlapping_shifts" in found
    assert "span_weeks" not in found


def test_list_parameters_split():
    assert _value(jobs.weekly_compliance_report, "excluded_emails", "a@x.test") == ["a@x.test"]
    assert _value(jobs.weekly_compliance_report, "excluded_emails", "a@x.test,b@x.test") == ["a@x.test", "b@x.test"]
    assert _value(jobs.weekly_compliance_report, "marker", "ACGME") == "ACGME"


def test_run_writes_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "weekly")
    code = main(
        ["weekly_compliance_report", os.path.join(data_root, "sf0.001"), "--as-of", "2024-11-18",
         "--param", "excluded_emails=hours.interface.test@northvale-health.example", "--out", out]
    )
    assert code == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.email != "hours.interface.test@northvale-health.example" for r in rows)


def test_a_reporting_date_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["weekly_compliance_report", "/data"])
    assert "needs --as-of" in capsys.readouterr().err


def test_reports_from_a_folder_of_workbooks(spark, data_root, scratch_dir):
    exports, tables = os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "tables")
    os.makedirs(exports)
    os.makedirs(tables)
    shutil.copy(os.path.join(data_root, "sf0.001", "program_directory.parquet"), tables)
    for row in _files(spark).filter("content is not null").collect():
        with open(os.path.join(exports, row.file_name), "wb") as f:
            f.write(row.content)
    reports = os.path.join(scratch_dir, "reports")
    arguments = ["--param", f"workbooks_dir={exports}", "--param", f"reports_dir={reports}"]
    assert main(["publish_reports_from_folder", tables, *arguments, "--out", os.path.join(scratch_dir, "all")]) == 0
    detail = spark.read.parquet(os.path.join(reports, "weekly_detail")).collect()
    assert {r.email for r in detail} == {"jo@x.test", "al@x.test"}

    # A corrected load of the date takes back its rejections.
    for name in ("hours_01_15_2024_b.xlsx", "hours_01_15_2024_c.xlsx"):
        os.rename(os.path.join(exports, name), os.path.join(scratch_dir, name))
    assert main(["publish_reports_from_folder", tables, *arguments, "--out", os.path.join(scratch_dir, "all")]) == 0
    rejected = spark.read.parquet(os.path.join(reports, "quarantined_workbooks")).collect()
    assert not {r.file_name for r in rejected} & {"hours_01_15_2024_b.xlsx", "hours_01_15_2024_c.xlsx"}
