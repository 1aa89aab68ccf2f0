"""A small hand-built audit: roster, directory and shifts with known reports.

All names and addresses are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

ROSTER_SCHEMA = (
    "row_id bigint, email string, first_name string, last_name string, program string, "
    "admin_email string, status string"
)
ROSTER_ROWS = [
    (1, "Clean@x.test", "Cal", "Clean", "A-ACGME", "a@x.test", "Resident"),
    (2, "absent@x.test", None, "Absent", "A-ACGME", "a@x.test", None),
    (3, "absent@x.test", "Abe", "Later", "A-ACGME", "a@x.test", "Resident"),
    (4, "chief@x.test", "Chi", "Chief", "A-ACGME", "a@x.test", "Chief Resident"),
    (5, "sat@x.test", "Sam", "Sat", "A-ACGME", "a@x.test", "Resident"),
    (6, "late@x.test", "Lee", "Late", "B-ACGME", None, "Resident"),
    (7, "viol@x.test", "Val", "Viol", "A-ACGME", "a@x.test", "Resident"),
    (8, "test@x.test", "Tes", "Test", "A-ACGME", "a@x.test", "Resident"),
    (9, "other@x.test", "Oli", "Other", "C-Other", "c@x.test", "Resident"),
    (10, None, "No", "Key", "A-ACGME", "a@x.test", "Resident"),
]

DIRECTORY_SCHEMA = (
    "row_id bigint, program string, director_first_name string, director_last_name string, "
    "director_email string, coordinator string, admin_email string"
)
DIRECTORY_ROWS = [
    (1, "A-ACGME", "Dana", "One", "D1@x.test", "Adams, Ari", "A@x.test"),
    (2, "B-ACGME", "Drew", "Two", "d2@x.test", "Solo", None),
    (3, "B-ACGME", "Dale", "Three", "d3@x.test", None, None),
    (4, "c-other", "Dion", "Four", "d4@x.test", None, "c@x.test"),
]

SHIFT_SCHEMA = (
    "row_id bigint, email string, person string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "work_type string, in_violation string, rules_violated string, program string, admin_email string"
)


def _t(text):
    return datetime.fromisoformat(text)


_SHIFTS = [
    (1, "CLEAN@x.test", "Clean, Cal", "2024-01-01 08:00:00", "2024-01-05 17:00:00", "Clinical", "No", None),
    (2, "clean@x.test", "Clean, Cal", "2024-01-07 00:00:00", "2024-01-11 00:00:00", "Clinical", "No", None),
    (3, "clean@x.test", "Clean, Cal", "2024-01-15 08:00:00", "2024-01-19 17:00:00", None, None, None),
    (4, "clean@x.test", "Clean, Cal", "2024-01-22 08:00:00", "2024-01-26 17:00:00", "Clinical", "No", None),
    (5, "clean@x.test", "Clean, Cal", "2024-01-29 08:00:00", "2024-01-29 17:00:00", "Clinical", "Yes", "80 Hr"),
    (6, "chief@x.test", "Chief", "2024-01-09 08:00:00", "2024-01-09 17:00:00", "ResQ Working", "No", None),
    (7, "sat@x.test", "Sat, Sam", "2024-01-08 08:00:00", "2024-01-10 17:00:00", "resq backup", "No", None),
    (8, "sat@x.test", "Sat, Sam", "2024-01-13 20:00:00", "2024-01-14 06:00:00", "Clinical", "No", None),
    (9, "late@x.test", "Late, Lee", "2024-01-13 23:59:30", "2024-01-14 08:00:00", "Clinical", "Yes", "Call"),
    (10, "viol@x.test", "Viol, Val", "2023-12-31 08:00:00", "2024-01-04 17:00:00", "Clinical", "Yes", "Day Off"),
    (11, "viol@x.test", "Viol, Val", "2024-01-08 08:00:00", "2024-01-12 17:00:00", "Clinical", "Yes", "80 Hr"),
    (12, "viol@x.test", "Viol, Val", "2024-01-08 18:00:00", "2024-01-08 20:00:00", "Clinical", "YES", "80 Hr"),
    (13, "viol@x.test", "Viol, Val", "2024-01-10 08:00:00", "2024-01-10 09:00:00", "Clinical", "Yes", None),
    (14, "ghost@x.test", "Ghost, Gus", "2024-01-12 08:00:00", "2024-01-07 08:00:00", "Clinical", "No", None),
    (15, "blank@x.test", "Blank, Bo", "2024-01-08 08:00:00", "2024-01-12 17:00:00", "Clinical", " y ", None),
    (16, None, "Key, No", "2024-01-09 08:00:00", "2024-01-09 17:00:00", "ResQ Working", "Yes", "Call"),
]
SHIFT_ROWS = [
    (r, e, p, _t(s), _t(t), w, v, rule, "A-ACGME", "a@x.test")
    for (r, e, p, s, t, w, v, rule) in _SHIFTS
]

ALLOWED = ["A-ACGME", "B-ACGME", "C-Other"]


def edge_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    shifts = spark.createDataFrame(SHIFT_ROWS, SHIFT_SCHEMA)
    roster = spark.createDataFrame(ROSTER_ROWS, ROSTER_SCHEMA)
    directory = spark.createDataFrame(DIRECTORY_ROWS, DIRECTORY_SCHEMA)
    return shifts, roster, directory
