"""Weekly lists as they stood when due, against today's log (made-up trainees)."""

from datetime import date, datetime

from edge_fixture import edge_tables
from pyspark.sql import functions as F

from shift_audit.plans.followups import weekly_lists_as_sent


def test_outcomes(spark):
    shifts, roster, directory = edge_tables(spark)
    due = datetime(2024, 1, 15)
    # The week's list of 7 January: entries 2 and 12 are late, and entry 13 is logged when the list is due.
    late = F.col("row_id").isin(2, 12, 13)
    shifts = shifts.withColumn("logged_ts", F.when(late, F.lit(due)).otherwise(F.col("start_ts")).cast("timestamp_ntz"))
    rows = weekly_lists_as_sent(shifts, roster, directory, [date(2024, 1, 7)]).collect()
    got = {r.email: (r.outcome, r.late_shifts) for r in rows}
    assert got["clean@x.test"] == ("cleared", 1)
    assert got["absent@x.test"] == ("same", 0)
    # Both late entries are flagged, but their messages were on the list or are missing.
    assert got["viol@x.test"] == ("same", 2)
    assert all(r.week_start == date(2024, 1, 7) for r in rows)


def test_late_flag_adds_and_changes(spark):
    shifts, roster, directory = edge_tables(spark)
    on_time = datetime(2024, 1, 14, 23, 59)
    logged = F.when(F.col("row_id").isin(11, 15), F.lit(datetime(2024, 3, 1))).otherwise(F.lit(on_time))
    rows = weekly_lists_as_sent(
        shifts.withColumn("logged_ts", logged.cast("timestamp_ntz")), roster, directory, [date(2024, 1, 7)]
    ).collect()
    got = {r.email: (r.outcome, r.late_shifts) for r in rows}
    assert got["blank@x.test"] == ("added", 1)
    assert got["viol@x.test"] == ("changed", 1)
