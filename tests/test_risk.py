"""The estimate of missed weeks: its error on the sample log, and what it may depend on."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shift_audit.jobs import SPAN_LAST_WEEK, span_weeks
from shift_audit.plans.analytics import current_roster, person_week_compliance_matrix
from shift_audit.plans.risk import missing_hours_risk
from shift_audit.sources.tables import read_shifts, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_risk_beats_the_overall_share(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    shifts = read_shifts(spark, folder, ("email", "start_ts", "end_ts", "logged_ts", "work_type", "in_violation"))
    roster = read_table(spark, folder, "roster")
    matrix = person_week_compliance_matrix(shifts, roster, span_weeks()).filter("on_roster")
    outcomes = matrix.select("email", "week_start", F.col("status").isin("no_entry", "partial").cast("double").alias("missed")).toPandas()
    last = outcomes[outcomes.week_start == SPAN_LAST_WEEK].set_index("email").missed
    share = outcomes[outcomes.week_start != SPAN_LAST_WEEK].missed.mean()
    risk = missing_hours_risk(shifts, roster, SPAN_LAST_WEEK).toPandas().set_index("email").risk
    assert sorted(risk.index) == sorted(r["email"] for r in current_roster(roster).select("email").collect())
    assert risk.between(0, 1).all()
    assert ((risk - last) ** 2).mean() <= 0.75 * ((share - last) ** 2).mean()


SCHEMA = "email string, start_ts timestamp_ntz, end_ts timestamp_ntz, logged_ts timestamp_ntz"
WEEK = date(2024, 12, 22)


def made_up_log():
    """Ten trainees who log five days a week at once, and ten who log one."""
    rows = []
    for person in range(20):
        for week in range(1, 13):
            for day in range(5 if person < 10 else 1):
                start = datetime(2024, 12, 22, 8) - timedelta(weeks=week, days=-day)
                rows.append((f" P{person}@x.org", start, start + timedelta(hours=9), start + timedelta(hours=10)))
    return rows


def test_later_entries_change_no_risk(spark):
    roster = spark.createDataFrame([(f"p{k}@x.org", None) for k in range(21)], "email string, status string")
    before = made_up_log()
    late = [(e, s, x, datetime(2024, 12, 22)) for e, s, x, _ in before] + [(None, None, None, datetime(2024, 12, 1))]
    risks = [
        {r["email"]: r["risk"] for r in missing_hours_risk(spark.createDataFrame(rows, SCHEMA), roster, WEEK).collect()}
        for rows in (before, before + late)
    ]
    assert risks[0] == risks[1] and len(risks[0]) == 21
    assert max(risks[0][f"p{k}@x.org"] for k in range(10)) < 0.1
    assert min(risks[0][f"p{k}@x.org"] for k in range(10, 21)) > 0.9


def test_without_entries_or_trainees(spark):
    roster = spark.createDataFrame([("a@x.org", None)], "email string, status string")
    nothing = spark.createDataFrame([], SCHEMA)
    assert missing_hours_risk(nothing, roster, WEEK).first()["risk"] > 0.9
    assert missing_hours_risk(nothing, roster.limit(0), WEEK).count() == 0
