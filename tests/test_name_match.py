"""Matches by name and program against the emails that the sample roster does have."""

import os

import pytest
from pyspark.sql import functions as F

from shift_audit.functions.text import email_key
from shift_audit.jobs import match_people_by_name as match_job
from shift_audit.operators.name_match import match_people_by_name, name_key


def test_names_in_any_form_have_one_key(spark):
    forms = ["De La Cruz, Ana Sofía", " de la cruz ,  ANA Sofía ", "Ana Sofía De La Cruz", "De La Cruz, Ana Sofía, MD"]
    table = spark.createDataFrame([(f,) for f in forms], "name string")
    assert {r[0] for r in table.select(name_key(F.col("name"))).collect()} == {"ana cruz de la sofía"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_are_right_as_often_as_they_say(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = match_job(spark, folder).toPandas()
    assert found.email.is_unique and found.person_id.is_unique
    roster = spark.read.parquet(os.path.join(folder, "roster.parquet")).withColumn("email", email_key("email")).toPandas()
    known = set(zip(roster.email, roster.person_id))
    right = [pair in known for pair in zip(found.email, found.person_id)]
    share = sum(right) / len(right)
    assert share >= 0.95 and abs(found.probability.mean() - share) <= 0.05

    logged = {r[0] for r in spark.read.parquet(os.path.join(folder, "shift_log.parquet")).select(email_key("email")).distinct().collect()}
    same = roster.groupby(["last_name", "first_name", "program"], dropna=False).person_id.transform("nunique")
    alone = roster[(same == 1) & roster.email.isin(logged)].groupby("email").person_id.first()
    matched = {email for email, ok in zip(found.email, right) if ok}
    assert sum(email in matched for email in alone.index) >= 0.9 * len(alone)


def test_doubtful_people_are_left_out(spark):
    names = [(f"Last{k}, First", "P") for k in range(40)]
    shifts = [(f"{k}@x", n, p) for k, (n, p) in enumerate(names)] + [("t1", "Twin, A", "P"), ("t2", "Twin, A", "P"), ("t3", "Two, B", "P"), ("x", None, None)]
    roster = [(k, str(k), f"last{k} ", "FIRST", "P") for k in range(40)]
    roster += [(50, "50", "Twin", "A", "P"), (51, "51", "Two", "B", "P"), (52, "52", "Two", "B", "P")]
    tables = (
        spark.createDataFrame(shifts, "email string, person string, program string"),
        spark.createDataFrame(roster, "row_id long, person_id string, last_name string, first_name string, program string"),
    )
    found = {r.email: r.person_id for r in match_people_by_name(*tables).collect()}
    assert found == {f"{k}@x": str(k) for k in range(40)}
    assert match_people_by_name(tables[0].limit(0), tables[1]).count() == 0
