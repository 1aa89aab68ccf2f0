from shift_audit.functions.text import email_key, is_flagged, split_coordinator_name, split_person_name, strip


def test_strip_and_email_key(spark):
    # Made-up addresses padded with tabs, no-break spaces and line breaks.
    rows = [(" A@X.test\t",), (" b@x.test ",), ("\nc@x.test ",), (None,), ("",)]
    df = spark.createDataFrame(rows, "e string")
    out = df.select(strip("e").alias("s"), email_key("e").alias("k"), email_key("e", trim=False).alias("l")).collect()
    assert [r.s for r in out] == ["A@X.test", "b@x.test", "c@x.test", None, ""]
    assert [r.k for r in out] == ["a@x.test", "b@x.test", "c@x.test", None, ""]
    assert out[0].l == " a@x.test\t"


def test_name_splitting(spark):
    rows = [("Last, First",), (" Solo ",), ("A, B, C",), (None,), ("Trail,",)]
    df = spark.createDataFrame(rows, "p string")
    last, first = split_person_name("p")
    admin_last, admin_first = split_coordinator_name("p")
    out = df.select(last.alias("l"), first.alias("f"), admin_last.alias("al"), admin_first.alias("af")).collect()
    assert [(r.l, r.f) for r in out] == [("Last", "First"), ("Solo", None), ("A", "B, C"), (None, None), ("Trail", "")]
    assert [(r.al, r.af) for r in out] == [("Last", "First"), ("Solo", ""), ("A", "B, C"), ("", ""), ("Trail", "")]


def test_flag_values(spark):
    rows = [("Yes",), (" y ",), ("YES",), ("No",), ("",), (None,), ("yes please",)]
    out = spark.createDataFrame(rows, "v string").select(is_flagged("v").alias("f")).collect()
    assert [r.f for r in out] == [True, True, True, False, False, False, False]
