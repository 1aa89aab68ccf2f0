"""Connected components on chains, stars and odd links."""

from shift_audit.operators import components as module
from shift_audit.operators.components import connected_components
from shift_audit.operators.identity_graph import link_identities


def _groups(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds = []
    digest = module._digest
    monkeypatch.setattr(module, "_digest", lambda links: rounds.append(1) or digest(links))
    links = spark.createDataFrame([(200 - i, 199 - i) for i in range(200)], "a long, b long")
    assert _groups(connected_components(links)) == {i: 0 for i in range(201)}
    assert len(rounds) <= 14


def test_star_repeats_self_links_and_nulls(spark):
    links = [(9, i) for i in range(5, 60)] + [(5, 9), (5, 9), (3, 3), (None, 4), (100, 101)]
    got = _groups(connected_components(spark.createDataFrame(links, "a long, b long")))
    assert got == {i: 5 for i in range(5, 60)} | {100: 100, 101: 100}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_trainee_through_two_hundred_emails(spark):
    # Made up: every shift shares its provider number with the one before it, emails in descending order.
    shifts = [(f"e{999 - i // 2:03d}@x", f"{(i + 1) // 2:010d}") for i in range(400)]
    roster = spark.createDataFrame([("alone@x", None, "P1")], "email string, npi string, person_id string")
    got = link_identities(spark.createDataFrame(shifts, "email string, npi string"), roster).collect()
    assert {r["identity"] for r in got if r["node"] not in ("alone@x", "P1")} == {"e800@x"}
    assert {r["identity"] for r in got if r["node"] in ("alone@x", "P1")} == {"alone@x"}
