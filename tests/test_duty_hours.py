"""Recomputed duty-hour breaches on small hand-built schedules (made-up people)."""

from datetime import datetime, timedelta

from shift_audit.plans.duty_hours import duty_hour_rule_evaluation

SCHEMA = (
    "row_id bigint, email string, work_type string, start_ts timestamp_ntz, "
    "end_ts timestamp_ntz, in_violation string, updated_ts timestamp_ntz"
)
SUNDAY = datetime(2024, 10, 6)


def _rows():
    rows, rid = [], 0

    def add(email, start, hours, work_type="Clinical", flag="No"):
        nonlocal rid
        rid += 1
        rows.append((rid, email, work_type, start, start + timedelta(hours=hours), flag, start))

    # Every day for four weeks, 13 hours: over 80 h a week and no day off.
    for d in range(28):
        add("busy@x.test", SUNDAY + timedelta(days=d, hours=6), 13)
    # One 30-hour shift, flagged by the logging system.
    add("long@x.test", SUNDAY + timedelta(days=1, hours=7), 30, flag="Yes")
    # Ten calls in four weeks, short shifts on separate days.
    for d in range(10):
        add("call@x.test", SUNDAY + timedelta(days=2 * d, hours=18), 12, work_type="In-House Call")
    # A light week, entered twice (same start): counted once.
    add("calm@x.test", SUNDAY + timedelta(days=1, hours=8), 8)
    add("calm@x.test", SUNDAY + timedelta(days=1, hours=8), 8)
    return rows


def test_breaches_follow_the_limits(spark):
    out = duty_hour_rule_evaluation(spark.createDataFrame(_rows(), SCHEMA)).collect()
    by = {}
    for r in out:
        by.setdefault(r.email, []).append(r)
    last_busy = max(by["busy@x.test"], key=lambda r: r.week_start)
    assert set(last_busy.breaches) == {"80 Hr", "Day Off"}
    assert last_busy.avg_weekly_hours_4w == 91.0
    long_week = by["long@x.test"][0]
    assert long_week.breaches == ["24+"] and long_week.flagged_shifts == 1
    assert long_week.longest_shift_hours == 30.0
    last_call = max(by["call@x.test"], key=lambda r: r.week_start)
    assert "Call" in last_call.breaches and last_call.calls_4w == 10
    calm = by["calm@x.test"]
    assert len(calm) == 1 and calm[0].shifts == 1 and calm[0].hours == 8.0 and calm[0].breaches == []


def _brute_short_rest(rows, min_rest=8.0):
    latest = {}
    for r in rows:
        key = (r[1].strip().lower(), r[3])
        if r[3] is None or r[4] is None or r[4] <= r[3] or r[1] is None:
            continue
        if key not in latest or (r[6], r[0]) > (latest[key][6], latest[key][0]):
            latest[key] = r
    cur = sorted(latest.values(), key=lambda r: (r[1].strip().lower(), r[3], r[0]))
    out = {}
    for i, r in enumerate(cur):
        prev = [p[4] for p in cur[:i] if p[1].strip().lower() == r[1].strip().lower()]
        if prev and max(prev) <= r[3] and (r[3] - max(prev)).total_seconds() / 3600 < min_rest:
            out[r[0]] = round((r[3] - max(prev)).total_seconds() / 3600, 2)
    return out


def test_short_rest_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows, base = [], datetime(2024, 10, 6)
    for i in range(200):
        start = base + timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 30))
        end = start + timedelta(hours=rnd.choice([4, 8, 10, 12, 24, 30]))
        rows.append((i, rnd.choice(["a@x.test", " A@x.test", "b@x.test"]), "Clinical", start, end, "No", start))
    from shift_audit.plans.duty_hours import short_rest_between_shifts

    got = {r.row_id: r.rest_hours for r in short_rest_between_shifts(spark.createDataFrame(rows, SCHEMA), block_hours=6).collect()}
    assert got == _brute_short_rest(rows)
    assert got


RECONCILE_SCHEMA = (
    "row_id bigint, email string, program string, work_type string, start_ts timestamp_ntz, "
    "end_ts timestamp_ntz, in_violation string, updated_ts timestamp_ntz"
)


def test_reconciliation_counts_each_person_week_once(spark):
    from shift_audit.plans.duty_hours import duty_hour_breach_reconciliation

    rows, rid = [], 0

    def add(email, program, start, hours, flag="No", updated=None):
        nonlocal rid
        rid += 1
        rows.append((rid, email, program, "Clinical", start, start + timedelta(hours=hours), flag, updated or start))

    # Made-up trainees. A 30-hour shift the system flagged: flag and breach agree.
    add("long@x.test", " Surgery ", SUNDAY + timedelta(days=1, hours=7), 30, flag="Yes")
    # A 30-hour shift nobody flagged: a breach without a flag.
    add("missed@x.test", "Surgery", SUNDAY + timedelta(days=2, hours=7), 30)
    # A flagged 8-hour shift: a flag without a breach. Its later resubmission
    # clears the flag, so only the current version counts.
    add("fixed@x.test", "Surgery", SUNDAY + timedelta(days=3, hours=8), 8, flag="Yes")
    add("fixed@x.test", "Surgery", SUNDAY + timedelta(days=3, hours=8), 8, updated=SUNDAY + timedelta(days=9))
    add("wrong@x.test", "Surgery", SUNDAY + timedelta(days=3, hours=8), 8, flag="Yes")
    # Two quiet weeks in another program, the second in November; the week's
    # program is that of its first shift.
    add("calm@x.test", "Medicine", SUNDAY + timedelta(days=1, hours=8), 8)
    add("calm@x.test", "Surgery", SUNDAY + timedelta(days=2, hours=8), 8)
    add("calm@x.test", None, SUNDAY + timedelta(days=28, hours=8), 8, flag="Yes")
    df = spark.createDataFrame(rows, RECONCILE_SCHEMA)

    got = {
        (r.program, str(r.month_start)): r.asDict()
        for r in duty_hour_breach_reconciliation(df).collect()
    }
    assert set(got) == {("Surgery", "2024-10-01"), ("Medicine", "2024-10-01"), (None, "2024-11-01")}
    surgery = got[("Surgery", "2024-10-01")]
    assert (surgery["person_weeks"], surgery["flagged_weeks"], surgery["breach_weeks"]) == (4, 2, 2)
    assert surgery["flagged_and_breached"] == 1
    assert surgery["flag_without_breach"] == 1 and surgery["breach_without_flag"] == 1
    assert surgery["agreement"] == 0.5
    medicine = got[("Medicine", "2024-10-01")]
    assert medicine["person_weeks"] == 1 and medicine["agreement"] == 1.0
    november = got[(None, "2024-11-01")]
    assert november["flag_without_breach"] == 1 and november["agreement"] == 0.0


def test_carried_columns_leave_the_evaluation_unchanged(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    plain = duty_hour_rule_evaluation(df)
    carried = duty_hour_rule_evaluation(df, carry=("work_type",))
    assert carried.columns == plain.columns + ["work_type"]
    assert sorted(carried.drop("work_type").collect()) == sorted(plain.collect())
