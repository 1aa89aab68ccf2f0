"""Overlap counts and longest overlaps against a brute-force pair check."""

import random
from datetime import datetime, timedelta

from shift_audit.operators.overlaps import overlapping_shifts

SCHEMA = "row_id bigint, email string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def _brute(rows):
    kept = [r for r in rows if r[1] and r[2] and r[3] and r[3] > r[2]]
    out = {}
    for a in kept:
        best, n = -1, 0
        for b in kept:
            if a[0] == b[0] or a[1].strip().lower() != b[1].strip().lower():
                continue
            if a[2] < b[3] and b[2] < a[3]:
                n += 1
                best = max(best, int((min(a[3], b[3]) - max(a[2], b[2])).total_seconds() // 1))
        if n:
            out[a[0]] = (a[1].strip().lower(), n, best)
    return out


def _random_rows(seed, n=160):
    rnd = random.Random(seed)
    base = datetime(2024, 11, 3)
    rows = []
    for i in range(n):
        email = rnd.choice(["a@x.test", "A@x.test ", "b@x.test", "c@x.test"])
        start = base + timedelta(minutes=rnd.randrange(0, 60 * 24 * 6, 15))
        kind = rnd.random()
        if kind < 0.05:
            end = start + timedelta(days=400)  # an end typed a year late
        elif kind < 0.1:
            end = start - timedelta(hours=3)  # end before start
        elif kind < 0.13:
            end = None
        else:
            end = start + timedelta(minutes=rnd.randrange(0, 60 * 30, 15))
        rows.append((i, email, start, end))
    # Exact repeats, touching ends and a null email.
    rows.append((n, "a@x.test", rows[0][2], rows[0][3]))
    rows.append((n + 1, "b@x.test", base, base + timedelta(hours=2)))
    rows.append((n + 2, "b@x.test", base + timedelta(hours=2), base + timedelta(hours=4)))
    rows.append((n + 3, None, base, base + timedelta(hours=9)))
    return rows


def test_overlaps_match_brute_force(spark):
    for seed, block_hours in ((1, 24), (2, 1), (3, 7)):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {
            r.row_id: (r.email, r.overlaps, r.overlap_seconds)
            for r in overlapping_shifts(df, block_hours=block_hours, partitions=3).collect()
        }
        assert got == _brute(rows)


def test_touching_shifts_do_not_overlap(spark):
    base = datetime(2024, 11, 4, 8)
    rows = [(1, "t@x.test", base, base + timedelta(hours=4)), (2, "t@x.test", base + timedelta(hours=4), base + timedelta(hours=8))]
    assert overlapping_shifts(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_many_copies_of_one_shift(spark):
    """A shift submitted many times overlaps each of its copies over its whole length."""
    base = datetime(2024, 11, 4, 8)
    rows = [(i, "hot@x.test", base, base + timedelta(hours=10)) for i in range(300)]
    rows += [(300, "hot@x.test", base + timedelta(hours=9), base + timedelta(hours=12))]
    rows += [(301, "hot@x.test", base + timedelta(hours=10), base + timedelta(hours=11))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.row_id: (r.email, r.overlaps, r.overlap_seconds) for r in overlapping_shifts(df).collect()}
    assert got == _brute(rows)


def test_blocks_split_across_arrow_batches(spark):
    """Blocks that straddle Arrow batch boundaries are still handled whole."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        for seed in (4, 5):
            rows = _random_rows(seed)
            df = spark.createDataFrame(rows, SCHEMA)
            got = {
                r.row_id: (r.email, r.overlaps, r.overlap_seconds)
                for r in overlapping_shifts(df, partitions=2).collect()
            }
            assert got == _brute(rows)
    finally:
        spark.conf.set(key, before)
