from datetime import date, timedelta

from pyspark.sql import functions as F

from shift_audit.functions import calendar as cal


def test_previous_week_is_the_sunday_week_before():
    assert cal.previous_week(date(2024, 1, 15)) == date(2024, 1, 7)
    assert cal.previous_week(date(2024, 1, 14)) == date(2024, 1, 7)  # a Sunday
    assert cal.previous_week(date(2024, 1, 13)) == date(2023, 12, 31)


def test_month_weeks_tile_the_calendar():
    starts = []
    for y, m in [(2024, m) for m in range(1, 13)] + [(2025, m) for m in range(1, 13)]:
        weeks = cal.month_week_starts(date(y, m, 1))
        assert 4 <= len(weeks) <= 5
        assert all((w + timedelta(days=6)).month == m for w in weeks)
        starts.extend(weeks)
    assert all(b - a == timedelta(days=7) for a, b in zip(starts, starts[1:]))
    assert len(cal.month_week_starts(date(2025, 11, 1))) == 5


def test_history_date_follows_the_twice_weekly_cadence():
    assert cal.history_date(date(2024, 11, 18)) == date(2024, 11, 14)  # Monday
    assert cal.history_date(date(2024, 11, 21)) == date(2024, 11, 18)  # Thursday
    assert cal.history_date(date(2024, 11, 20)) == date(2024, 11, 20)


def test_column_forms_agree_with_python(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d",
        cal.previous_week_col("d").alias("w"),
        cal.previous_month_start_col("d").alias("m"),
        cal.history_date_col("d").alias("h"),
        cal.month_week_starts_col(cal.previous_month_start_col("d")).alias("mw"),
        cal.week_label_col(cal.previous_week_col("d"), "weekly").alias("lw"),
    ).collect()
    for r in rows:
        assert r.w == cal.previous_week(r.d)
        assert r.m == cal.previous_month(r.d)[0]
        assert r.h == cal.history_date(r.d)
        assert r.mw == cal.month_week_starts(r.m)
        assert r.lw == cal.week_label(r.w, "weekly")


def test_week_start_of_timestamps(spark):
    df = spark.createDataFrame([("2024-01-13 23:59:30",), ("2024-01-14 00:00:00",)], "t string")
    out = df.select(cal.week_start_of(F.to_timestamp_ntz("t")).alias("w")).collect()
    assert [r.w for r in out] == [date(2024, 1, 7), date(2024, 1, 14)]
