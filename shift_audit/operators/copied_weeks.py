"""Weeks whose shifts repeat an earlier week of the same trainee, moved in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.functions.calendar import wall_micros, week_start_of
from shift_audit.operators.coverage import covered_day_mask

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1_440


def copied_weeks(shifts: DataFrame, min_days: int = 5) -> DataFrame:
    """One row per trainee and week that repeats an earlier one: source_week, shifts, offset_minutes.

    ``shifts`` has email, start_ts and end_ts, each email and start once. Only weeks whose
    shifts cover ``min_days`` dates are compared. Two are alike if moving all shifts of one
    by the same time gives the other; ``offset_minutes`` is that time less whole weeks.

    A week's fingerprint combines two hashes of every shift's times since the week's first
    start, in any order. So it is aggregated before the shuffle, however many shifts one
    account logs, and equal only for equal weeks but for a chance of about 1 in 2^128.
    """
    rows = shifts.select(
        "email",
        week_start_of("start_ts").alias("week_start"),
        wall_micros("start_ts").alias("start"),
        wall_micros("end_ts").alias("end"),
        covered_day_mask(week_start_of("start_ts"), min_days).alias("days"),
    )
    firsts = (
        rows.groupBy("email", "week_start")
        .agg(F.min("start").alias("first"), F.count("*").alias("shifts"), F.bit_or("days").alias("days"))
        .filter(F.bit_count("days") >= min_days)
        .drop("days")
    )
    since = [F.col("start") - F.col("first"), F.col("end") - F.col("first")]
    weeks = (
        rows.drop("days")
        .join(firsts, ["email", "week_start"])
        .groupBy("email", "week_start", "first", "shifts")
        .agg(
            F.bit_xor(F.xxhash64(*since)).alias("print"),
            F.bit_xor(F.xxhash64(F.lit("second"), *since)).alias("second_print"),
        )
    )
    alike = Window.partitionBy("email", "shifts", "print", "second_print").orderBy("week_start")
    moved = (F.col("first") - F.first("first").over(alike)) / F.lit(MICROS_PER_MINUTE)
    return (
        weeks.withColumn("source_week", F.first("week_start").over(alike))
        .withColumn("offset_minutes", moved - F.datediff("week_start", "source_week") * MINUTES_PER_DAY)
        .filter("week_start > source_week")
        .select("email", "week_start", "source_week", "shifts", "offset_minutes")
    )
