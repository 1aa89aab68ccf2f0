"""How many trainees are on duty at any moment, per program, by a sweep over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.functions.text import email_key, strip

MAX_SHIFT_HOURS = 48


def countable_shifts(shifts: DataFrame, columns: list[str]) -> DataFrame:
    """Current version of each shift that can be placed in time: email, start_ts, end_ts and ``columns``.

    Of the entries with one email and start, the one updated last counts, then the larger
    row_id. Shifts without an email or an end, with an end before the start, or of more than
    two days are left out.
    """
    version = F.struct("end_ts", *columns)
    beyond = F.col("end_ts") > F.col("start_ts") + F.make_dt_interval(hours=F.lit(MAX_SHIFT_HOURS))
    return (
        shifts.withColumn("email", email_key("email"))
        .filter("email != '' and start_ts is not null")
        .groupBy("email", "start_ts")
        .agg(F.max_by(version, F.struct("updated_ts", "row_id")).alias("last"))
        .select("email", "start_ts", "last.*")
        .filter((F.col("end_ts") >= F.col("start_ts")) & ~beyond)
    )


def _midnight(day: Column) -> Column:
    return F.to_timestamp_ntz(day)


def duty_census(shifts: DataFrame) -> DataFrame:
    """(program, from_ts, to_ts, trainees): stretches in which the number on duty stays the same.

    ``shifts`` has email, program, start_ts and end_ts; none lasts longer than a few days.
    A trainee's overlapping shifts in one program count once. A null program is a group
    of its own. Each program is covered from its first start to its last end, with 0
    where nobody is on duty.

    Shifts are cut at midnight, so the overlaps of a trainee are merged day by day, and
    the sweep runs within one program's day. Each day starts from the number carried over,
    which the totals of the days before give.
    """
    days = F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))
    pieces = (
        shifts.filter(F.col("end_ts") > F.col("start_ts"))
        .select("email", strip("program").alias("program"), "start_ts", "end_ts", F.explode(days).alias("day"))
        .select(
            "email",
            "program",
            "day",
            F.greatest("start_ts", _midnight(F.col("day"))).alias("start_ts"),
            F.least("end_ts", _midnight(F.date_add("day", 1))).alias("end_ts"),
        )
        .filter("start_ts < end_ts")
    )
    one_day = Window.partitionBy("program", "email", "day").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(one_day.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start_ts") <= reached, 0).otherwise(1)
    stretches = (
        pieces.withColumn("new", new)
        .withColumn("stretch", F.sum("new").over(one_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("program", "email", "day", "stretch")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    )
    change = F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")),
    )
    # Where one leaves as another comes, the number stays and no stretch ends.
    events = (
        stretches.select("program", F.inline(change))
        .groupBy("program", "ts")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("day", F.to_date("ts"))
    )
    by_day = Window.partitionBy("program").orderBy("day")
    totals = (
        events.groupBy("program", "day")
        .agg(F.sum("change").alias("total"), F.min("ts").alias("first_ts"))
        .select(
            F.col("program").alias("day_program"),
            F.col("day").alias("total_day"),
            (F.sum("total").over(by_day) - F.col("total")).alias("carried"),
            F.lead("first_ts").over(by_day).alias("next_ts"),
        )
    )
    within = Window.partitionBy("program", "day").orderBy("ts")
    return (
        events.withColumn("running", F.sum("change").over(within))
        .withColumn("to_ts", F.lead("ts").over(within))
        .join(totals, F.col("program").eqNullSafe(F.col("day_program")) & (F.col("day") == F.col("total_day")))
        .select(
            "program",
            F.col("ts").alias("from_ts"),
            F.coalesce("to_ts", "next_ts").alias("to_ts"),
            (F.col("carried") + F.col("running")).alias("trainees"),
        )
        .filter("to_ts is not null")
    )
