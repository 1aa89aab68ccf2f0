"""Alerts for trainees whose hours are missing when a week falls due.

The stream keeps, for each person and week, when the covered dates became known. Its
clock is the latest log time it has read. Once the clock passes the time at which a
week is due, every trainee short of dates gets an alert, also those who never logged
anything. An entry that completes the week later closes the alert.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import email_key
from shift_audit.operators.coverage import covered_dates
from shift_audit.plans.analytics import roster_emails
from shift_audit.session import FILES_PER_TRIGGER, saved
from shift_audit.sources.keyed_store import StoredTable, merge, read_store
from shift_audit.streaming.shift_stream import shift_stream

MIN_DAYS = 5
# Days from a week's Sunday to the midnight at which its hours are due.
DUE_AFTER = 8
# Per person and week: when the covered dates were first logged (the earliest MIN_DAYS of them),
# whether an alert was due, and its count and closing time, which follow from the dates.
TRAINEE_WEEKS = StoredTable(
    "trainee_weeks",
    "email string, week_start date, dates array<struct<logged_ts:timestamp_ntz,day:date>>, "
    "raised boolean, days_at_due long, closed_ts timestamp_ntz",
    ("email", "week_start"),
    "week_start",
)
# Weeks whose alerts were raised, with the time at which they were due.
RAISED = StoredTable("raised_weeks", "week_start date, due_ts timestamp_ntz", ("week_start",), "week_start")


def _trainee_weeks(rows: DataFrame) -> DataFrame:
    """One row per person and week from rows of single dates; a null date is none."""
    known = F.when(F.col("day").isNotNull(), F.struct("logged_ts", "day"))
    due = F.to_timestamp_ntz(F.date_add("week_start", DUE_AFTER))
    return (
        rows.groupBy("email", "week_start", "day")
        .agg(F.min("logged_ts").alias("logged_ts"), F.bool_or("raised").alias("raised"))
        .groupBy("email", "week_start")
        .agg(
            F.slice(F.array_sort(F.collect_list(known)), 1, MIN_DAYS).alias("dates"),
            F.bool_or("raised").alias("raised"),
        )
        .withColumn("days_at_due", F.size(F.filter("dates", lambda d: d["logged_ts"] < due)).cast("long"))
        .withColumn("closed_ts", F.get("dates", F.lit(MIN_DAYS - 1))["logged_ts"])
    )


def _merge_weeks(rows: DataFrame) -> DataFrame:
    return _trainee_weeks(rows.select("email", "week_start", "raised", F.inline_outer("dates")))


def _due(week: date) -> datetime:
    return datetime(week.year, week.month, week.day) + timedelta(days=DUE_AFTER)


def raise_alerts(
    spark: SparkSession, roster: DataFrame, weeks: list[date], out_dir: str, entries: DataFrame | None = None
) -> None:
    """Raise the alerts of weeks that fell due; those raised before stay raised.

    The dates that ``entries`` (email, week_start, logged_ts, day) cover are stored in the
    same step, which corrects or closes the alerts of their weeks.
    """
    raised = {r.week_start for r in read_store(spark, out_dir, RAISED).collect()}
    new = [w for w in weeks if w not in raised]
    changes = [] if entries is None else [entries.withColumn("raised", F.lit(False))]
    beside = None
    if new:
        due = F.explode(F.array(*[F.lit(w) for w in new])).alias("week_start")
        no_dates = [F.lit(None).cast(kind).alias(name) for name, kind in (("logged_ts", "timestamp_ntz"), ("day", "date"))]
        changes.append(roster_emails(roster).select("email", due, *no_dates, F.lit(True).alias("raised")))
        beside = RAISED, spark.createDataFrame([(w, _due(w)) for w in new], RAISED.schema)
    if changes:
        rows = _trainee_weeks(reduce(DataFrame.unionByName, changes))
        merge(saved(rows, "changed-weeks"), out_dir, TRAINEE_WEEKS, _merge_weeks, beside)


def run_missing_hours_alerts(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    roster: DataFrame,
    week_starts: list[date],
    checkpoint_dir: str,
    out_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every arrival not yet read: raise the alerts that fall due and close those now complete.

    Entries arrive roughly in order of their log time; one that was logged in time but is
    read after the alert corrects it. A batch that is replayed after a stop finds its dates
    and alerts in place and adds nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        clock = batch.agg(F.max("logged_ts")).first()[0]
        entries = batch.select(
            email_key("email").alias("email"),
            week_start_of("start_ts").alias("week_start"),
            "logged_ts",
            F.explode_outer(covered_dates(cap_days=MIN_DAYS)).alias("day"),
        ).filter(F.col("email").isNotNull() & F.col("week_start").isin(list(week_starts)))
        # Spark plans a batch's own rows without adaptive execution, so they are saved before any shuffle.
        due = [w for w in week_starts if clock and _due(w) <= clock]
        raise_alerts(spark, roster, due, out_dir, saved(entries, "arrived-dates"))

    query = (
        shift_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far; an open one has no closed_ts."""
    alerts = read_store(spark, out_dir, TRAINEE_WEEKS).filter(F.col("raised") & (F.col("days_at_due") < MIN_DAYS))
    return alerts.select("email", "week_start", "days_at_due", "closed_ts")
