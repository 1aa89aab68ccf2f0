"""Follow-up views over the notification lists: who to mail, what changed, what agrees."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import month_of_week_col, week_start_of
from shift_audit.functions.text import email_key
from shift_audit.operators.detectors import prepare_shifts, shifts_in_weeks
from shift_audit.plans.reports import weekly_report_backfill
from shift_audit.policy import WEEKLY


def notification_batches(weekly_report: DataFrame) -> DataFrame:
    """One batch per (contact address, role) naming the listed trainees.

    Directors and coordinators each get the distinct emails of the rows
    that name them, in code-point order.
    """
    pairs = weekly_report.select(
        "email",
        F.inline(
            F.array(
                F.struct(F.col("director_email").alias("contact"), F.lit("director").alias("role")),
                F.struct(F.col("admin_email").alias("contact"), F.lit("coordinator").alias("role")),
            )
        ),
    )
    cleaned = pairs.withColumn("contact", email_key("contact")).filter(
        F.col("contact").isNotNull() & (F.col("contact") != "")
    )
    return cleaned.groupBy("contact", "role").agg(
        F.array_sort(F.collect_set("email")).alias("trainees"),
        F.count_distinct("email").alias("n_trainees"),
    )


def report_changes_between_runs(backfill: DataFrame, week_starts: list[date]) -> DataFrame:
    """Emails added to or dropped from the weekly list from one week to the next.

    The week before the first one has no list, so everyone listed in the
    first week counts as added.
    """
    current = backfill.select("week_start", "email").distinct()
    previous = current.select(
        F.date_add("week_start", 7).alias("week_start"), "email", F.lit(True).alias("_before")
    ).filter(F.col("week_start").isin(list(week_starts)))
    now = current.withColumn("_now", F.lit(True))
    joined = now.join(previous, ["week_start", "email"], "full_outer")
    change = F.when(F.col("_now").isNull(), F.lit("resolved")).when(
        F.col("_before").isNull(), F.lit("added")
    )
    return joined.select("week_start", "email", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def weekly_monthly_reconciliation(
    weekly_backfill: DataFrame, monthly_backfill: DataFrame, month_starts: list[date]
) -> DataFrame:
    """Per month and email: listed monthly, and in how many of the month's weekly lists.

    A week belongs to the month holding its Saturday, as in the monthly
    report's calendar.
    """
    weekly = (
        weekly_backfill.select(month_of_week_col("week_start").alias("month_start"), "email", "week_start")
        .filter(F.col("month_start").isin(list(month_starts)))
        .groupBy("month_start", "email")
        .agg(F.count_distinct("week_start").alias("weekly_weeks"))
    )
    monthly = monthly_backfill.select("month_start", "email").distinct().withColumn("in_monthly", F.lit(True))
    return monthly.join(weekly, ["month_start", "email"], "full_outer").select(
        "month_start",
        "email",
        F.coalesce("in_monthly", F.lit(False)).alias("in_monthly"),
        F.coalesce("weekly_weeks", F.lit(0)).cast("bigint").alias("weekly_weeks"),
    )


def weekly_lists_as_sent(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, week_starts: list[date]
) -> DataFrame:
    """Each weekly list as it stood when due, compared with the list today's log gives.

    A list is due on the Monday after its week and knows the entries logged
    before that day. One row per week and email on either list: ``cleared``
    when late entries took the trainee off, ``added`` when they put the trainee
    on, ``changed`` when the findings differ, else ``same``; ``late_shifts`` is
    the number of the trainee's entries that came too late for the list.
    ``shifts`` needs ``logged_ts`` beside the columns of the reports.
    """
    in_time = F.col("logged_ts") < F.to_timestamp_ntz(F.date_add(week_start_of("start_ts"), 8))
    findings = F.struct("resq", "missing_weeks", "violations")
    nothing = F.lit(None)

    def listed(log: DataFrame, name: str) -> DataFrame:
        other = "now" if name == "sent" else "sent"
        report = weekly_report_backfill(log, roster, directory, week_starts)
        empty = nothing.cast(report.select(findings).schema[0].dataType)
        return report.select(
            "week_start", "email", findings.alias(name), empty.alias(other), F.lit(0).cast("bigint").alias("late")
        )

    sent = listed(shifts.filter(in_time), "sent")
    late = shifts_in_weeks(prepare_shifts(shifts.filter(~in_time), WEEKLY), week_starts, WEEKLY).select(
        "week_start",
        "email",
        *[nothing.cast(sent.schema[c].dataType).alias(c) for c in ("sent", "now")],
        F.lit(1).cast("bigint").alias("late"),
    )
    # Repeats from the directory join carry the same findings, so max picks them.
    both = (
        sent.unionByName(listed(shifts, "now"))
        .unionByName(late)
        .groupBy("week_start", "email")
        .agg(F.max("sent").alias("sent"), F.max("now").alias("now"), F.sum("late").alias("late_shifts"))
        .filter(F.col("sent").isNotNull() | F.col("now").isNotNull())
    )
    outcome = (
        F.when(F.col("now").isNull(), "cleared")
        .when(F.col("sent").isNull(), "added")
        .when(F.col("sent").eqNullSafe(F.col("now")), "same")
        .otherwise("changed")
    )
    return both.select("week_start", "email", outcome.alias("outcome"), "late_shifts")
