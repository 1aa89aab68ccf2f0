"""When the dates that a week's shifts cover became known to the log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import email_key
from shift_audit.operators.coverage import covered_dates


def date_arrivals(shifts: DataFrame, week_starts: list[date], arrival: Column, enough: int = 5) -> DataFrame:
    """(email, week_start, arrivals): first ``arrival`` of each covered date, in order.

    ``arrival`` tells when a shift was known, such as its logged_ts. At most ``enough``
    dates are kept for a week, the earliest: they show how many dates were known at
    any moment, up to ``enough``. Repeated entries add nothing, and a week whose shifts
    cover no date has an empty list. Rows without an email or a start are left out.
    """
    dated = (
        shifts.select(
            email_key("email").alias("email"),
            week_start_of("start_ts").alias("week_start"),
            arrival.alias("arrival"),
            F.explode_outer(covered_dates(cap_days=enough)).alias("day"),
        )
        .filter(F.col("email").isNotNull() & F.col("week_start").isin(list(week_starts)))
        .groupBy("email", "week_start", "day")
        .agg(F.min("arrival").alias("arrival"))
    )
    first = F.when(F.col("day").isNotNull(), F.col("arrival"))
    return dated.groupBy("email", "week_start").agg(
        F.slice(F.array_sort(F.collect_list(first)), 1, enough).alias("arrivals")
    )
