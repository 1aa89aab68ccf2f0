"""One aggregation of a period's shifts per (period, email, week).

The reports need, per person and week: covered days, whether a watched
work type or a flagged shift occurred, the violation messages, and the
identity candidates each report consults. All of it comes from a single
grouped aggregation over the week's shifts, so the shift log is scanned
once per report rather than once per detector. The aggregates can be merged
with those of later shifts, so the same rows also serve as stored state.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_label_col
from shift_audit.functions.text import is_flagged
from shift_audit.operators.coverage import covered_day_mask
from shift_audit.operators.detectors import (
    is_watched_work_type,
    period_of,
    shift_identity,
    violation_message,
)
from shift_audit.policy import Policy

IDENTITY_COLUMNS = ("first_name", "last_name", "program", "admin_email")
STATE_KEYS = ("period", "email", "week_start")
# Per-column identity candidates: of the watched and of the flagged shifts.
_CANDIDATES = tuple(f"{kind}_{c}" for kind in ("resq", "flag") for c in IDENTITY_COLUMNS)


def _first_non_null(c: str, among: Column, order: Column) -> Column:
    """First non-null value of ``c`` in ``order`` among rows where ``among`` holds."""
    return F.min_by(F.col(c), F.when(among & F.col(c).isNotNull(), order))


def person_week_states(week_shifts: DataFrame, policy: Policy) -> DataFrame:
    """Per (period, email, week_start): a state that ``merge_states`` can combine.

    Covered dates are a bit mask counted from the week's Sunday, with at most
    ``policy.min_days`` dates a shift; see ``covered_day_mask``. "First" picks
    carry the row_id they were chosen by, so the smallest of two states is the
    pick over both.
    """
    row_id = F.col("row_id")
    identity = F.struct(*[F.col(c) for c in IDENTITY_COLUMNS]).alias("line")
    rows = week_shifts.select(
        *STATE_KEYS,
        "row_id",
        is_watched_work_type(policy).alias("_resq"),
        is_flagged("in_violation").alias("_flag"),
        F.when(is_flagged("in_violation"), violation_message(policy)).alias("_message"),
        *shift_identity(policy),
        covered_day_mask("week_start", policy.min_days, policy.reversed_shift).alias("_days"),
    )
    offence = F.when(F.col("_resq"), F.struct(F.lit(0).alias("kind"), row_id, identity)).when(
        F.col("_flag"), F.struct(F.lit(1).alias("kind"), row_id, identity)
    )
    picks = [
        F.min(F.when(F.col(f"_{kind}") & F.col(c).isNotNull(), F.struct(row_id, F.col(c).alias("value")))).alias(
            f"{kind}_{c}"
        )
        for kind in ("resq", "flag")
        for c in IDENTITY_COLUMNS
    ]
    return rows.groupBy(*STATE_KEYS).agg(
        F.bit_or("_days").alias("days"),
        F.count(F.lit(1)).alias("shifts"),
        F.count_if("_resq").alias("resq_shifts"),
        F.count_if("_flag").alias("flagged_shifts"),
        F.collect_set("_message").alias("messages"),
        F.min(F.struct(row_id, identity)).alias("first_shift"),
        F.min(offence).alias("first_offence"),
        *picks,
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state per person and week from states over disjoint sets of shifts."""
    return states.groupBy(*STATE_KEYS).agg(
        F.bit_or("days").alias("days"),
        *[F.sum(c).alias(c) for c in ("shifts", "resq_shifts", "flagged_shifts")],
        F.array_distinct(F.flatten(F.collect_list("messages"))).alias("messages"),
        *[F.min(c).alias(c) for c in ("first_shift", "first_offence", *_CANDIDATES)],
    )


def summary_of(states: DataFrame) -> DataFrame:
    """Readable form of the states: covered days (exact below ``min_days``), counts, identities."""
    return states.select(
        *STATE_KEYS,
        F.bit_count("days").cast("bigint").alias("days_worked"),
        "shifts",
        "resq_shifts",
        "flagged_shifts",
        "messages",
        F.col("first_shift.line").alias("first_shift"),
        F.col("first_offence.line").alias("first_offence"),
        *[F.col(f"{c}.value").alias(c) for c in _CANDIDATES],
    )


def person_week_summary(week_shifts: DataFrame, policy: Policy) -> DataFrame:
    """Per (period, email, week_start): coverage, flags, messages, identity candidates."""
    return summary_of(person_week_states(week_shifts, policy))


def no_entry_weeks(
    people: DataFrame, summary: DataFrame, week_starts: list[date], policy: Policy
) -> DataFrame:
    """(period, email, week_start) of roster people with no shift in the week."""
    weeks = F.array(*[F.lit(w) for w in week_starts])
    pairs = people.select("email").distinct().select("email", F.explode(weeks).alias("week_start"))
    logged = summary.select("email", "week_start")
    return pairs.join(logged, ["email", "week_start"], "left_anti").withColumn(
        "period", period_of("week_start", policy)
    )


def person_findings(
    people: DataFrame,
    summary: DataFrame,
    week_starts: list[date],
    policy: Policy,
) -> DataFrame:
    """One row per (period, email) with any finding, with the identity shown for it.

    Columns: period, email, first_name, last_name, program, admin_email,
    resq, violations, missing_weeks. ``violations`` is null without flagged
    shifts and empty text when flagged shifts carry no message;
    ``missing_weeks`` lists the labels of weeks with no entry or partial
    coverage. ``summary`` is what ``person_week_summary`` gives.

    The plan is two shuffles: shifts are aggregated per (period, email,
    week), then those rows and the roster rows (one per period) are
    aggregated together per (period, email). A roster person's no-entry
    weeks are the period's weeks minus the weeks they logged, so no anti
    join, second scan of the shift log or identity join is needed.
    """
    partial = F.col("days_worked") < policy.min_days
    style = policy.label_style
    struct_type = summary.schema["first_offence"].dataType

    from_shifts = summary.select(
        "period",
        "email",
        "week_start",
        F.lit(True).alias("logged"),
        (F.col("resq_shifts") > 0).alias("has_resq"),
        (F.col("flagged_shifts") > 0).alias("has_flag"),
        "messages",
        F.when(partial, week_label_col("week_start", style)).alias("partial_label"),
        *[
            F.coalesce(
                F.col(f"resq_{c}"),
                F.when(partial, F.col(f"first_shift.{c}")),
                F.col(f"flag_{c}"),
            ).alias(f"shift_{c}")
            for c in IDENTITY_COLUMNS
        ],
        "first_offence",
        F.lit(None).cast("bigint").alias("roster_row_id"),
        F.lit(None).cast(struct_type).alias("roster_line"),
    )
    periods = sorted({_period_value(w, policy) for w in week_starts})
    roster_line = F.struct(
        F.col("first_name").alias("first_name"),
        F.col("last_name").alias("last_name"),
        F.col("program").alias("program"),
        F.lower("admin_email").alias("admin_email"),
    )
    from_roster = people.select(
        F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"),
        "email",
        F.lit(None).cast("date").alias("week_start"),
        F.lit(False).alias("logged"),
        F.lit(False).alias("has_resq"),
        F.lit(False).alias("has_flag"),
        F.lit(None).cast("array<string>").alias("messages"),
        F.lit(None).cast("string").alias("partial_label"),
        *[F.lit(None).cast("string").alias(f"shift_{c}") for c in IDENTITY_COLUMNS],
        F.lit(None).cast(struct_type).alias("first_offence"),
        F.col("row_id").alias("roster_row_id"),
        roster_line.cast(struct_type).alias("roster_line"),
    )
    rows = from_shifts.unionByName(from_roster)

    roster_rank = F.col("roster_row_id")
    per_person = rows.groupBy("period", "email").agg(
        F.bool_or("logged").alias("logged"),
        F.bool_or(~F.col("logged")).alias("on_roster"),
        F.collect_set("week_start").alias("logged_weeks"),
        F.bool_or("has_resq").alias("has_resq"),
        F.bool_or("has_flag").alias("has_flag"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("messages")))).alias("messages"),
        F.collect_set("partial_label").alias("partial_labels"),
        *[
            _first_non_null(f"shift_{c}", F.lit(True), F.col("week_start")).alias(f"shift_{c}")
            for c in IDENTITY_COLUMNS
        ],
        F.min_by(
            F.col("first_offence"), F.when(F.col("first_offence").isNotNull(), F.col("week_start"))
        ).alias("first_offence"),
        *[
            F.min_by(
                F.col(f"roster_line.{c}"),
                F.when(F.col(f"roster_line.{c}").isNotNull(), roster_rank),
            ).alias(f"roster_{c}")
            for c in IDENTITY_COLUMNS
        ],
        F.max_by(F.col("roster_line"), roster_rank).alias("roster_last"),
    )

    all_weeks = F.array(*[F.lit(w) for w in sorted(set(week_starts))])
    period_weeks = F.filter(all_weeks, lambda w: period_of(w, policy) == F.col("period"))
    no_entry = F.when(F.col("on_roster"), F.array_except(period_weeks, F.col("logged_weeks"))).otherwise(
        F.array().cast("array<date>")
    )
    missing = F.array_union(
        F.col("partial_labels"), F.transform(no_entry, lambda w: week_label_col(w, style))
    )
    with_missing = per_person.withColumn("_missing", F.array_sort(missing))
    listed = with_missing.filter(
        F.col("has_resq") | F.col("has_flag") | (F.size("_missing") > 0)
    )
    if policy.identity == "first_non_null":
        # Roster rows speak only for people with no shift in the period,
        # that is, for no-entry findings.
        identity = [
            F.when(F.col("logged"), F.col(f"shift_{c}")).otherwise(F.col(f"roster_{c}")).alias(c)
            for c in IDENTITY_COLUMNS
        ]
    elif policy.identity == "roster_last":
        chosen = F.coalesce(F.col("roster_last"), F.col("first_offence"))
        identity = [chosen.getField(c).alias(c) for c in IDENTITY_COLUMNS]
    else:
        raise ValueError(f"unknown identity rule {policy.identity!r}")
    return listed.select(
        "period",
        "email",
        *identity,
        F.when(F.col("has_resq"), F.lit("Yes")).alias("resq"),
        F.when(F.col("has_flag"), F.array_join("messages", ", ")).alias("violations"),
        F.when(F.size("_missing") > 0, F.array_join("_missing", ", ")).alias("missing_weeks"),
    )


def _period_value(week_start: date, policy: Policy) -> date:
    if policy.label_style == "weekly":
        return week_start
    saturday = week_start + timedelta(days=6)
    return saturday.replace(day=1)
