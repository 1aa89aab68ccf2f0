"""Data-quality checks and operational metrics over the whole shift log and roster.

These jobs help an education office trust the notification lists: they show
how the raw log is cleaned, which entries cannot be counted, who is missing
from the roster or directory, how late entries arrive and how each program
complies week by week. Each is a short chain of DataFrame operations with
aggregation before any join, so a heavily logging account is reduced
map-side before it is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.functions.calendar import (
    DAY_STAMP_FORMAT,
    MONTH_STAMP_FORMAT,
    history_date_col,
    month_week_starts_col,
    previous_month_start_col,
    previous_week_col,
    week_label_col,
    week_start_of,
)
from shift_audit.functions.text import email_key, is_blank, is_flagged, split_person_name, strip
from shift_audit.operators import detectors as d
from shift_audit.operators.coverage import covered_dates
from shift_audit.operators.joins import salted_join
from shift_audit.policy import EXCLUDED_STATUSES, Policy

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Longest plausible single shift; longer ones are set aside for review.
MAX_SHIFT_HOURS = 48

# Whole-span audit: half-open weeks, trimmed emails, watched type matched
# anywhere in any case, and exact covered days.
SPAN = Policy(
    name="span",
    week_end="full",
    work_type_match="contains",
    watched_work_type="resq",
    trim_emails=True,
    null_rule_text=None,
    strip_messages=False,
    reversed_shift="none",
    identity="roster_last",
    label_style="weekly",
)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def _keyed(shifts: DataFrame) -> DataFrame:
    """Shifts with the trimmed lower-cased email key; rows without one dropped."""
    return shifts.withColumn("email", email_key("email")).filter(F.col("email").isNotNull())


# ------------------------------------------------------------------ cleaning


def clean_shift_log(shifts: DataFrame) -> DataFrame:
    """One cleaned row per entry: keyed email, split name, trimmed program, boolean flag."""
    last_name, first_name = split_person_name("person")
    return shifts.select(
        "row_id",
        email_key("email").alias("email"),
        last_name.alias("last_name"),
        first_name.alias("first_name"),
        strip("program").alias("program"),
        F.lower("admin_email").alias("admin_email"),
        "work_type",
        "start_ts",
        "end_ts",
        is_flagged("in_violation").alias("flagged"),
    )


def shift_log_quarantine(shifts: DataFrame) -> DataFrame:
    """(row_id, reason) for every entry that cannot be placed or counted reliably."""
    s, e = F.col("start_ts"), F.col("end_ts")
    reasons = F.array(
        F.when(s.isNull(), F.lit("no_start")),
        F.when(e.isNull(), F.lit("no_end")),
        F.when(e < s, F.lit("end_before_start")),
        F.when(
            micros_between("start_ts", "end_ts") > MAX_SHIFT_HOURS * MICROS_PER_HOUR,
            F.lit("over_48h"),
        ),
        F.when(is_blank("email"), F.lit("no_email")),
    )
    return (
        shifts.select("row_id", F.explode(F.array_compact(reasons)).alias("reason"))
    )


def current_roster(roster: DataFrame, excluded_statuses=EXCLUDED_STATUSES) -> DataFrame:
    """The last roster line per trainee email, whole, and how many lines it had."""
    status = F.col("status")
    kept = roster.filter(status.isNull() | ~status.isin(*excluded_statuses)).withColumn(
        "email", email_key("email")
    ).filter(F.col("email").isNotNull())
    line = F.struct(
        "row_id",
        "person_id",
        "first_name",
        "last_name",
        "program",
        F.lower("admin_email").alias("admin_email"),
        "status",
    )
    return kept.groupBy("email").agg(
        F.max_by(line, F.col("row_id")).alias("_last"), F.count(F.lit(1)).alias("lines")
    ).select(
        "email",
        "_last.row_id",
        "_last.person_id",
        "_last.first_name",
        "_last.last_name",
        "_last.program",
        "_last.admin_email",
        "_last.status",
        "lines",
    )


def roster_emails(roster: DataFrame, excluded_statuses=EXCLUDED_STATUSES) -> DataFrame:
    status = F.col("status")
    rows = roster
    if excluded_statuses:
        rows = rows.filter(status.isNull() | ~status.isin(*excluded_statuses))
    return rows.select(email_key("email").alias("email")).filter(F.col("email").isNotNull()).distinct()


def never_logged_trainees(roster: DataFrame, shifts: DataFrame) -> DataFrame:
    """Roster trainees (chiefs aside) whose email appears on no shift at all."""
    logged = _keyed(shifts.select("email")).distinct()
    return roster_emails(roster).join(logged, "email", "left_anti")


def unrostered_loggers(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """People who log shifts under an email no roster line carries."""
    # Counted per program first, so that only distinct programs are gathered.
    per_program = (
        _keyed(shifts)
        .groupBy("email", strip("program").alias("program"))
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
    )
    unrostered = per_program.join(roster_emails(roster, excluded_statuses=()), "email", "left_anti")
    return unrostered.groupBy("email").agg(
        F.sum("shifts").alias("shifts"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.array_sort(F.collect_list("program")).alias("programs"),
    )


def roster_shift_program_mismatch(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Shift programs that differ from the trainee's current roster program."""
    per_program = (
        _keyed(shifts)
        .select("email", strip("program").alias("shift_program"))
        .filter(F.col("shift_program").isNotNull())
        .groupBy("email", "shift_program")
        .agg(F.count(F.lit(1)).alias("shifts"))
    )
    current = current_roster(roster).select("email", strip("program").alias("roster_program"))
    joined = per_program.join(current, "email")
    differs = F.col("roster_program").isNull() | (F.col("shift_program") != F.col("roster_program"))
    return joined.filter(differs).select("email", "shift_program", "roster_program", "shifts")


def email_variant_groups(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Emails written in several spellings across the shift log and roster."""
    raw = shifts.select(F.col("email").alias("raw"), F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        roster.select(F.col("email").alias("raw"), F.lit(0).alias("s"), F.lit(1).alias("r"))
    ).filter(F.col("raw").isNotNull())
    per_spelling = raw.groupBy("raw").agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    return (
        per_spelling.withColumn("key", email_key("raw"))
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("s").cast("bigint").alias("shift_rows"),
            F.sum("r").cast("bigint").alias("roster_rows"),
        )
        .filter(F.col("n_spellings") >= 2)
    )


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Directory programs listed on more than one line, which fan contact joins out."""
    return (
        directory.withColumn("key", F.lower(strip("program")))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("program")).alias("variants"),
            F.array_sort(F.collect_set(F.lower("director_email"))).alias("director_emails"),
        )
        .filter(F.col("lines") >= 2)
    )


def programs_without_contacts(directory: DataFrame, roster: DataFrame, shifts: DataFrame) -> DataFrame:
    """Programs used on the roster or in shifts that no directory line covers."""
    keys = (
        directory.select(F.lower(strip("program")).alias("_key"))
        .filter(F.col("_key").isNotNull())
        .distinct()
    )
    used = (
        roster.select(strip("program").alias("program"), F.lit(1).alias("r"), F.lit(0).alias("s"))
        .unionByName(
            shifts.select(strip("program").alias("program"), F.lit(0).alias("r"), F.lit(1).alias("s"))
        )
        .filter(F.col("program").isNotNull())
        .groupBy("program")
        .agg(
            F.sum("r").cast("bigint").alias("roster_rows"),
            F.sum("s").cast("bigint").alias("shift_rows"),
        )
    )
    return used.join(keys, F.lower(used["program"]) == keys["_key"], "left_anti")


# ------------------------------------------------------------------ duplicates


def content_digest(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> Column:
    """SHA-256 of a row's exact content, nulls and microseconds included.

    The JSON form of the row is injective (field names mark which values
    are present), so equal digests mean equal rows; only the 32-byte digest
    is shuffled, not the row with its long comment texts.
    """
    cols = [c for c in df.columns if c not in exclude]
    body = F.to_json(
        F.struct(*cols),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return F.sha2(body, 256)


def duplicate_shift_entries(shifts: DataFrame) -> DataFrame:
    """Groups of entries equal in every column but row_id, with all their row_ids.

    ``row_ids`` holds a whole group in one row, so a group's size bounds the
    row; ``duplicate_shift_members`` gives the same groups one row per entry.
    """
    return (
        shifts.select("row_id", content_digest(shifts).alias("_digest"))
        .groupBy("_digest")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        )
        .filter(F.col("copies") >= 2)
        .drop("_digest")
    )


def duplicate_shift_members(shifts: DataFrame) -> DataFrame:
    """One row per entry of a duplicate group: (first_row_id, row_id, copies).

    The same groups as ``duplicate_shift_entries`` without gathering a
    group's row_ids into one array, so a group of any size stays spread over
    many rows and tasks. Group sizes and first ids are pre-aggregated per
    digest map-side; the join back to the entries is salted, so the entries
    of a hot digest are shared among tasks.
    """
    digests = shifts.select("row_id", content_digest(shifts).alias("_digest"))
    groups = (
        digests.groupBy("_digest")
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return salted_join(digests, groups, ["_digest"], "row_id").select("first_row_id", "row_id", "copies")


def latest_shift_versions(shifts: DataFrame) -> DataFrame:
    """Current version of each (email, start_ts) shift: latest update, then larger row_id."""
    keyed = _keyed(shifts).filter(F.col("start_ts").isNotNull())
    version = F.struct("row_id", "end_ts", "work_type", "in_violation", "updated_ts")
    return keyed.groupBy("email", "start_ts").agg(
        F.max_by(version, F.struct("updated_ts", "row_id")).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "email",
        "start_ts",
        "_v.row_id",
        "_v.end_ts",
        "_v.work_type",
        "_v.in_violation",
        "_v.updated_ts",
        "versions",
    )


# ------------------------------------------------------------------ weekly metrics


def hours_logged_per_week(shifts: DataFrame) -> DataFrame:
    """Hours per person and week from shift times, beside the hours the log reports."""
    timed = F.when(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")),
        micros_between("start_ts", "end_ts"),
    )
    return (
        _keyed(shifts)
        .filter(F.col("start_ts").isNotNull())
        .groupBy("email", week_start_of("start_ts").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            (F.sum(timed) / F.lit(MICROS_PER_HOUR)).alias("timed_hours"),
            F.sum("hours_worked").alias("reported_hours"),
        )
    )


def late_entries(shifts: DataFrame) -> DataFrame:
    """Person-weeks with shifts logged at or after the week's report was due.

    A week's report is due at 00:00 on the Monday after its Saturday.
    """
    ws = week_start_of("start_ts")
    due = F.to_timestamp_ntz(F.date_add(ws, 8))
    rows = _keyed(shifts).filter(F.col("start_ts").isNotNull()).select(
        "email",
        ws.alias("week_start"),
        (F.col("logged_ts") >= due).alias("_late"),
        micros_between(due, "logged_ts").alias("_lag"),
    )
    late_lag = F.when(F.col("_late"), F.floor(F.col("_lag") / F.lit(MICROS_PER_DAY)))
    return (
        rows.groupBy("email", "week_start")
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count_if(F.col("_late")).alias("late_shifts"),
            F.max(late_lag).cast("bigint").alias("max_lag_days"),
        )
        .filter(F.col("late_shifts") > 0)
    )


def violation_rule_counts(shifts: DataFrame) -> DataFrame:
    """Flagged shifts per program, month and rule text."""
    return (
        shifts.filter(F.col("start_ts").isNotNull() & is_flagged("in_violation"))
        .groupBy(
            strip("program").alias("program"),
            F.trunc(F.to_date("start_ts"), "month").alias("month_start"),
            strip("rules_violated").alias("rule"),
        )
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count_distinct(email_key("email")).alias("trainees"),
        )
    )


def resq_usage_by_program_week(shifts: DataFrame) -> DataFrame:
    """Watched-type shifts per program, week and exact spelling of the work type."""
    watched = F.coalesce(F.lower("work_type").contains("resq"), F.lit(False))
    return (
        shifts.filter(F.col("start_ts").isNotNull() & watched)
        .groupBy(
            strip("program").alias("program"),
            week_start_of("start_ts").alias("week_start"),
            "work_type",
        )
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count_distinct(email_key("email")).alias("trainees"),
        )
    )


def approx_trainees_per_program_week(shifts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct trainees per program and week, exact shift counts.

    Uses HLL sketches (Apache DataSketches): exact while a group is small,
    about 1% relative error at ``lg_config_k=14`` once it is large, a fixed
    few kilobytes per group, and mergeable, so a dashboard can keep the
    sketches and union them over longer periods.
    """
    return (
        _keyed(shifts)
        .filter(F.col("start_ts").isNotNull())
        .groupBy(strip("program").alias("program"), week_start_of("start_ts").alias("week_start"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("email", lg_config_k)).cast("double").alias("trainees_estimate"),
            F.count(F.lit(1)).alias("shifts"),
        )
    )


def approx_logging_lag_quantiles(shifts: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from shift end to logging."""
    lag = micros_between("end_ts", "logged_ts") / F.lit(MICROS_PER_HOUR)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (
        shifts.filter(F.col("end_ts").isNotNull())
        .groupBy(strip("program").alias("program"), F.trunc(F.to_date("end_ts"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("shifts"), q.alias("_q"))
        .select(
            "program",
            "month_start",
            "shifts",
            F.col("_q")[0].alias("lag_p50_hours"),
            F.col("_q")[1].alias("lag_p90_hours"),
        )
    )


# ------------------------------------------------------------------ compliance matrix


def person_week_compliance_matrix(
    shifts: DataFrame, roster: DataFrame, week_starts: list[date], min_days: int = 5
) -> DataFrame:
    """Status of each trainee in each week: no entry, partial or complete.

    Rows are every current-roster email in every week, plus every email with
    a shift in one of the weeks. Covered days are exact (no cap), because
    complete weeks report their count too.
    """
    policy = SPAN.with_(min_days=min_days)
    week_shifts = d.shifts_in_weeks(d.prepare_shifts(shifts, policy), week_starts, policy)
    first_date = F.coalesce(F.col("_pos") == 0, F.lit(True))
    summary = (
        week_shifts.select(
            "email",
            "week_start",
            d.is_watched_work_type(policy).alias("_resq"),
            is_flagged("in_violation").alias("_flag"),
            F.posexplode_outer(covered_dates()).alias("_pos", "day"),
        )
        .groupBy("email", "week_start")
        .agg(
            F.size(F.collect_set("day")).cast("bigint").alias("days_worked"),
            F.count_if(first_date).alias("shifts"),
            F.count_if(first_date & F.col("_flag")).alias("flagged_shifts"),
            F.count_if(first_date & F.col("_resq")).alias("resq_shifts"),
        )
    )
    current = current_roster(roster).select("email")
    weeks = F.array(*[F.lit(w) for w in week_starts])
    roster_weeks = current.select(
        "email",
        F.explode(weeks).alias("week_start"),
        F.lit(0).cast("bigint").alias("days_worked"),
        F.lit(0).cast("bigint").alias("shifts"),
        F.lit(0).cast("bigint").alias("flagged_shifts"),
        F.lit(0).cast("bigint").alias("resq_shifts"),
    )
    combined = (
        summary.unionByName(roster_weeks)
        .groupBy("email", "week_start")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("days_worked", "shifts", "flagged_shifts", "resq_shifts")])
    )
    on_roster = current.withColumn("on_roster", F.lit(True))
    status = (
        F.when(F.col("shifts") == 0, F.lit("no_entry"))
        .when(F.col("days_worked") < min_days, F.lit("partial"))
        .otherwise(F.lit("complete"))
    )
    return combined.join(on_roster, "email", "left").select(
        "email",
        "week_start",
        F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
        "days_worked",
        status.alias("status"),
        "flagged_shifts",
        "resq_shifts",
    )


def program_weekly_compliance_rates(matrix: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster trainees per program and week by status, and the complete share."""
    programs = current_roster(roster).select("email", strip("program").alias("program"))
    rows = matrix.filter("on_roster").join(programs, "email")
    counts = rows.groupBy("program", "week_start").agg(
        F.count(F.lit(1)).alias("trainees"),
        F.count_if(F.col("status") == "no_entry").alias("no_entry"),
        F.count_if(F.col("status") == "partial").alias("partial"),
        F.count_if(F.col("status") == "complete").alias("complete"),
    )
    return counts.withColumn("complete_share", F.col("complete") / F.col("trainees"))


def repeat_missing_hours(matrix: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Roster trainees with several missed weeks and their longest run of them.

    A person has at most one row per week, so the per-person window below
    holds a handful of rows whatever the size of the log.
    """
    missed = matrix.filter(F.col("on_roster") & F.col("status").isin("no_entry", "partial")).select(
        "email", "week_start", (F.datediff("week_start", F.lit(date(1970, 1, 4))) / 7).cast("bigint").alias("_idx")
    )
    island = F.col("_idx") - F.row_number().over(Window.partitionBy("email").orderBy("_idx"))
    runs = missed.withColumn("_island", island).groupBy("email", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("week_start").alias("_first"), F.max("week_start").alias("_last")
    )
    return (
        runs.groupBy("email")
        .agg(
            F.sum("_len").alias("missed_weeks"),
            F.max("_len").alias("longest_streak"),
            F.min("_first").alias("first_missed"),
            F.max("_last").alias("last_missed"),
        )
        .filter(F.col("missed_weeks") >= min_weeks)
    )


# ------------------------------------------------------------------ calendar tables


def month_weeks(audit_runs: DataFrame) -> DataFrame:
    """Weeks of each requested monthly report: those whose Saturday is in the month."""
    months = (
        audit_runs.filter(F.col("cadence") == "monthly")
        .select("as_of")
        .distinct()
        .withColumn("month_start", previous_month_start_col("as_of"))
    )
    return months.select(
        "as_of",
        F.explode(month_week_starts_col("month_start")).alias("week_start"),
        "month_start",
    ).select(
        "as_of",
        "week_start",
        "month_start",
        F.date_add("week_start", 6).alias("week_end"),
        week_label_col("week_start", "monthly").alias("week_label"),
    )


def report_periods(audit_runs: DataFrame) -> DataFrame:
    """Reporting week, month, labels and history date of every requested run."""
    ws = previous_week_col("as_of")
    ms = previous_month_start_col("as_of")
    hd = history_date_col("as_of")
    return audit_runs.select(
        "run_id",
        "as_of",
        ws.alias("week_start"),
        F.date_add(ws, 6).alias("week_end"),
        week_label_col(ws, "weekly").alias("week_label"),
        ms.alias("month_start"),
        F.last_day(ms).alias("month_end"),
        F.date_format(ms, MONTH_STAMP_FORMAT).alias("month_stamp"),
        hd.alias("history_date"),
        F.date_format(hd, DAY_STAMP_FORMAT).alias("history_stamp"),
    )
