"""Requested audit runs: each with its own reporting date and scope, all in one job.

A request names a reporting date, a cadence and optional scope rules. All
weekly requests share one pass over their weeks and all monthly requests
one pass over their months; each request then joins the findings of its
period and applies its own rules as column expressions, so the number of
requests does not multiply the scans of the shift log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.functions.calendar import (
    history_date_col,
    month_week_starts_col,
    previous_month,
    previous_month_start_col,
    previous_week,
    previous_week_col,
)
from shift_audit.functions.text import strip
from shift_audit.operators.contacts import attach_program_contacts, program_contacts
from shift_audit.operators.rollups import report_summary
from shift_audit.plans.reports import (
    weekly_compliance_report,
    MONTHLY_COLUMNS,
    WEEKLY_COLUMNS,
    monthly_findings,
    monthly_program_counts,
    scope_reason,
    weekly_unscoped,
)

RUN_COLUMNS = ("run_id", "as_of", "cadence", "allowed_programs", "excluded_emails", "program_marker")


def executed_requests(audit_runs: DataFrame) -> DataFrame:
    """One request per (as_of, cadence): the latest requested, then the larger run_id."""
    latest = F.max_by(F.struct(*RUN_COLUMNS), F.struct("requested_ts", "run_id"))
    return (
        audit_runs.groupBy("as_of", "cadence")
        .agg(latest.alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in RUN_COLUMNS])
    )


def _distinct_dates(runs: DataFrame, cadence: str) -> list[date]:
    """Reporting dates of one cadence; a short list, one per request."""
    return sorted(r.as_of for r in runs.filter(F.col("cadence") == cadence).select("as_of").distinct().collect())


def weekly_run_details(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, runs: DataFrame
) -> DataFrame:
    """Weekly lists of every weekly request, tagged with run_id."""
    dates = _distinct_dates(runs, "weekly")
    if not dates:
        return None
    weeks = sorted({previous_week(d) for d in dates})
    rows = weekly_unscoped(shifts, roster, directory, weeks)
    requests = (
        runs.filter(F.col("cadence") == "weekly").withColumn("week_start", previous_week_col("as_of"))
    )
    joined = rows.join(requests, "week_start")
    reason = scope_reason(F.col("program_marker"), F.col("excluded_emails"), F.col("allowed_programs"))
    return joined.filter(reason.isNull()).select("run_id", *WEEKLY_COLUMNS)


def monthly_run_details(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, runs: DataFrame
) -> DataFrame:
    """Monthly lists of every monthly request, tagged with run_id."""
    dates = _distinct_dates(runs, "monthly")
    if not dates:
        return None
    months = sorted({previous_month(d)[0] for d in dates})
    rows = monthly_findings(shifts, roster, months).withColumnRenamed("period", "month_start")
    requests = (
        runs.filter(F.col("cadence") == "monthly").withColumn(
            "month_start", previous_month_start_col("as_of")
        )
    )
    allowed = F.col("allowed_programs")
    kept = rows.join(requests, "month_start").filter(
        allowed.isNull() | F.coalesce(F.array_contains(allowed, F.col("program")), F.lit(False))
    )
    trimmed = kept.withColumn("program", strip("program"))
    return attach_program_contacts(trimmed, program_contacts(directory)).select(
        "run_id", *MONTHLY_COLUMNS
    )


def run_manifest(runs: DataFrame, details: list[DataFrame]) -> DataFrame:
    """One row per executed request: its period, detail row count and summary text."""
    weekly_start = previous_week_col("as_of")
    month_start = previous_month_start_col("as_of")
    month_weeks = month_week_starts_col(month_start)
    start = F.when(F.col("cadence") == "weekly", weekly_start).otherwise(F.element_at(month_weeks, 1))
    end = F.date_add(
        F.when(F.col("cadence") == "weekly", weekly_start).otherwise(F.element_at(month_weeks, -1)), 6
    )
    manifest = runs.select("run_id", "as_of", "cadence", start.alias("period_start"), end.alias("period_end"))
    present = [d for d in details if d is not None]
    if present:
        program_rows = present[0].select("run_id", "program")
        for d in present[1:]:
            program_rows = program_rows.unionByName(d.select("run_id", "program"))
        counts = program_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("detail_rows"))
        summaries = report_summary(program_rows, keys=("run_id",))
        manifest = manifest.join(counts, "run_id", "left").join(summaries, "run_id", "left")
    else:
        manifest = manifest.withColumn("detail_rows", F.lit(None).cast("bigint")).withColumn(
            "full_summary", F.lit(None).cast("string")
        )
    return manifest.select(
        "run_id",
        "as_of",
        "cadence",
        "period_start",
        "period_end",
        F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce("full_summary", F.lit("")).alias("summary"),
    )


def requested_audits(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, audit_runs: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Manifest plus weekly and monthly details of every executed request."""
    runs = executed_requests(audit_runs)
    weekly = weekly_run_details(shifts, roster, directory, runs)
    monthly = monthly_run_details(shifts, roster, directory, runs)
    return run_manifest(runs, [weekly, monthly]), weekly, monthly


def write_requested_audits(
    shifts: DataFrame,
    roster: DataFrame,
    directory: DataFrame,
    audit_runs: DataFrame,
    root: str,
) -> DataFrame:
    """Write every executed request's detail, summary and (monthly) counts under its period.

    Outputs go to ``<root>/<cadence>_<table>/as_of=<date>`` folders, replaced
    whole on a rerun of the same request. The details of all
    requests are computed once and staged before the per-request writes.
    """
    from shift_audit.sources.sinks import write_period

    manifest, weekly, monthly = requested_audits(shifts, roster, directory, audit_runs)
    manifest = manifest.persist()
    staged = {}
    for name, df in (("weekly", weekly), ("monthly", monthly)):
        if df is not None:
            staged[name] = df.persist()
    for run in manifest.collect():
        key = str(run.as_of)
        detail = staged.get(run.cadence)
        if detail is None:
            continue
        mine = detail.filter(F.col("run_id") == run.run_id).drop("run_id")
        write_period(mine, root, f"{run.cadence}_detail", "as_of", key, ["email"])
        write_period(
            manifest.filter(F.col("run_id") == run.run_id).select(F.col("summary").alias("full_summary")),
            root,
            f"{run.cadence}_summary",
            "as_of",
            key,
        )
        if run.cadence == "monthly":
            write_period(
                monthly_program_counts(mine, directory), root, "monthly_program_counts", "as_of", key, ["program"]
            )
    return manifest


# ------------------------------------------------------------------ history


def weekly_requests(audit_runs: DataFrame) -> DataFrame:
    """Weekly requests, one per reporting date: the latest requested."""
    latest = F.max_by(F.struct(*RUN_COLUMNS), F.struct("requested_ts", "run_id"))
    return (
        audit_runs.filter(F.col("cadence") == "weekly")
        .groupBy("as_of")
        .agg(latest.alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in RUN_COLUMNS])
    )


def history_links(weekly: DataFrame) -> DataFrame:
    """(history_date, run_id) of the report each history date keeps.

    A request files the report of the request before it, in date order;
    when two requests share a history date, the later one's report is kept.
    The request table is small, so one ordered window over it is cheap.
    """
    order = Window.orderBy("as_of")
    links = weekly.select(
        "as_of",
        F.lag("run_id").over(order).alias("previous_run_id"),
        history_date_col("as_of").alias("history_date"),
    ).filter(F.col("previous_run_id").isNotNull())
    return links.groupBy("history_date").agg(F.max_by("previous_run_id", "as_of").alias("run_id"))


def weekly_report_history(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, audit_runs: DataFrame
) -> DataFrame:
    """Each weekly request's previous report, kept under the twice-weekly history date."""
    weekly = weekly_requests(audit_runs)
    details = weekly_run_details(shifts, roster, directory, weekly)
    if details is None:
        none = weekly_compliance_report(shifts, roster, directory, date(1970, 1, 1)).filter(F.lit(False))
        return none.select(F.lit(None).cast("date").alias("history_date"), *WEEKLY_COLUMNS)
    links = history_links(weekly)
    return details.join(links, "run_id").select("history_date", *WEEKLY_COLUMNS)


def write_history(
    shifts: DataFrame, roster: DataFrame, directory: DataFrame, audit_runs: DataFrame, root: str
) -> list[date]:
    """Store each history date's report in its own folder, replacing an earlier one.

    Reading one date later touches only that folder. A date whose kept
    report is empty still gets its (empty) folder.
    """
    from shift_audit.sources.sinks import write_period

    weekly = weekly_requests(audit_runs)
    links = history_links(weekly)
    history = weekly_report_history(shifts, roster, directory, audit_runs).persist()
    dates = sorted(r.history_date for r in links.select("history_date").collect())
    for d in dates:
        rows = history.filter(F.col("history_date") == F.lit(d)).drop("history_date")
        write_period(rows, root, "weekly_history", "history_date", d, ["email"])
    history.unpersist()
    return dates
