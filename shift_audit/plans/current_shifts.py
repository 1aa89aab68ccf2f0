"""Stored shift logs that hold each shift once, however often it was sent."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import email_key
from shift_audit.plans.analytics import clean_shift_log, latest_shift_versions, shift_log_quarantine
from shift_audit.plans.workbook_runs import (
    keep_rejected,
    roster_periods,
    workbook_cells,
    workbook_files,
    workbook_rows,
)
from shift_audit.session import saved
from shift_audit.sources.keyed_store import StoredTable, compact, merge, read_store
from shift_audit.sources.tables import START_WEEK

# The current version of every shift, and the entries that were merged into it.
SHIFTS = StoredTable(
    "current_shifts",
    "email string, start_ts timestamp_ntz, row_id long, end_ts timestamp_ntz, work_type string, "
    f"in_violation string, updated_ts timestamp_ntz, versions long, {START_WEEK} date",
    ("email", "start_ts"),
    START_WEEK,
)
ENTRIES = StoredTable("merged_entries", f"row_id long, {START_WEEK} date", ("row_id",), START_WEEK)
# Shifts as successive exports show them.
EXPORTED = StoredTable(
    "exported_shifts",
    "email string, start_ts timestamp_ntz, end_ts timestamp_ntz, work_type string, in_violation string, "
    f"last_file string, last_row long, first_export date, last_export date, {START_WEEK} date",
    ("email", "start_ts"),
    START_WEEK,
)


def merge_shifts(shifts: DataFrame, root: str) -> None:
    """Merge log entries into the stored table of current shifts.

    Entries merged before are known by their row_id and change nothing, so batches may
    come again and in any order. Only weeks in which new entries start are read.
    """
    spark = shifts.sparkSession
    week = week_start_of("start_ts")
    placed = shifts.withColumn(START_WEEK, week).filter(F.col("email").isNotNull() & F.col(START_WEEK).isNotNull())
    weeks = [r[0] for r in placed.select(START_WEEK).distinct().collect()]
    known = read_store(spark, root, ENTRIES, weeks)
    new = saved(placed.join(known, ["row_id", START_WEEK], "left_anti").dropDuplicates(["row_id"]), "new-entries")
    changes = latest_shift_versions(new).withColumn(START_WEEK, week)
    merge(changes, root, SHIFTS, _later_version, (ENTRIES, new.select("row_id", START_WEEK)))


def _later_version(rows: DataFrame) -> DataFrame:
    values = [c for c in rows.columns if c not in ("versions", *SHIFTS.keys)]
    return (
        rows.groupBy(*SHIFTS.keys)
        .agg(F.max_by(F.struct(*values), F.struct("updated_ts", "row_id")).alias("last"), F.sum("versions").alias("versions"))
        .select(*SHIFTS.keys, "versions", "last.*")
    )


def current_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every stored shift, and how many entries it had."""
    return read_store(spark, root, SHIFTS).drop(START_WEEK)


def compact_shifts(spark: SparkSession, root: str) -> None:
    """Rewrite the store without outdated versions; readers notice nothing."""
    compact(spark, root, [SHIFTS, ENTRIES])


def merge_exported_shifts(cells: DataFrame, status: DataFrame, root: str) -> None:
    """Merge the shifts of accepted workbooks into the stored log.

    A shift takes its values from the latest export date that shows it, there from the
    last row by file name and place in the sheet. So merging a workbook again, or older
    ones later, leaves the log as it should be. Rows without an email or a start are left out.
    """
    rows = workbook_rows(cells, status, "hours").withColumn("email", email_key("email"))
    rows = rows.filter("email != '' and start_ts is not null").select(
        "email",
        "start_ts",
        "end_ts",
        "work_type",
        "in_violation",
        F.col("file_name").alias("last_file"),
        F.col("row_id").alias("last_row"),
        F.col("export_date").alias("first_export"),
        F.col("export_date").alias("last_export"),
        week_start_of("start_ts").alias(START_WEEK),
    )
    merge(_last_shown(rows), root, EXPORTED, _last_shown)


def _last_shown(rows: DataFrame) -> DataFrame:
    values = F.struct("end_ts", "work_type", "in_violation", "last_file", "last_row", "last_export", START_WEEK)
    return (
        rows.groupBy(*EXPORTED.keys)
        .agg(
            F.max_by(values, F.struct("last_export", "last_file", "last_row")).alias("last"),
            F.min("first_export").alias("first_export"),
        )
        .select(*EXPORTED.keys, "first_export", "last.*")
    )


def roster_on_day(shifts: DataFrame, periods: DataFrame, export_dates: DataFrame) -> DataFrame:
    """Shifts with the roster program and status that their trainee had on the day of the start.

    A roster holds from its export date to the next one. So every shift looks up the last
    export date up to its day, and every period is listed under each export date it
    spans; the two meet in a plain join. Of several people with one email the smallest
    person_id counts. Shifts before the first roster, or of someone not on it, get nulls.
    """
    dates = F.array_sort(F.collect_set("export_date"))
    known = F.broadcast(export_dates.agg(dates.alias("dates")))
    spanned = F.filter(
        "dates", lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    )
    lines = (
        periods.filter("email is not null")
        .join(known)
        .select("email", "person_id", "program", "status", F.explode(spanned).alias("roster_date"))
        .groupBy("email", "roster_date")
        .agg(F.min_by(F.struct("program", "status"), "person_id").alias("line"))
        .select("email", "roster_date", F.col("line.program").alias("roster_program"), F.col("line.status").alias("roster_status"))
    )
    roster_date = F.array_max(F.filter("dates", lambda d: d <= F.to_date("start_ts")))
    dated = shifts.join(known).withColumn("roster_date", roster_date).drop("dates")
    return dated.join(lines, ["email", "roster_date"], "left").drop("roster_date")


def shift_log_from_exports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """The stored log after merging export workbooks, each shift with its roster line of that day.

    ``files`` has one row (file_name, content) per workbook and gives the rosters too.
    Rejected files are listed below ``root`` with the reason.
    """
    cells = workbook_cells(files)
    status = saved(workbook_files(cells), "workbook-files")
    keep_rejected(status, root)
    merge_exported_shifts(cells, status, root)
    rosters = status.filter("accepted and kind = 'active'").select("export_date").distinct()
    log = read_store(spark, root, EXPORTED).drop("last_file", "last_row", START_WEEK)
    return roster_on_day(log, roster_periods(cells, status), rosters).select(
        "email",
        "start_ts",
        "end_ts",
        "work_type",
        "in_violation",
        "roster_program",
        "roster_status",
        "first_export",
        "last_export",
    )


def store_clean_log(shifts: DataFrame, root: str) -> None:
    """Write the cleaned log without doubtful entries, and those entries' row_ids with the reasons.

    Both tables, ``clean_shifts`` and ``quarantined_shifts``, are replaced whole.
    """
    doubtful = saved(shift_log_quarantine(shifts), "quarantined-shifts")
    clean = clean_shift_log(shifts).join(doubtful.select("row_id").distinct(), "row_id", "left_anti")
    for rows, table in ((clean, "clean_shifts"), (doubtful, "quarantined_shifts")):
        rows.write.mode("overwrite").parquet(posixpath.join(root, table))
