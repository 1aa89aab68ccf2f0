"""From export workbooks to published reports and to the roster's history.

Every export date has workbooks of shifts and of the active roster. They are
decoded once, checked as whole files, and the accepted files of one date are that
date's shift log and roster.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_audit.functions.text import email_key, strip
from shift_audit.plans import publish
from shift_audit.session import saved
from shift_audit.sources.exports import (
    DATE_FORMATS,
    ROSTER_EXPORT_COLUMNS,
    SHIFT_EXPORT_COLUMNS,
    bind_columns,
    classify_rows,
    expected_width,
    export_date,
    file_kind,
)
from shift_audit.sources.sinks import period_path, write_partitioned, write_period
from shift_audit.sources.workbooks import decode_workbooks

FILE_NAME = r"^(hours|active)_\d{2}_\d{2}_\d{4}_.+\.xlsx$"
# Rows that a sheet can have at most; spaces the row numbers of a date's files.
SHEET_ROWS = 1 << 20
SHIFTS, ROSTER, QUARANTINE = "loaded_shifts", "loaded_roster", "quarantined_workbooks"
PUBLISHED_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "admin_email",
    "program",
    "resq",
    "missing_weeks",
    "violations",
    "director_first_name",
    "director_last_name",
    "director_email",
)


def newest_files(files: DataFrame) -> DataFrame:
    """Of files with the same name, the one with the largest row_id."""
    newest = files.groupBy("file_name").agg(F.max("row_id").alias("row_id"))
    return files.join(newest, ["file_name", "row_id"])


def workbook_cells(files: DataFrame) -> DataFrame:
    """Decoded cells of (file_name, content) rows, stored once for the steps that read them.

    Absent cells at the end of a sheet row are dropped, so a header is as wide as its texts.
    """
    last = F.array_max(F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1)))
    trimmed = F.when(F.col("cells").isNotNull(), F.slice("cells", F.lit(1), F.coalesce(last, F.lit(0))))
    return saved(decode_workbooks(files).withColumn("cells", trimmed), "workbook-cells")


def workbook_files(cells: DataFrame) -> DataFrame:
    """One row per file: kind, export date, header, acceptance and the reason against it.

    ``place`` numbers the files of a date and kind by name.
    """
    header = F.max(F.when(F.col("sheet_row") == 1, F.col("cells")))
    files = cells.groupBy("file_name").agg(header.alias("header"), F.max("error").alias("error"))
    day, width = export_date("file_name"), F.coalesce(F.size("header"), F.lit(0))
    named = F.coalesce(F.col("file_name").rlike(FILE_NAME) & day.isNotNull(), F.lit(False))
    kind = file_kind("file_name")
    reason = (
        F.when(~named, "not the name of an export")
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("header").isNull(), "no header row")
        .when(width != expected_width(kind), F.format_string("header has %d cells", width))
    )
    order = Window.partitionBy("export_date", "kind").orderBy("file_name")
    return (
        files.select("file_name", kind.alias("kind"), day.alias("export_date"), "header", reason.alias("reason"))
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("place", F.row_number().over(order))
    )


def workbook_rows(cells: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the accepted files of one kind, with export_date and row_id.

    ``row_id`` follows file name, then sheet row, and is unique within a date.
    """
    columns = SHIFT_EXPORT_COLUMNS if kind == "hours" else ROSTER_EXPORT_COLUMNS
    mine = files.filter(F.col("accepted") & (F.col("kind") == kind))
    rows = classify_rows(cells.drop("error"), mine).filter("is_data")
    typed = bind_columns(rows, columns, (*DATE_FORMATS, "yyyy-MM-dd HH:mm:ss"))
    row_id = F.col("place").cast("bigint") * SHEET_ROWS + F.col("sheet_row")
    return typed.join(mine.select("file_name", "export_date", "place"), "file_name").withColumn("row_id", row_id).drop("place")


def _load(rows: DataFrame, dates: list[date], root: str, table: str) -> None:
    """Keep the rows under their export dates; a date without rows gets an empty folder."""
    filled = {r.export_date for r in rows.select("export_date").distinct().collect()}
    write_partitioned(rows.hint("rebalance", "export_date"), posixpath.join(root, table), ["export_date"])
    for day in dates:
        if day not in filled:
            write_period(rows.drop("export_date").limit(0), root, table, "export_date", day)


def keep_rejected(status: DataFrame, root: str) -> None:
    """List the rejected files with the reason, replacing the lists of all dates that were loaded."""
    rejected = status.filter("not accepted").select("file_name", "kind", "export_date", "reason")
    dates = [r.export_date for r in status.select("export_date").distinct().collect() if r.export_date]
    _load(rejected, dates, root, QUARANTINE)


def publish_workbook_reports(spark: SparkSession, files: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Load the workbooks, publish the reports of every export date and return their rows.

    ``files`` has one row (file_name, content) per workbook. Files with another
    name, an unreadable content or a wrong header width are set aside with the
    reason. Each date with accepted files of both kinds is a run: it publishes the
    weekly report, and the first run of a calendar month also the monthly one. All
    of it lands under ``root``, where publishing a date again replaces its outputs.
    Runs are published in order of date, since each keeps the list before it.
    """
    cells = workbook_cells(files)
    status = saved(workbook_files(cells), "workbook-files")
    keep_rejected(status, root)
    kinds = status.filter("accepted").groupBy("export_date").agg(F.count_distinct("kind").alias("kinds"))
    runs = sorted(r.export_date for r in kinds.filter("kinds = 2").collect())
    shifts, roster = (workbook_rows(cells, status, kind) for kind in ("hours", "active"))
    _load(shifts, runs, root, SHIFTS)
    _load(roster, runs, root, ROSTER)

    months: dict[date, date] = {}
    for day in runs:
        log, people = (
            spark.read.schema(rows.drop("export_date").schema).parquet(period_path(root, table, "export_date", day))
            for rows, table in ((shifts, SHIFTS), (roster, ROSTER))
        )
        publish.publish_weekly_report(spark, log, people, directory, day, root)
        if months.setdefault(day.replace(day=1), day) == day:
            publish.publish_monthly_report(spark, log, people, directory, day, root, keep_inputs=False)
    return published_reports(spark, root, runs, list(months.values()))


def published_reports(spark: SparkSession, root: str, weekly: list[date], monthly: list[date]) -> DataFrame:
    """Rows of the published weekly and monthly reports of the given reporting dates."""
    schema = "as_of date, cadence string, " + ", ".join(f"{c} string" for c in PUBLISHED_COLUMNS)
    rows = spark.createDataFrame([], schema)
    for cadence, days, path_of in (
        ("weekly", weekly, publish.weekly_detail_path),
        ("monthly", monthly, publish.monthly_detail_path),
    ):
        for day in days:
            report = spark.read.parquet(path_of(root, day))
            rows = rows.unionByName(
                report.select(F.lit(day).alias("as_of"), F.lit(cadence).alias("cadence"), *PUBLISHED_COLUMNS)
            )
    return rows


def roster_history(files: DataFrame) -> DataFrame:
    """``roster_periods`` of export workbooks, one row (file_name, content) each."""
    cells = workbook_cells(files)
    return roster_periods(cells, saved(workbook_files(cells), "workbook-files"))


def roster_periods(cells: DataFrame, status: DataFrame) -> DataFrame:
    """Periods in which a trainee stood on successive rosters with one program and status.

    ``valid_from`` is the first export date of the period, ``valid_to`` the next
    export date after its last, null while the period lasts. A person missing from
    one export starts a new period. Rows without a person_id are left out; of a
    person's lines on one date the last counts.
    """
    # One row per export date: a short list, numbered in one task.
    dates = status.filter("accepted and kind = 'active'").select("export_date").distinct()
    in_order = Window.orderBy("export_date")
    dates = dates.select(
        "export_date",
        F.row_number().over(in_order).alias("number"),
        F.lead("export_date").over(in_order).alias("next_date"),
    )
    lines = (
        workbook_rows(cells, status, "active")
        .withColumn("person_id", strip("person_id"))
        .filter(F.col("person_id") != "")
        .groupBy("person_id", "export_date")
        .agg(F.max_by(F.struct("email", "program", "status"), "row_id").alias("line"))
        .select("person_id", "export_date", "line.*")
        .join(dates, "export_date")
    )
    by_date = Window.partitionBy("person_id").orderBy("number")
    goes_on = (
        (F.lag("number").over(by_date) == F.col("number") - 1)
        & F.lag("program").over(by_date).eqNullSafe(F.col("program"))
        & F.lag("status").over(by_date).eqNullSafe(F.col("status"))
    )
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    return (
        lines.withColumn("starts", starts)
        .withColumn("period", F.sum("starts").over(by_date))
        .groupBy("person_id", "period", "program", "status")
        .agg(
            F.min("export_date").alias("valid_from"),
            F.max_by("next_date", "number").alias("valid_to"),
            F.max_by(email_key("email"), "number").alias("email"),
        )
        .select("person_id", "valid_from", "valid_to", "email", "program", "status")
    )
