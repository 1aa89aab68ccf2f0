"""Typed tables from the raw cells of export workbooks.

An export arrives as a workbook whose first sheet has a header row and one
row per record. ``export_cells`` holds those sheets as one row per sheet row
with the cell texts left to right. Files are checked as a whole (a wrong
column count rejects the file), rows are bound to columns by position, and
texts are parsed into timestamps, dates and numbers. A bad value becomes
null instead of failing the load.

Per-file facts (the header) are joined back to the rows by file name. There
is one header per file, so that side is small and broadcast after a size
check, and a very large file is never funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Output columns of a shift export, in sheet order, with their types.
SHIFT_EXPORT_COLUMNS = (
    ("npi", "string"),
    ("person", "string"),
    ("status", "string"),
    ("program", "string"),
    ("work_type", "string"),
    ("start_ts", "timestamp"),
    ("end_ts", "timestamp"),
    ("hours_worked", "double"),
    ("rotation", "string"),
    ("rotation_start", "date"),
    ("rotation_end", "date"),
    ("source", "string"),
    ("resident_approved", "string"),
    ("admin_approved", "string"),
    ("location", "string"),
    ("in_violation", "string"),
    ("source_violations", "string"),
    ("rules_violated", "string"),
    ("comment", "string"),
    ("comment_by", "string"),
    ("updated_ts", "timestamp"),
    ("logged_ts", "timestamp"),
    ("admin_email", "string"),
    ("email", "string"),
    ("coordinator", "string"),
    ("director", "string"),
)

# Output columns of an active-roster export, in sheet order, with their types.
ROSTER_EXPORT_COLUMNS = (
    ("person_id", "string"),
    ("last_name", "string"),
    ("first_name", "string"),
    ("middle_name", "string"),
    ("npi", "string"),
    ("email", "string"),
    ("department", "string"),
    ("program", "string"),
    ("director", "string"),
    ("status", "string"),
    ("program_start", "date"),
    ("program_end", "date"),
    ("admin_email", "string"),
    ("coordinator", "string"),
)

# Timestamp layouts found in exports: ISO, US 24-hour and US 12-hour.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy h:mm a")
# Date layouts found in exports: US and ISO.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

# File-name prefixes of the two export kinds and their expected widths.
EXPORT_KINDS = {"hours": ("hours_", len(SHIFT_EXPORT_COLUMNS)), "active": ("active_", len(ROSTER_EXPORT_COLUMNS))}

# 1-based positions of the timestamp cells of a shift export.
SHIFT_TIMESTAMP_POSITIONS = tuple(
    i + 1 for i, (_, t) in enumerate(SHIFT_EXPORT_COLUMNS) if t == "timestamp"
)


def parse_timestamp(c: Column) -> Column:
    """First export layout that parses the text, as TIMESTAMP_NTZ; else null."""
    return F.coalesce(
        *[F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in TIMESTAMP_FORMATS]
    )


def parse_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(fmt))) for fmt in formats])


def _typed(cell: Column, kind: str, date_formats: tuple[str, ...]) -> Column:
    if kind == "timestamp":
        return parse_timestamp(cell)
    if kind == "date":
        return parse_date(cell, date_formats)
    if kind == "double":
        return cell.try_cast("double")
    return cell


def file_kind(file_name: str | Column = "file_name") -> Column:
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    out = None
    for kind, (prefix, _) in EXPORT_KINDS.items():
        cond = name.startswith(prefix)
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out.otherwise(F.lit("unknown"))


def expected_width(kind: Column) -> Column:
    out = None
    for k, (_, width) in EXPORT_KINDS.items():
        out = F.when(kind == k, F.lit(width)) if out is None else out.when(kind == k, F.lit(width))
    return out


def file_headers(cells: DataFrame) -> DataFrame:
    """One row per file: kind, header cells, header width and acceptance."""
    files = cells.select("file_name").distinct()
    headers = cells.filter(F.col("sheet_row") == 1).select(
        "file_name", F.col("cells").alias("header")
    )
    kind = file_kind("file_name")
    width = F.size("header").cast("int")
    return (
        files.join(headers, "file_name", "left")
        .select(
            "file_name",
            kind.alias("kind"),
            "header",
            F.when(F.col("header").isNotNull(), width).alias("header_cells"),
        )
        .withColumn(
            "accepted",
            F.coalesce(F.col("header_cells") == expected_width(F.col("kind")), F.lit(False)),
        )
    )


def classify_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Tag every sheet row below the header as data, blank or a repeated header."""
    h = headers.select("file_name", "kind", "header", "accepted")
    rows = cells.filter(F.col("sheet_row") > 1).join(h, "file_name")
    blank = ~F.exists("cells", lambda x: x.isNotNull())
    repeated = F.coalesce(F.col("cells").eqNullSafe(F.col("header")), F.lit(False))
    return rows.withColumns(
        {"is_blank": blank, "is_repeated_header": repeated, "is_data": ~blank & ~repeated}
    )


def bind_columns(rows: DataFrame, columns, date_formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Typed columns from the cells by position, after file_name and sheet_row."""
    cells = F.col("cells")
    return rows.select(
        "file_name",
        F.col("sheet_row").cast("int").alias("sheet_row"),
        *[_typed(F.get(cells, i), t, date_formats).alias(name) for i, (name, t) in enumerate(columns)],
    )


def ingest_exports(cells: DataFrame, kind: str) -> DataFrame:
    """Typed rows of accepted files of one kind ('hours' or 'active')."""
    columns = SHIFT_EXPORT_COLUMNS if kind == "hours" else ROSTER_EXPORT_COLUMNS
    prefix = EXPORT_KINDS[kind][0]
    mine = cells.filter(F.col("file_name").startswith(prefix))
    rows = classify_rows(mine, file_headers(mine))
    return bind_columns(rows.filter(F.col("accepted") & F.col("is_data")), columns)


def ingest_shift_exports(cells: DataFrame) -> DataFrame:
    return ingest_exports(cells, "hours")


def ingest_roster_exports(cells: DataFrame) -> DataFrame:
    return ingest_exports(cells, "active")


def rejected_files(cells: DataFrame) -> DataFrame:
    """Files set aside whole, with the reason."""
    headers = file_headers(cells)
    reason = (
        F.when(F.col("kind") == "unknown", F.lit("unknown file kind"))
        .when(F.col("header_cells").isNull(), F.lit("no header row"))
        .otherwise(
            F.concat(
                F.lit("header has "),
                F.col("header_cells").cast("string"),
                F.lit(" cells, expected "),
                expected_width(F.col("kind")).cast("string"),
            )
        )
    )
    return headers.filter(~F.col("accepted")).select("file_name", "kind", "header_cells", reason.alias("reason"))


def export_file_audit(cells: DataFrame) -> DataFrame:
    """Per file: kind, width, acceptance, and counts of data, blank, repeated and bad rows."""
    headers = file_headers(cells)
    rows = classify_rows(cells, headers)
    checked = F.col("accepted") & (F.col("kind") == "hours") & F.col("is_data")
    bad_cells = F.lit(0)
    for pos in SHIFT_TIMESTAMP_POSITIONS:
        cell = F.get(F.col("cells"), pos - 1)
        bad_cells = bad_cells + F.when(
            checked & cell.isNotNull() & parse_timestamp(cell).isNull(), 1
        ).otherwise(0)
    counts = rows.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_rows"),
        F.count_if("is_blank").alias("blank_rows"),
        F.count_if("is_repeated_header").alias("repeated_headers"),
        F.sum(bad_cells).cast("bigint").alias("bad_timestamps"),
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        "header_cells",
        "accepted",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("data_rows", "blank_rows", "repeated_headers", "bad_timestamps")
        ],
    )


def export_date(file_name: str | Column = "file_name") -> Column:
    """The MM_DD_YYYY date after the first underscore of an export's file name."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(name, r"^[^_]*_(\d{2}_\d{2}_\d{4})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("MM_dd_yyyy")))
