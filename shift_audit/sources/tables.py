"""Readers for the audit's input tables.

Each table is a Parquet dataset under one folder. Readers select only the
columns a job needs, so the scan's ``ReadSchema`` stays narrow, and they never
trigger an action.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SHIFT_LOG = "shift_log"
ROSTER = "roster"
PROGRAM_DIRECTORY = "program_directory"
EXPORT_CELLS = "export_cells"
EXPORT_WORKBOOKS = "export_workbooks"
AUDIT_RUNS = "audit_runs"

# Columns of the shift log that the compliance reports read.
SHIFT_REPORT_COLUMNS = (
    "row_id",
    "person",
    "program",
    "work_type",
    "start_ts",
    "end_ts",
    "in_violation",
    "rules_violated",
    "admin_email",
    "email",
)

# Columns of the roster that the compliance reports read.
ROSTER_REPORT_COLUMNS = (
    "row_id",
    "first_name",
    "last_name",
    "email",
    "program",
    "admin_email",
    "status",
)


# Partition column of a shift log stored by the week of each start.
START_WEEK = "start_week"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...] | list[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_shifts(spark: SparkSession, data_dir: str, columns=SHIFT_REPORT_COLUMNS) -> DataFrame:
    """The shift log's columns, and its partition column if it is stored by start week."""
    log = read_table(spark, data_dir, SHIFT_LOG)
    return log.select(*columns, *[c for c in log.columns if c == START_WEEK])


def read_roster(spark: SparkSession, data_dir: str, columns=ROSTER_REPORT_COLUMNS) -> DataFrame:
    return read_table(spark, data_dir, ROSTER, columns)


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROGRAM_DIRECTORY)
