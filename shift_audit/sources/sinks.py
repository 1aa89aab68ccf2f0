"""Writers for reports, ingested exports and history, safe to rerun.

A rerun must replace what an earlier run of the same period wrote, even
when the new result is empty: dynamic partition overwrite would keep the
old rows of a period that now has none. Period outputs are therefore
written to the period's own folder with a plain overwrite.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_start_of
from shift_audit.sources.exports import export_date, ingest_exports, rejected_files
from shift_audit.sources.tables import SHIFT_LOG, START_WEEK, table_path


def period_path(root: str, table: str, key: str, value: date | str) -> str:
    return posixpath.join(root, table, f"{key}={value}")


def write_period(
    df: DataFrame,
    root: str,
    table: str,
    key: str,
    value: date | str,
    order_by: list[str] | None = None,
) -> str:
    """Replace one period's folder of ``table`` with ``df`` (which may be empty).

    ``order_by`` sorts the written rows for readers of the files; the sort
    happens only here, at the end, on a report-sized result.
    """
    path = period_path(root, table, key, value)
    (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").parquet(path)
    return path


def read_period_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All periods of a table; the period key comes back as a partition column."""
    return spark.read.option("basePath", posixpath.join(root, table)).parquet(
        posixpath.join(root, table, "*")
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    Suitable where every rewritten partition is known to have rows, such as
    a load keyed by source file.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def store_shifts_by_week(shifts: DataFrame, data_dir: str) -> None:
    """Write the shift log of ``data_dir`` partitioned by the Sunday of each start's week.

    Reports over such a log read the folders of their weeks only. Entries without
    a start have a folder of their own. An existing log is never overwritten.
    """
    (
        shifts.withColumn(START_WEEK, week_start_of("start_ts"))
        .hint("rebalance", START_WEEK)
        .write.partitionBy(START_WEEK)
        .parquet(table_path(data_dir, SHIFT_LOG))
    )


def load_exports(cells: DataFrame, kind: str, root: str) -> None:
    """Ingest export cells into ``<root>/<kind>`` by export date and file.

    Rows land in ``export_date=.../file_name=...`` folders, so loading the
    same files again rewrites their own folders and adds no rows. Rejected
    files go to ``<root>/<kind>_quarantine`` with the reason.
    """
    typed = ingest_exports(cells, kind).withColumn("export_date", export_date("file_name"))
    write_partitioned(
        typed.withColumn("source_file", F.col("file_name")),
        posixpath.join(root, kind),
        ["export_date", "source_file"],
    )
    prefix = "hours_" if kind == "hours" else "active_"
    rejected = rejected_files(cells.filter(F.col("file_name").startswith(prefix))).withColumn(
        "export_date", export_date("file_name")
    )
    write_partitioned(
        rejected.withColumn("source_file", F.col("file_name")),
        posixpath.join(root, f"{kind}_quarantine"),
        ["export_date", "source_file"],
    )


def read_loaded_exports(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, kind)).drop("source_file")
