"""Weekly notification lists kept current while late shift entries arrive.

Every arrival batch is appended to a shift store partitioned by the week of
each entry's start, then the weekly list of each week a new entry starts in
is recomputed from that week's part of the store and written over that
week's folder. A batch reads only the weeks it touched, not the whole store.
Weeks no entry touched are left alone, and a week's list is always replaced
whole, never merged, so a trainee who fixed their hours drops off. The job is
given the weeks it keeps; the first batch writes a list for each of them, since
trainees without any entry belong on a list too.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_audit.functions.calendar import week_start_of
from shift_audit.plans.reports import WEEKLY_COLUMNS, weekly_report_backfill
from shift_audit.session import FILES_PER_TRIGGER
from shift_audit.streaming.shift_stream import shift_stream

STORE = "shift_store"
LISTS = "weekly_lists"
MANIFEST = "refreshed_weeks"


def touched_weeks(stored: DataFrame) -> list[date]:
    """Distinct Sundays of the weeks that stored entries start in (a few dates per batch)."""
    return sorted(r.store_week for r in stored.select("store_week").distinct().collect())


def run_incremental_weekly_reports(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    roster: DataFrame,
    directory: DataFrame,
    week_starts: list[date],
    checkpoint_dir: str,
    out_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Process every arrival batch not yet committed and refresh the weeks it touches.

    Lists are versioned by batch: a batch writes the new lists of all the
    weeks it touched in one write, under ``version=<batch>``, and records
    those weeks in its manifest. A week whose new list is empty still gets
    a manifest entry, so readers see the emptied list. A replayed batch
    rewrites its own version folders.
    """
    store_dir = posixpath.join(out_dir, STORE)
    lists_dir = posixpath.join(out_dir, LISTS)
    manifest_dir = posixpath.join(out_dir, MANIFEST)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # A task reads entries logged in a row, which start in few weeks, so it writes few files.
        (
            batch.withColumn("store_week", week_start_of("start_ts"))
            .filter(F.col("store_week").isin(week_starts))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("store_week", "batch_id")
            .parquet(store_dir)
        )
        store = spark.read.schema(
            StructType([*schema.fields]).add("store_week", "date").add("batch_id", "integer")
        ).parquet(store_dir)
        weeks = week_starts if batch_id == 0 else touched_weeks(store.filter(F.col("batch_id") == batch_id))
        if not weeks:
            return
        store = store.filter(F.col("store_week").isin(weeks) & (F.col("batch_id") <= batch_id)).drop(
            "store_week", "batch_id"
        )
        lists = (
            weekly_report_backfill(store, roster, directory, weeks)
            .withColumn("version", F.lit(batch_id))
            .hint("rebalance", "week_start")
        )
        (
            lists.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week_start", "version")
            .parquet(lists_dir)
        )
        manifest = spark.createDataFrame([(w,) for w in weeks], "week_start date")
        manifest.write.mode("overwrite").parquet(posixpath.join(manifest_dir, f"version={batch_id}"))

    query = (
        shift_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_weekly_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each week's current list: the rows of the latest version that refreshed it."""
    manifest = spark.read.parquet(posixpath.join(out_dir, MANIFEST))
    latest = manifest.groupBy("week_start").agg(F.max("version").alias("version"))
    lists = spark.read.parquet(posixpath.join(out_dir, LISTS)).withColumn(
        "week_start", F.col("week_start").cast("date")
    )
    return lists.join(latest, ["week_start", "version"]).select("week_start", *WEEKLY_COLUMNS)
