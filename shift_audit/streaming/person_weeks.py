"""Weekly notification lists kept from a stored state per person and week.

A late entry needs no earlier shifts: its batch is aggregated into states, which
are merged with the stored states of the same weeks. What a batch reads grows
with the trainees of the weeks it touches, not with their shifts.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_audit.operators.detectors import prepare_shifts, shifts_in_weeks
from shift_audit.operators.person_week import merge_states, person_week_states
from shift_audit.plans.reports import weekly_lists_from_states
from shift_audit.policy import WEEKLY
from shift_audit.session import FILES_PER_TRIGGER, saved
from shift_audit.sources.tables import SHIFT_REPORT_COLUMNS
from shift_audit.streaming.incremental import LISTS, MANIFEST
from shift_audit.streaming.shift_stream import shift_stream

STATES = "person_week_states"


def _write_version(df: DataFrame, path: str, version: int) -> None:
    """Write the rows of each week as this version; a replay replaces its own folders."""
    (
        df.withColumn("store_week", F.col("week_start"))
        .withColumn("version", F.lit(version))
        .hint("rebalance", "store_week")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("store_week", "version")
        .parquet(path)
    )


def run_person_week_lists(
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
    """Merge every arrival batch not yet committed and rewrite the lists of its weeks.

    States and lists are versioned by batch. A batch merges with versions older
    than itself only, so one that is replayed after a stop counts nothing twice.
    The first batch writes a list for every week of ``week_starts``; entries of
    other weeks and entries without an email change nothing. Read the result with
    ``incremental.read_weekly_lists``.
    """
    states_dir = posixpath.join(out_dir, STATES)
    manifest_dir = posixpath.join(out_dir, MANIFEST)

    def merge(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(*SHIFT_REPORT_COLUMNS)
        # Spark plans a batch's own rows without adaptive execution, so they are saved before any shuffle.
        shifts = saved(shifts_in_weeks(prepare_shifts(entries, WEEKLY), week_starts, WEEKLY), "arrived-shifts")
        weeks = week_starts
        if batch_id > 0:
            weeks = sorted(r.week_start for r in shifts.select("week_start").distinct().collect())
        if weeks:
            refresh(person_week_states(shifts, WEEKLY), weeks, batch_id)

    def refresh(states: DataFrame, weeks: list[date], batch_id: int) -> None:
        stored_schema = StructType([*states.schema.fields]).add("store_week", "date").add("version", "integer")
        if batch_id > 0:
            latest = (
                spark.read.schema("week_start date, version int")
                .parquet(manifest_dir)
                .filter(F.col("version") < batch_id)
                .groupBy(F.col("week_start").alias("store_week"))
                .agg(F.max("version").alias("version"))
            )
            stored = spark.read.schema(stored_schema).parquet(states_dir).filter(F.col("store_week").isin(weeks))
            current = stored.join(F.broadcast(latest), ["store_week", "version"]).select(states.columns)
            states = merge_states(current.unionByName(states))
        _write_version(states, states_dir, batch_id)
        merged = (
            spark.read.schema(stored_schema)
            .parquet(states_dir)
            .filter(F.col("store_week").isin(weeks) & (F.col("version") == batch_id))
        )
        lists = weekly_lists_from_states(merged, roster, directory, weeks)
        (
            lists.withColumn("version", F.lit(batch_id))
            .hint("rebalance", "week_start")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week_start", "version")
            .parquet(posixpath.join(out_dir, LISTS))
        )
        manifest = spark.createDataFrame([(w,) for w in weeks], "week_start date")
        manifest.write.mode("overwrite").parquet(posixpath.join(manifest_dir, f"version={batch_id}"))

    query = (
        shift_stream(spark, landing_dir, schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
