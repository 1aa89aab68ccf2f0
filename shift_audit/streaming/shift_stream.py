"""Streaming jobs over shift entries as they are logged.

Shift entries arrive as Parquet files in a landing folder, in the order
they were logged; entries for old weeks keep arriving weeks later. Each job
keeps its progress in a checkpoint under the shared checkpoint folder, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_audit.session import FILES_PER_TRIGGER
from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import email_key, is_flagged, strip
from shift_audit.operators.coverage import covered_day_mask


def shift_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


# ------------------------------------------------------------------ alerts


def violation_alerts(entries: DataFrame) -> DataFrame:
    """One alert per flagged entry with a start and an email, with its dated message."""
    message = strip(
        F.concat(
            F.date_format("start_ts", "MM/dd/yyyy"),
            F.lit(" "),
            F.coalesce(F.col("rules_violated"), F.lit("nan")),
        )
    )
    email = email_key("email")
    return entries.filter(
        is_flagged("in_violation") & F.col("start_ts").isNotNull() & email.isNotNull()
    ).select(
        "row_id",
        email.alias("email"),
        week_start_of("start_ts").alias("week_start"),
        message.alias("message"),
    )


def run_violation_alerts(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    alerts_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Append alerts for every entry that arrived since the last run.

    The file sink records each committed batch, so an entry is alerted
    exactly once across restarts.
    """
    query = (
        violation_alerts(shift_stream(spark, landing_dir, schema, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(alerts_dir)
    )
    query.awaitTermination()


# ------------------------------------------------------------------ coverage


def weekly_coverage_updates(entries: DataFrame) -> DataFrame:
    """Running covered-day counts per (email, week) as a stateful aggregation.

    State holds, per person and week, the covered dates of the week as bits, the
    last covered date and the number of entries, so a late entry updates its own
    week whenever it arrives. Shifts that run past the week's Saturday all cover the
    Sunday after it, so the dates from there to the last one have no gap. No
    watermark is set: no arrival is too late to count.
    """
    keyed = entries.filter(F.col("start_ts").isNotNull()).select(
        email_key("email").alias("email"), week_start_of("start_ts").alias("week_start"), "start_ts", "end_ts"
    ).filter(F.col("email").isNotNull())
    in_week = F.bit_count(F.bit_or(covered_day_mask("week_start", 7)).bitwiseAND(F.lit(0b1111111)))
    past_saturday = F.greatest(F.max(F.datediff(F.to_date("end_ts"), "week_start")) - 6, F.lit(0))
    return keyed.groupBy("email", "week_start").agg(
        (in_week + past_saturday).cast("bigint").alias("days_worked"), F.count(F.lit(1)).alias("shifts")
    )


def run_weekly_coverage(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    table_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Fold newly arrived entries into the per-week coverage table.

    Each batch writes the rows it changed under its own batch folder, with
    an overwrite, so a replayed batch rewrites the same folder; readers take
    the latest batch per key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(table_dir, f"batch_id={batch_id}"))

    query = (
        weekly_coverage_updates(shift_stream(spark, landing_dir, schema, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_weekly_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current coverage per (email, week): the row of the latest batch that touched it."""
    updates = spark.read.parquet(table_dir)
    latest = F.max_by(F.struct("days_worked", "shifts"), F.col("batch_id"))
    return updates.groupBy("email", "week_start").agg(latest.alias("_v")).select(
        "email", "week_start", "_v.days_worked", "_v.shifts"
    )
