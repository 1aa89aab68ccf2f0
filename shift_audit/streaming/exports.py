"""Shift export workbooks ingested as they land, as a restartable stream.

Each landed file holds the cells of one workbook, so a file's rows arrive
in one batch and the whole-file checks (header width, repeated headers)
apply unchanged. Accepted rows are appended to the shift table, rejected
files to a quarantine table; the checkpoint records consumed files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_audit.session import FILES_PER_TRIGGER
from shift_audit.sources.exports import export_date, ingest_exports, rejected_files
from shift_audit.sources.snapshot import EXPORT_CELLS_SCHEMA

# Columns of the streamed shift table.
STREAMED_SHIFT_COLUMNS = (
    "file_name",
    "sheet_row",
    "email",
    "person",
    "program",
    "work_type",
    "start_ts",
    "end_ts",
    "in_violation",
    "rules_violated",
)


def run_export_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Ingest every landed shift export not yet consumed."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        hours = batch.filter(F.col("file_name").startswith("hours_"))
        typed = ingest_exports(hours, "hours").select(*STREAMED_SHIFT_COLUMNS)
        # Folders keyed by file: a replayed batch rewrites its own files only.
        (
            typed.withColumn("export_date", export_date("file_name"))
            .withColumn("source_file", F.col("file_name"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_date", "source_file")
            .parquet(posixpath.join(out_dir, "shifts"))
        )
        rejected = rejected_files(hours).withColumn("batch_id", F.lit(batch_id))
        rejected.write.mode("overwrite").parquet(
            posixpath.join(out_dir, "quarantine", f"batch_id={batch_id}")
        )

    query = (
        spark.readStream.schema(EXPORT_CELLS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_streamed_shifts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_dir, "shifts")).select(*STREAMED_SHIFT_COLUMNS)
