"""Consume-once snapshots of arriving export files.

Exports land in a folder, one file per workbook (its rows of cells). A
file stream with a checkpoint reads each file exactly once, even across
restarts, and keeps its rows under the run date stamped in the file name.
Source files are left where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shift_audit.session import FILES_PER_TRIGGER
from shift_audit.sources.exports import export_date

EXPORT_CELLS_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("file_name", StringType()),
        StructField("sheet_row", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


def snapshot_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return (
        spark.readStream.schema(EXPORT_CELLS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .select(
            export_date("file_name").alias("run_date"),
            "file_name",
            F.col("sheet_row").cast("int").alias("sheet_row"),
            "cells",
        )
    )


def run_snapshot(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    snapshot_dir: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Consume every file not yet consumed and append it under its run date.

    The file sink commits each micro-batch in its own log, so a restart
    after a failure neither repeats nor loses a file, and a run with no new
    files adds nothing.
    """
    query = (
        snapshot_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("run_date")
        .trigger(availableNow=True)
        .start(snapshot_dir)
    )
    query.awaitTermination()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return spark.read.parquet(snapshot_dir).select("run_date", "file_name", "sheet_row", "cells")
