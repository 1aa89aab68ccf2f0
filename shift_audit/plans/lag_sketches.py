"""Quantiles of the logging delay over any period, from counts kept per program and week.

A sketch counts delays by steps that grow by a constant factor. Its error is
relative: a quantile is off by ``ERROR`` at most, whatever the period. Sketches of
weeks or programs are merged by adding their counts, so a stored sketch of a
multi-year log is some hundred rows per program and week and is never rebuilt.
"""

from __future__ import annotations

import math
import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_audit.functions.calendar import week_start_of
from shift_audit.functions.text import strip
from shift_audit.plans.analytics import MICROS_PER_HOUR, micros_between

# Largest relative error of a quantile.
ERROR = 0.02
GROWTH = (1 + ERROR) / (1 - ERROR)
SKETCHES = "lag_sketches"


def lag_sketches(shifts: DataFrame) -> DataFrame:
    """(program, week_start, step, shifts): delays from a shift's end to its logging, counted by step.

    The week is that of the end. Steps are numbered from 1 for a delay of a microsecond, with
    a minus for entries logged ahead, and 0 for no delay. Shifts without an end are left out.
    """
    lag = F.col("lag")
    number = F.ceil(F.log(F.abs(lag)) / math.log(GROWTH)) + 1
    return (
        shifts.filter("end_ts is not null and logged_ts is not null")
        .select(
            strip("program").alias("program"),
            week_start_of("end_ts").alias("week_start"),
            micros_between("end_ts", "logged_ts").alias("lag"),
        )
        .withColumn("step", F.when(lag == 0, 0).otherwise(F.signum(lag) * number).cast("int"))
        .groupBy("program", "week_start", "step")
        .agg(F.count("*").alias("shifts"))
    )


def store_lag_sketches(shifts: DataFrame, root: str) -> None:
    """Write the sketches of the weeks that ``shifts`` holds whole, replacing these weeks."""
    (
        lag_sketches(shifts)
        .hint("rebalance", "week_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .parquet(posixpath.join(root, SKETCHES))
    )


def read_lag_sketches(spark: SparkSession, root: str, first_week: date, last_week: date) -> DataFrame:
    """Stored sketches of the weeks from ``first_week`` through ``last_week``."""
    schema = "program string, step int, shifts long, week_start date"
    sketches = spark.read.schema(schema).parquet(posixpath.join(root, SKETCHES))
    return sketches.filter(F.col("week_start").between(F.lit(first_week), F.lit(last_week)))


def lag_quantile(sketches: DataFrame, keys: list[str], share: float) -> DataFrame:
    """``keys``, number of shifts and ``lag_hours``: the smallest delay that ``share`` of them do not exceed."""
    counts = sketches.groupBy(*keys, "step").agg(F.sum("shifts").alias("shifts"))
    group = Window.partitionBy(*keys)
    reached = F.sum("shifts").over(group.orderBy("step"))
    every = F.sum("shifts").over(group)
    middle = F.pow(F.lit(GROWTH), F.abs("step") - 1) * (2 / (GROWTH + 1))
    return (
        counts.withColumn("all_shifts", every)
        .withColumn("reached", reached)
        .filter(F.col("reached") >= F.ceil(F.col("all_shifts") * share))
        .groupBy(*keys, F.col("all_shifts").alias("shifts"))
        .agg(F.min("step").alias("step"))
        .select(*keys, "shifts", (F.signum(F.col("step").cast("double")) * middle / MICROS_PER_HOUR).alias("lag_hours"))
    )
