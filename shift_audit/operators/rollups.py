"""Small aggregates shared by reports: per-program counts and text summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text shown for a report row without a program.
NO_PROGRAM = "(none)"


def summary_line(program: str = "program", count: str = "count"):
    return F.concat(
        F.coalesce(F.col(program), F.lit(NO_PROGRAM)),
        F.lit(" → "),
        F.col(count).cast("string"),
        F.lit(" trainees"),
    )


def report_summary(report: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``<program> → <n> trainees`` lines per group of ``keys``, newline-joined.

    Lines follow program text in code-point order with the null program
    last. Counts are report rows, so rows fanned out by a contact join count
    each time. Without keys the result is exactly one row, and an empty
    report gives the empty string.
    """
    counts = report.groupBy(*keys, "program").agg(F.count(F.lit(1)).alias("count"))
    entry = F.struct(
        F.col("program").isNull().alias("_last"),
        F.col("program").alias("_program"),
        summary_line().alias("_line"),
    )
    lines = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_line"])
    return counts.groupBy(*keys).agg(F.array_join(lines, "\n").alias("full_summary"))
