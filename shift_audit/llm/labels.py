"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of documents no model learns from: crc32 of the id as text, modulo 5, is 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(labelled: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, all if it has fewer, the same on every run.

    Rows are chosen by a hash of their doc_id. One count per label reaches the driver.
    """
    counts = labelled.groupBy(label).count().collect()
    share = F.lit(0)
    for row in counts:
        cut = min(1 << 30, (rows_per_label << 30) // row["count"])
        share = F.when(F.col(label) == row[label], cut).otherwise(share)
    return labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share)
