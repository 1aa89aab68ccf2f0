"""Shift entries of one trainee whose times overlap.

Two entries of the same email overlap when each starts before the other
ends; touching ends do not overlap and exact repeats do. For every entry
with at least one overlap we report how many other entries overlap it and
the longest single overlap.

No pairs are enumerated. Exact repeats are first collapsed into one
interval with a copy count, so a shift submitted millions of times is one
row from then on (Spark counts the copies map-side before shuffling).
Time is cut into blocks (a day by default) and every interval joins each
block it touches. A pair is counted once, in the block holding the later of
the two starts, where the later interval is that block's own and the
earlier one is present because it reaches into the block. Inside a block,
copy-weighted counts follow from ranks in sorted arrays, and the longest
overlap from a prefix maximum, a monotonic stack and a range-maximum table,
in O(m log m) for m intervals.

Blocks are streamed: the intervals are shuffled by (email, block) and
sorted, and each task walks its Arrow batches keeping only the block in
progress, so a task's memory is bounded by one block, not by its share of
the log. A trainee who logs a large share of all rows is spread over many
(email, block) groups.
"""

from __future__ import annotations

import bisect
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.calendar import wall_micros
from shift_audit.functions.text import email_key
from shift_audit.operators.joins import salted_join

# Tasks run the per-block code below; shipping it by value means executors
# need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS_PER_HOUR = 3_600_000_000
BLOCK_SCHEMA = "email string, s long, e long, copies long, overlaps long, longest long"


def _range_max_table(values: np.ndarray) -> list[np.ndarray]:
    table = [values]
    width = 1
    while width * 2 <= len(values):
        prev = table[-1]
        table.append(np.maximum(prev[:-width], prev[width:]))
        width *= 2
    return table


def _range_max(table: list[np.ndarray], lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Maximum of values[lo:hi] per query; -1 for empty ranges."""
    out = np.full(len(lo), -1, dtype=np.int64)
    size = hi - lo
    ok = size > 0
    if not ok.any():
        return out
    level = np.zeros(len(lo), dtype=np.int64)
    level[ok] = np.floor(np.log2(size[ok])).astype(np.int64)
    for k in np.unique(level[ok]):
        sel = ok & (level == k)
        row = table[k]
        out[sel] = np.maximum(row[lo[sel]], row[hi[sel] - (1 << k)])
    return out


def block_overlaps(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Copy-weighted overlap counts and longest overlap (microseconds) per (email, block).

    ``rows`` holds distinct intervals (email, s, e) with their ``copies``
    and may span many blocks; all searches are confined to a block by keys
    of the form ``group * span + local time``, where local times are clamped
    to the block (clamping keeps every comparison the algorithm makes
    unchanged, since a block's own starts lie inside it). Overlaps between
    copies of one interval are left to the caller.
    """
    if rows.empty:
        empty = {c: pd.Series([], dtype="int64") for c in ("s", "e", "copies", "overlaps", "longest")}
        return pd.DataFrame({"email": pd.Series([], dtype="object"), **empty})
    gid = rows.groupby(["email", "block"], sort=False).ngroup().to_numpy(np.int64)
    order = np.lexsort((rows["e"].to_numpy(), rows["s"].to_numpy(), gid))
    gid = gid[order]
    emails = rows["email"].to_numpy()[order]
    s = rows["s"].to_numpy(np.int64)[order]
    e = rows["e"].to_numpy(np.int64)[order]
    w = rows["copies"].to_numpy(np.int64)[order]
    owned = rows["owned"].to_numpy(bool)[order]
    base = rows["block"].to_numpy(np.int64)[order] * width
    n = len(s)
    idx = np.arange(n)
    group_end = np.searchsorted(gid, gid, side="right")
    span = width + 3
    ks = gid * span + np.clip(s - base, -1, width + 1) + 1
    ke = gid * span + np.clip(e - base, -1, width + 1) + 1
    weight_before = np.concatenate(([0], np.cumsum(w)))

    # The interval is the later one of a pair: partners are all earlier
    # members of the block that have not ended by its start.
    by_end = np.argsort(ke, kind="stable")
    weight_ended = np.concatenate(([0], np.cumsum(w[by_end])))
    ended = weight_ended[np.searchsorted(ke[by_end], ks, side="right")]
    count_b = np.where(owned, weight_before[idx] - ended, 0)
    group_start = np.searchsorted(gid, gid, side="left")
    prefix_end = pd.Series(e).groupby(gid).cummax().to_numpy()
    prefix_end = np.where(idx == group_start, np.iinfo(np.int64).min, np.roll(prefix_end, 1))
    longest_b = np.where(owned & (prefix_end > s), np.minimum(e, prefix_end) - s, -1)

    # The interval is the earlier one: partners are the block's own later
    # intervals that start before it ends.
    hi = np.searchsorted(ks, ke, side="left")
    owned_before = np.concatenate(([0], np.cumsum(np.where(owned, w, 0))))
    count_a = owned_before[hi] - owned_before[idx + 1]

    # Nearest own later interval ending at or after this one's end, found
    # with a monotonic stack that restarts at every group.
    nearest = group_end.copy()
    stack_pos: list[int] = []
    stack_neg_end: list[int] = []
    current = -1
    for i in range(n - 1, -1, -1):
        if gid[i] != current:
            current = gid[i]
            stack_pos.clear()
            stack_neg_end.clear()
        k = bisect.bisect_right(stack_neg_end, -e[i])
        if k > 0:
            nearest[i] = stack_pos[k - 1]
        if owned[i]:
            while stack_neg_end and -stack_neg_end[-1] <= e[i]:
                stack_neg_end.pop()
                stack_pos.pop()
            stack_pos.append(i)
            stack_neg_end.append(-e[i])
    has_cover = nearest < hi
    safe = np.minimum(nearest, n - 1)
    longest_cover = np.where(has_cover, e - s[safe], -1)
    # Own intervals between this one and that nearest one end earlier: they
    # lie inside this interval, so their whole length overlaps.
    lengths = np.where(owned, e - s, -1)
    inside = _range_max(_range_max_table(lengths), idx + 1, np.minimum(nearest, hi))
    longest = np.maximum(np.maximum(longest_b, longest_cover), inside)
    return pd.DataFrame(
        {"email": emails, "s": s, "e": e, "copies": w, "overlaps": count_a + count_b, "longest": longest}
    )


def stream_blocks(batches, width: int):
    """Run ``block_overlaps`` over Arrow batches sorted by (email, block).

    A block may continue in the next batch, so the rows of the last block
    seen are held back until a batch starts another block. Only whole
    blocks are handed on, and at most one block is held at a time.
    """
    held: list[pd.DataFrame] = []
    held_key = None
    for pdf in batches:
        if pdf.empty:
            continue
        last_key = (pdf["email"].iat[-1], pdf["block"].iat[-1])
        tail = ((pdf["email"] == last_key[0]) & (pdf["block"] == last_key[1])).to_numpy()
        if tail.all():
            if held and held_key != last_key:
                yield block_overlaps(pd.concat(held, ignore_index=True), width)
                held = []
            held.append(pdf)
            held_key = last_key
            continue
        yield block_overlaps(pd.concat(held + [pdf[~tail]], ignore_index=True), width)
        held, held_key = [pdf[tail]], last_key
    if held:
        yield block_overlaps(pd.concat(held, ignore_index=True), width)


def overlapping_shifts(shifts: DataFrame, block_hours: int = 24, partitions: int | None = None) -> DataFrame:
    """(row_id, email, overlaps, overlap_seconds) for entries overlapping another entry.

    Blocks without a start of their own are skipped: no pair is counted
    there, and an end typed years late would otherwise touch thousands of
    them. ``partitions`` fixes the number of block partitions; by default
    the shuffle partition count applies and adaptive execution may merge
    small ones.
    """
    width = block_hours * MICROS_PER_HOUR
    s_us = wall_micros("start_ts")
    e_us = wall_micros("end_ts")
    entries = (
        shifts.select("row_id", email_key("email").alias("email"), s_us.alias("s"), e_us.alias("e"))
        .filter(F.col("email").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
        .filter(F.col("e") > F.col("s"))
    )
    intervals = entries.groupBy("email", "s", "e").agg(F.count(F.lit(1)).alias("copies"))
    own_block = F.floor(F.col("s") / F.lit(width))
    last_block = F.floor((F.col("e") - F.lit(1)) / F.lit(width))
    starts = intervals.select("email", own_block.alias("block")).distinct()
    members = (
        intervals.select(
            "email", "s", "e", "copies", F.explode(F.sequence(own_block, last_block)).alias("block")
        )
        .join(starts, ["email", "block"], "left_semi")
        .withColumn("owned", F.col("block") == own_block)
    )
    keyed = (
        members.repartition(partitions, "email", "block")
        if partitions
        else members.repartition("email", "block")
    )
    per_block = keyed.sortWithinPartitions("email", "block").mapInPandas(
        lambda batches: stream_blocks(batches, width), BLOCK_SCHEMA
    )
    # Copies of one interval overlap each other over its whole length.
    totals = (
        per_block.groupBy("email", "s", "e")
        .agg(
            F.sum("overlaps").alias("overlaps"),
            F.max("longest").alias("longest"),
            F.max("copies").alias("copies"),
        )
        .select(
            "email",
            "s",
            "e",
            (F.col("overlaps") + F.col("copies") - 1).alias("overlaps"),
            F.when(F.col("copies") > 1, F.greatest("longest", F.col("e") - F.col("s")))
            .otherwise(F.col("longest"))
            .alias("longest"),
        )
        .filter(F.col("overlaps") > 0)
    )
    return salted_join(entries, totals, ["email", "s", "e"], "row_id").select(
        "row_id",
        "email",
        F.col("overlaps").cast("bigint").alias("overlaps"),
        F.floor(F.col("longest") / F.lit(1_000_000)).cast("bigint").alias("overlap_seconds"),
    )
