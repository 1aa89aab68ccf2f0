"""Even out a sharded table over a new number of shards, moving as few bytes as possible.

The table lies in folders ``shard=0``, ``shard=1`` and so on. Old shard sizes and new
capacities form a transport problem, solved as a minimum-cost flow in which a byte
that stays in its shard costs nothing. The flow is carried out in blocks: the rows
of a shard with about the same size and the same hash bits. Large rows come first
and stay, so that the cuts between transfers fall among the smallest rows. Only
shards that give or take rows are written again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_audit.session import saved

# Bytes that a row takes beside its text.
ROW_BYTES = 16
# Blocks into which the rows of one shard and power-of-two size are dealt.
HASH_BLOCKS = 4096


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text, null counting as empty, and the bytes beside it."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + ROW_BYTES


def _block(size: Column) -> Column:
    magnitude = F.length(F.bin(size))
    return (64 - magnitude) * HASH_BLOCKS + F.pmod(F.xxhash64("doc_id"), F.lit(HASH_BLOCKS)).cast("int")


def capacities(sizes: Sequence[int], shards: int, slack: float) -> list[int]:
    """Bytes that each new shard takes: equal shares, but shards near theirs keep their size.

    A shard is near when it is off by ``slack`` of an equal share at most. If the others
    could not come as near, all shards take equal shares.
    """
    total, near = sum(sizes), slack * sum(sizes) / shards
    kept = {i: s for i, s in enumerate(sizes[:shards]) if abs(s - total / shards) <= near}
    others = shards - len(kept)
    rest = total - sum(kept.values())
    if (others == 0 and rest) or (others and abs(rest / others - total / shards) > near):
        kept, others, rest = {}, shards, total
    shares = iter([rest // others + (k < rest % others) for k in range(others)] if others else [])
    return [kept[i] if i in kept else next(shares) for i in range(shards)]


def cheapest_flow(supply: Sequence[int], demand: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard at the least total cost.

    Sends bytes along the cheapest open path until none are left; a path may take
    back bytes sent before. ``supply`` and ``demand`` have the same sum.
    """
    left, room = np.array(supply, dtype=np.int64), np.array(demand, dtype=np.int64)
    flow = np.zeros(cost.shape, dtype=np.int64)
    while left.any():
        to_old, from_new = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        to_new, from_old = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:
            there = to_old[:, None] + cost
            shorter = there.min(axis=0) < to_new
            if not shorter.any():
                break
            to_new[shorter], from_old[shorter] = there.min(axis=0)[shorter], there.argmin(axis=0)[shorter]
            back = np.where(flow > 0, to_new - cost, np.inf)
            shorter = back.min(axis=1) < to_old
            to_old[shorter], from_new[shorter] = back.min(axis=1)[shorter], back.argmin(axis=1)[shorter]
        last = new = int(np.where(room > 0, to_new, np.inf).argmin())
        path = []
        while new >= 0:
            path.append((int(from_old[new]), new))
            new = int(from_new[path[-1][0]])
        taken_back = [(path[k][0], path[k + 1][1]) for k in range(len(path) - 1)]
        amount = min([left[path[-1][0]], room[last], *(flow[edge] for edge in taken_back)])
        for edge in path:
            flow[edge] += amount
        for edge in taken_back:
            flow[edge] -= amount
        left[path[-1][0]] -= amount
        room[last] -= amount
    return flow


def reshard(
    spark: SparkSession, source: str, target: str, schema: StructType, shards: int, slack: float = 0.01
) -> DataFrame:
    """Spread the table in ``source`` over ``shards`` shards of near-equal bytes, and read it.

    ``source`` is a Parquet folder partitioned by ``shard``, whose rows have the columns
    of ``schema``, ``doc_id``, ``text`` and ``shard`` among them. Shards that change are written below ``target``, which
    must not exist; the others stay where they are. ``<target>/layout`` lists the
    folder of every shard for ``read_shards``, so ``source`` remains as it was.

    A null text counts as empty; all columns are kept. Rows that repeat a doc_id
    stay together, as do those with a null one. A single text longer than a shard's
    share leaves its shard too large. An empty table gives empty shards.
    """
    docs = spark.read.schema(schema).parquet(source)
    size = row_size()
    keyed = docs.select(F.struct("*").alias("doc"), "shard", size.alias("size"), _block(size).alias("block"))
    blocks = saved(keyed.groupBy("shard", "block").agg(F.sum("size").alias("bytes")), "shard-blocks")
    known = {r["shard"]: r["bytes"] for r in blocks.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    sizes = [known.get(k, 0) for k in range(max(known, default=-1) + 1)]
    cost = 1.0 - np.eye(len(sizes), shards)
    flow = cheapest_flow(sizes, capacities(sizes, shards, slack), cost)

    parts = []
    for old, row in enumerate(flow):
        end = 0
        for new in sorted(np.flatnonzero(row).tolist(), key=lambda k: (k != old, k)):
            parts.append((old, int(end), int(end + row[new]), new))
            end += row[new]
    middle = F.sum("bytes").over(Window.partitionBy("shard").orderBy("block")) - F.col("bytes") / 2
    # One row for each transfer; there are fewer than old and new shards together.
    parts_table = spark.createDataFrame(parts, "shard int, start long, end long, new_shard int")
    transfers = (
        blocks.withColumn("middle", middle)
        .join(F.broadcast(parts_table), "shard")
        .filter("start <= middle and middle < end")
        .groupBy("shard", "new_shard")
        .agg(F.min("block").alias("first_block"), F.max("block").alias("last_block"))
        .collect()
    )
    moved = [t for t in transfers if t["shard"] != t["new_shard"]]
    changed = {t["shard"] for t in moved} | {t["new_shard"] for t in moved}
    transfer_table = spark.createDataFrame(
        transfers, "shard int, new_shard int, first_block int, last_block int"
    )
    placed = keyed.join(F.broadcast(transfer_table), "shard").filter(
        F.col("block").between(F.col("first_block"), F.col("last_block")) & F.col("new_shard").isin(*changed)
    )
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    placed.select(*columns, F.col("new_shard").alias("shard")).write.partitionBy("shard").parquet(
        posixpath.join(target, "data")
    )
    layout = [(k, posixpath.join(target, "data") if k in changed else source) for k in range(shards)]
    spark.createDataFrame(layout, "shard int, folder string").coalesce(1).write.parquet(posixpath.join(target, "layout"))
    return read_shards(spark, target, schema)


def read_shards(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows of a table that ``reshard`` laid out, each with its shard."""
    folders: dict[str, list[int]] = {}
    for row in spark.read.parquet(posixpath.join(target, "layout")).collect():
        folders.setdefault(row["folder"], []).append(row["shard"])
    tables = [
        spark.read.schema(schema).parquet(folder).filter(F.col("shard").isin(shards))
        for folder, shards in folders.items()
    ]
    table = tables[0]
    for other in tables[1:]:
        table = table.unionByName(other)
    return table


def shard_index(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; slots count from 0 within a shard.

    Rows are numbered within blocks, whose counts give each block's first slot, so no
    task sorts a whole shard.
    """
    size = row_size()
    rows = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        _block(size).alias("block"),
    )
    rows = saved(rows, "shard-rows")
    in_order = Window.partitionBy("shard").orderBy("block")
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    starts = blocks.select("shard", "block", (F.sum("rows").over(in_order) - F.col("rows")).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("number", number).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot")
    )
