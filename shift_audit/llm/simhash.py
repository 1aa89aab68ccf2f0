"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has one bit per hash bit that more than half of a document's
shingles set. Equal fingerprints are collapsed first. The distinct ones are
dealt into tiles of one population count each, and every pair of tiles whose
counts lie within the radius is compared in full: two fingerprints whose
counts differ by more cannot be within the radius. No bucket is capped and no
pair is missed. A tile pair returns only the links needed to keep its groups
connected, so thousands of near copies give thousands of links, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.llm.word_arrays import hash_ranges, split_words, text_slices
from shift_audit.operators.components import connected_components
from shift_audit.session import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
TILE_ROWS = 100_000
# Fingerprint pairs held at once while two tiles are compared.
_PAIRS_AT_ONCE = 1 << 20
_BYTE_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per run of hashes, from ``first[i]`` to ``first[i + 1]``, the bits set in over half of it."""
    size = np.diff(first)
    counts = np.zeros((len(size), 64), np.int64)
    full = np.flatnonzero(size)
    if not len(full):
        return np.zeros(len(size), np.uint64)
    # Eight counters share one integer, so runs are summed in pieces of 255.
    pieces = -(-size[full] // 255)
    owner = np.repeat(full, pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = first[owner] + 255 * piece
    head = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _BYTE_LANES
        sums = np.add.reduceat(lanes, start).view(np.uint8).reshape(-1, 8)
        counts[full, bit::8] = np.add.reduceat(sums, head, axis=0, dtype=np.int64)
    set_bits = (2 * counts > size[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        size = np.diff(words.first)
        shingles = np.where(size > 0, np.maximum(size - shingle_words + 1, 1), 0)
        first = np.r_[0, np.cumsum(shingles)]
        at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
        last = np.minimum(at + shingle_words, np.repeat(words.first[1:], shingles)) - 1
        hashes = hash_ranges(words.data, words.start[at], words.end[last])
        bits = _majority_bits(hashes, first)
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"]
        )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the 64 bits as a signed long.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle; a null, empty or blank text
    has fingerprint zero.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, fingerprint long"
    )


def _connecting_pairs(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> Iterator[tuple[int, int]]:
    """Index pairs within the radius that connect what all such pairs connect.

    ``b`` is None when a tile meets itself.
    """
    same = b is None
    b = a if same else b
    group = np.arange(len(b))
    low_a, low_b = (np.bitwise_count(x & np.uint64(0xFFFFFFFF)).astype(np.int64) for x in (a, b))
    high_a, high_b = (np.bitwise_count(x >> np.uint64(32)).astype(np.int64) for x in (a, b))
    for low, high in np.unique(np.c_[low_a, high_a], axis=0):
        rows = np.flatnonzero((low_a == low) & (high_a == high))
        near = np.flatnonzero(np.abs(low_b - low) + np.abs(high_b - high) <= max_bits)
        step = max(1, _PAIRS_AT_ONCE // max(1, len(near)))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            hit_a, hit_b = np.nonzero(np.bitwise_count(a[part, None] ^ b[None, near]) <= max_bits)
            hit_a, hit_b = part[hit_a], near[hit_b]
            if same:
                later = hit_b > hit_a
                hit_a, hit_b = hit_a[later], hit_b[later]
            cuts = np.flatnonzero(np.diff(hit_a)) + 1
            for i, partners in zip(hit_a[np.r_[0, cuts]] if len(hit_a) else (), np.split(hit_b, cuts)):
                groups, one_of = np.unique(group[partners], return_index=True)
                if same:
                    own = group[i]
                    one_of = one_of[groups != own]
                    groups = np.append(groups[groups != own], own)
                for j in partners[one_of]:
                    yield int(i), int(j)
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]


def _compare_tiles(table: pa.Table, max_bits: int) -> pa.Table:
    """Links between the documents of one tile pair."""
    ids = table["first_id"].to_numpy()
    bits = table["fingerprint"].to_numpy().view(np.uint64)
    side = table["side"].to_numpy()
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    if table["itself"][0].as_py():
        links = [(ids[a[i]], ids[a[j]]) for i, j in _connecting_pairs(bits[a], None, max_bits)]
    else:
        links = [(ids[a[i]], ids[b[j]]) for i, j in _connecting_pairs(bits[a], bits[b], max_bits)]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_bits`` bits.

    ``distinct`` has one row (fingerprint, first_id) per fingerprint. The
    number of tiles per population count, 65 numbers at most, is all that
    reaches the driver.
    """
    ones = F.bit_count("fingerprint").cast("int")
    sizes = {r["ones"]: r["count"] for r in distinct.groupBy(ones.alias("ones")).count().collect()}
    tiles = [(p, k) for p in sorted(sizes) for k in range(-(-sizes[p] // tile_rows))]
    pairs = [
        (side, tile[0], tile[1], number, i == j)
        for number, (i, j) in enumerate(
            (i, j)
            for i in range(len(tiles))
            for j in range(i, len(tiles))
            if tiles[j][0] - tiles[i][0] <= max_bits
        )
        for side, tile in ((0, tiles[i]), (1, tiles[j]))
        if side == 0 or i != j
    ]
    spark = distinct.sparkSession
    plan = spark.createDataFrame(pairs, "side int, ones int, tile int, pair int, itself boolean")
    parts = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, -(-n // tile_rows))]) if sizes else None
    if parts is None:
        return spark.createDataFrame([], "a long, b long")
    placed = distinct.withColumn("ones", ones).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), parts[F.col("ones")]).cast("int")
    )
    return (
        placed.join(plan, ["ones", "tile"])
        .select("pair", "itself", "side", "fingerprint", "first_id")
        .groupBy("pair")
        .applyInArrow(lambda tiles: _compare_tiles(tiles, max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """One row per document: doc_id, fingerprint and the smallest doc_id of its group.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and a group is everything reachable through links.
    Texts without a word share fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they occur. A row with a null doc_id
    is returned too, and links other documents, but names no group unless
    nothing else is in it. An empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.filter("first_id is not null"), max_bits, tile_rows))
    named = distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(saved(named, "fingerprint-groups"), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """Rows of ``docs`` without the near copies of a document with a smaller doc_id.

    Rows whose doc_id is null are kept.
    """
    groups = near_duplicates(docs, **settings)
    copies = saved(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
