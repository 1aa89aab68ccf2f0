"""Passages that documents share, found by MinHash over short paragraphs.

Shared passages seldom fill a paragraph of the layout, so texts are cut at
sentence ends, and far from these at the least word hashes, into small paragraphs
whose limits depend on the words around them only: a passage is cut alike
wherever it stands. Paragraphs with the same
words are collapsed first. The distinct ones are banded by MinHash, those that
collide are compared by the exact Jaccard similarity of their five-word
shingles, and components of similar ones are the clusters that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.llm.word_arrays import Words, hash_ranges, split_words, spread, text_slices
from shift_audit.operators.components import connected_components
from shift_audit.session import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bands of one MinHash each find a pair at similarity 0.8 with probability 1 - 0.2 ** 4 = 0.998.
BANDS = 4
# Contents of one band that are compared in one block.
TILE_ROWS = 2_000
# Bits of the filter of contents to compare: some for each content, and at most 64 MB in all.
# A fuller filter lets more shingles through that are not needed, and loses none.
FILTER_BITS = 32
MOST_FILTER_BITS = 1 << 29
# Repeated paragraphs in a row are reported from this many words on.
LEAST_WORDS = 20
# Where no sentence ends within STOP_WORDS words, text is cut after each word whose hash is
# the least within LEAST_WITHIN words to both sides, about every seventh.
STOP_WORDS = 8
LEAST_WITHIN = 3


def _paragraphs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph, and one more at the end; and the text that each belongs to."""
    last = words.data[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
    stop = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    least = ~stop
    for k in range(1, STOP_WORDS + 1):
        together = text[k:] == text[:-k]
        least[k:] &= ~(together & stop[:-k])
        least[:-k] &= ~(together & stop[k:])
        if k <= LEAST_WITHIN:
            least[k:] &= ~together | (hashes[k:] < hashes[:-k])
            least[:-k] &= ~together | (hashes[:-k] <= hashes[k:])
    begins = np.zeros(len(hashes) + 1, bool)
    begins[1:] = stop | least
    begins[words.first] = True
    at = np.flatnonzero(begins)
    # A sentence shorter than a shingle belongs to the one before it.
    short = np.append(np.diff(at) < SHINGLE_WORDS, False)
    short[np.isin(at, words.first)] = False
    at = at[~short]
    return at, np.searchsorted(words.first, at[:-1], "right") - 1


def _shingles(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of the paragraphs, and where each paragraph's begin."""

    def mixed(words: Iterator[np.ndarray], size: int) -> np.ndarray:
        total = np.zeros(size, np.uint64)
        with np.errstate(over="ignore"):
            for word in words:
                total = (total ^ word) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        return total

    padded = np.append(hashes, np.ones(SHINGLE_WORDS, np.uint64))
    everywhere = mixed((padded[k : k + len(hashes)] for k in range(SHINGLE_WORDS)), len(hashes))
    count = np.maximum(end - start - SHINGLE_WORDS + 1, 1)
    found, at = everywhere[spread(start, count)], np.cumsum(count) - count
    # Paragraphs shorter than a shingle have one, which ends with them.
    short = np.flatnonzero(end - start < SHINGLE_WORDS)
    first, last = start[short], end[short]
    inside = (np.where(first + k < last, padded[first + k], np.uint64(1)) for k in range(SHINGLE_WORDS))
    found[at[short]] = mixed(inside, len(short))
    return found, at


def _paragraph_batches(batches: Iterator[pa.RecordBatch], bands: int, similarity: float) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(5).integers(1, 2**63, bands, np.uint64) | np.uint64(1)
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        if not len(words.start):
            continue
        hashes = hash_ranges(words.data, words.start, words.end)
        first, text = _paragraphs(words, hashes)
        shingles, at = _shingles(hashes, first[:-1], first[1:])
        with np.errstate(over="ignore"):
            least = np.stack([np.minimum.reduceat(shingles * f, at).view(np.int64) for f in factors], axis=1)
        # So few shingles are similar to the very same ones only, which meet in every band: one will do.
        count = np.diff(np.append(at, len(shingles)))
        used = np.ones(least.shape, bool)
        used[(count <= 3) & (count < similarity * (count + 1)), 1:] = False
        ends = np.append(0, np.cumsum(used.sum(axis=1)))
        own = hash_ranges(words.data, words.start[first[:-1]], words.end[first[1:] - 1]).view(np.int64)
        columns = {
            "doc_id": batch.column("doc_id").take(pa.array(text)),
            "paragraph": pa.array(np.arange(len(text)) - np.searchsorted(text, text), pa.int32()),
            "first_word": pa.array(first[:-1] - words.first[text], pa.int32()),
            "n_words": pa.array(np.diff(first), pa.int32()),
            "content": pa.array(own),
            "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(least[used])),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def _content_filter(contents: DataFrame) -> np.ndarray:
    """Bitmap of distinct contents: each sets the bit of its remainder by the number of bits."""
    bits = min(max(1 << (FILTER_BITS * contents.count()).bit_length(), 1 << 15), MOST_FILTER_BITS)
    place = F.pmod("content", F.lit(bits)) + 1
    buckets = contents.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
    )
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for bucket, part in buckets.toLocalIterator():
        bitmap[bucket - 1] = np.frombuffer(part, np.uint8)
    return bitmap.ravel()


def _shingle_batches(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of the paragraphs whose content passes the filter."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        if not len(words.start):
            continue
        hashes = hash_ranges(words.data, words.start, words.end)
        first, _ = _paragraphs(words, hashes)
        own = hash_ranges(words.data, words.start[first[:-1]], words.end[first[1:] - 1]).view(np.int64)
        place = own & (8 * len(wanted) - 1)
        asked = np.flatnonzero(wanted[place >> 3] >> (place & 7) & 1)
        if not len(asked):
            continue
        own, at = np.unique(own[asked], return_index=True)
        at = asked[at]
        found, begins = _shingles(hashes, first[at], first[at + 1])
        found = found.view(np.int64)
        owner = np.repeat(np.arange(len(own)), np.diff(np.append(begins, len(found))))
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))
        ends = np.cumsum(np.bincount(owner[new], minlength=len(own)))
        sets = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found[new]))
        yield pa.record_batch([pa.array(own), sets], ["content", "shingles"])


def _similar_rows(
    group: np.ndarray, shingles: np.ndarray, first: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that connect what all similar pairs within a group connect.

    ``group`` is sorted; row ``i`` has the distinct shingles ``first[i]`` to ``first[i + 1]``.
    Each step takes one row of every group, one that is linked already if there is any, and
    compares it with all rows that are not linked yet. So a row is left out of a
    comparison only if it is known to be in the same component, or in one that is complete.
    """
    size = np.diff(first)
    _, codes = np.unique(shingles, return_inverse=True)
    groups = np.cumsum(np.append(False, group[1:] != group[:-1]))
    linked = np.zeros(len(group), bool)
    live = np.arange(len(group))
    while len(live):
        live = live[np.argsort(2 * groups[live] + ~linked[live], kind="stable")]
        head = np.append(True, groups[live[1:]] != groups[live[:-1]])
        taken = live[head]
        rest = ~head & ~linked[live]
        other, one = live[rest], taken[np.cumsum(head) - 1][rest]
        if not len(other):
            return
        # Groups may share shingles, so each is compared by sorted pairs of group and shingle.
        keys = np.sort(np.repeat(groups[taken], size[taken]) * len(codes) + codes[spread(first[taken], size[taken])])
        asked = np.repeat(groups[other], size[other]) * len(codes) + codes[spread(first[other], size[other])]
        same = keys[np.minimum(np.searchsorted(keys, asked), len(keys) - 1)] == asked
        common = np.add.reduceat(same.astype(np.int64), np.cumsum(size[other]) - size[other])
        near = common >= similarity * (size[one] + size[other] - common)
        linked[other[near]] = True
        yield one[near], other[near]
        waiting = np.bincount(groups[other[~near]], minlength=groups[-1] + 1) > 0
        live = live[~head]
        live = live[waiting[groups[live]]]


def _link_batches(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links within each ``tile``; rows arrive sorted by it, and a tile may span batches."""

    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            content = rows["content"].to_numpy()
            sets = rows["shingles"].combine_chunks()
            first = np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
            for a, b in _similar_rows(rows["tile"].to_numpy(), sets.flatten().to_numpy(), first, similarity):
                yield pa.record_batch([pa.array(content[a]), pa.array(content[b])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        last = int(np.searchsorted(tile, tile[-1]))
        if last or (held and held[-1].column("tile")[-1].as_py() != tile[0]):
            yield from links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from links(pa.Table.from_batches(held))


def paragraphs(docs: DataFrame, bands: int = BANDS, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, paragraph, first_word, n_words, content hash and MinHash bands of every paragraph.

    Those with three shingles or fewer have one band if no other set is ``similarity`` like theirs.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_paragraph_batches, bands=bands, similarity=similarity),
        "doc_id long, paragraph int, first_word int, n_words int, content long, bands array<long>",
    )


def similar_contents(
    docs: DataFrame, parts: DataFrame, similarity: float = SIMILARITY, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Links (a, b) that connect all paragraph contents which share a band and are similar enough.

    All contents of a band are compared with each other. A band of more than
    ``tile_rows`` is dealt into blocks, and every two blocks meet in a tile of their
    own, so that its pairs are spread over tasks. Bands with the same contents
    are compared once.
    """
    in_band = Window.partitionBy("least")
    # Most band values belong to one content and go no further than their first shuffle.
    members = saved(
        parts.select("content", F.explode("bands").alias("least"))
        .withColumn("lowest", F.min("content").over(in_band))
        .withColumn("highest", F.max("content").over(in_band))
        .filter("lowest != highest")
        .select("content", "least")
        .distinct(),
        "band-members",
    )
    crowds = (
        members.groupBy("least")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("contents"))
        .groupBy("n", "contents")
        .agg(F.min("least").alias("least"))
        .select("least", F.ceil(F.col("n") / tile_rows).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    tiles = saved(
        members.join(crowds, "least")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("content", F.xxhash64("least", F.least("block", "other"), F.greatest("block", "other")).alias("tile")),
        "band-tiles",
    )
    wanted = _content_filter(tiles.select("content").distinct())
    shingles = saved(
        docs.select(F.col("text").cast("string"))
        .mapInArrow(partial(_shingle_batches, wanted=wanted), "content long, shingles array<long>")
        .dropDuplicates(["content"]),
        "paragraph-shingles",
    )
    return (
        tiles.join(shingles, "content")
        .select("tile", "content", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_batches, similarity=similarity), "a long, b long")
    )


def shared_passages(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per passage that occurs in more than one place, for each of its places.

    Columns: doc_id, first_word, n_words, source_id (the smallest doc_id that has
    any of its paragraphs) and kept, true where the passage stands for the first
    time and stays. Each paragraph stays at its first place, by doc_id and then
    by its place in the text, and goes everywhere else. Repeated paragraphs in a row
    are reported from ``least_words`` words on, so that stock phrases and licence
    lines are left alone; neighbours with the same decision form one passage.
    Null, empty and blank texts and rows with a null doc_id have no passages. Rows
    that repeat a doc_id count as one document. Other columns are not read.
    """
    docs = docs.filter("doc_id is not null and text is not null")
    parts = saved(paragraphs(docs, bands, similarity), "paragraphs")
    clusters = connected_components(similar_contents(docs, parts, similarity)).withColumnRenamed("node", "content")
    place = F.struct("doc_id", "paragraph")
    alike = Window.partitionBy("component")
    in_doc = Window.partitionBy("doc_id").orderBy("paragraph")
    alike_in_doc = Window.partitionBy("doc_id", "kept").orderBy("paragraph")
    return (
        parts.select("doc_id", "paragraph", "first_word", "n_words", "content")
        .join(clusters, "content", "left")
        .withColumn("component", F.coalesce("component", "content"))
        .withColumn("source", F.min(place).over(alike))
        .withColumn("last", F.max(place).over(alike))
        # A row that stands twice in the table has its paragraphs in one place only.
        .filter("source != last")
        .drop("component", "last")
        .repartition("doc_id")
        .distinct()
        .withColumn("kept", place == F.col("source"))
        .withColumn("row", F.col("paragraph") - F.row_number().over(in_doc))
        .withColumn("row_words", F.sum("n_words").over(Window.partitionBy("doc_id", "row")))
        .filter(F.col("row_words") >= least_words)
        .withColumn("passage", F.col("paragraph") - F.row_number().over(alike_in_doc))
        .groupBy("doc_id", "kept", "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            F.sum("n_words").alias("n_words"),
            F.min("source.doc_id").alias("source_id"),
        )
        .select("doc_id", "first_word", "n_words", "source_id", "kept")
    )
