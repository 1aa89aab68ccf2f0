"""Benchmark passages inside documents, small edits included.

Edit distance between a benchmark item and every stretch of every document
cannot be computed directly. A CGK random walk maps word sequences to longer
ones in which a few edits become a few differing places: it copies the word it
stands on and moves on or not by a random bit for that word and step. Places
sampled from the mapped sequences then collide with high probability for
similar ones. Items and the windows of the documents, as long as the items, are
mapped by several walks, sampled several times each, and every window that
meets an item is verified with the exact edit distance.

Items are few beside the documents. They are read in blocks of bounded size, and each
block meets all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.llm.word_arrays import Words, hash_ranges, split_words, spread, text_slices

SIMILARITY = 0.8
# An item of fewer words is matched exactly, as one edit would leave too little of it.
LEAST_WORDS = 8
ITEMS_PER_BLOCK = 5_000
WALKS = 8
SAMPLES_PER_WALK = 4
PLACES_PER_SAMPLE = 3
# Words from which on items get twice the samples, then three times as many, and so on.
MORE_SAMPLES = 64
# Text bytes handled at once, few enough to reuse memory instead of asking for more.
SLICE_BYTES = 1 << 20
_WINDOWS_AT_ONCE = 4_000


class _Items(NamedTuple):
    """Items of similar length, compared by their first ``size`` words."""

    size: int
    edits: int  # most edits that any of the items may have
    numbers: np.ndarray
    words: list[np.ndarray]
    vocabulary: np.ndarray
    moves: list[np.ndarray]  # of each walk, up to its last sampled step
    places: np.ndarray
    keys: list[tuple[np.ndarray, np.ndarray]]


class _ShortItems(NamedTuple):
    """Items of ``size`` words each, by the sorted hashes of their words in a row."""

    size: int
    keys: np.ndarray
    numbers: np.ndarray


def _walk(symbols: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """CGK mapping of each row of ``symbols``, whose last column is padding; one row for each step."""
    flat, width = symbols.ravel(), symbols.shape[1]
    at = np.arange(len(symbols)) * width
    last = at + width - 1
    out = np.empty((len(moves), len(symbols)), np.int64)
    for row, move in zip(out, moves):
        np.take(flat, at, out=row, mode="clip")
        at += move[row]
        np.minimum(at, last, out=at)
    return out


def _sample_keys(mapped: np.ndarray, places: np.ndarray) -> np.ndarray:
    key = np.zeros(mapped.shape[1], np.int64)
    for place in places:
        key = key * 1_000_003 + mapped[place]
    return key


def _row_hashes(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    return hash_ranges(words.data, words.start[start], words.end[start + size - 1])


def _index_items(texts: list[str], similarity: float) -> list[_Items | _ShortItems]:
    """Items grouped by length, each group of longer ones with its random walks and sampled keys."""
    words = split_words(pa.array(texts, pa.string()))
    hashes = hash_ranges(words.data, words.start, words.end)
    size = np.diff(words.first)
    groups: dict[int, list[int]] = {}
    for i in np.flatnonzero(size >= LEAST_WORDS):
        groups.setdefault(int(np.log(size[i]) / np.log(1.25)), []).append(int(i))
    random = np.random.default_rng(7)
    found: list[_Items | _ShortItems] = []
    for length in range(1, LEAST_WORDS):
        numbers = np.flatnonzero(size == length)
        if len(numbers):
            keys = _row_hashes(words, words.first[numbers], length)
            order = np.argsort(keys, kind="stable")
            found.append(_ShortItems(length, keys[order], numbers[order]))
    for numbers in groups.values():
        shortest = int(size[numbers].min())
        own = [hashes[words.first[i] : words.first[i + 1]] for i in numbers]
        vocabulary = np.unique(np.concatenate(own))
        coded = [np.searchsorted(vocabulary, w) for w in own]
        # Two symbols more: a word that no item has, and padding.
        moves = random.integers(0, 2, (WALKS, 3 * shortest, len(vocabulary) + 2), np.int8)
        # A walk reaches the end of the window after about two steps a word. Long items may have more
        # edits, which leave fewer samples alike.
        samples = SAMPLES_PER_WALK * (1 + shortest // MORE_SAMPLES)
        places = random.integers(0, 2 * shortest, (WALKS, samples, PLACES_PER_SAMPLE))
        steps = [moves[walk, : places[walk].max() + 1] for walk in range(WALKS)]
        heads = np.array([np.append(w[:shortest], len(vocabulary) + 1) for w in coded])
        keys = []
        for walk in range(WALKS):
            mapped = _walk(heads, steps[walk])
            for sample in places[walk]:
                key = _sample_keys(mapped, sample)
                order = np.argsort(key, kind="stable")
                keys.append((key[order], order))
        edits = int((1 - similarity) * size[numbers].max() + 1e-9)
        found.append(_Items(shortest, edits, np.array(numbers), coded, vocabulary, steps, places, keys))
    return found


def _edits_inside(item: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between an item and any part of each stretch, and where that part ends."""
    width = np.arange(stretches.shape[1] + 1)
    row = np.zeros((len(stretches), len(width)), np.int64)
    for k, word in enumerate(item):
        below = np.empty_like(row)
        below[:, 0] = k + 1
        below[:, 1:] = np.minimum(row[:, :-1] + (stretches != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(below - width, axis=1) + width
    return row.min(axis=1), row.argmin(axis=1)


def _candidates(coded: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: _Items) -> np.ndarray:
    """Distinct (window start, item) pairs that share a sampled key; windows are padded from ``ends`` on."""
    found = [np.zeros((0, 2), np.int64)]
    for k in range(0, len(starts), _WINDOWS_AT_ONCE):
        part = starts[k : k + _WINDOWS_AT_ONCE]
        place = part[:, None] + np.arange(items.size + 1)
        inside = place < ends[k : k + _WINDOWS_AT_ONCE, None]
        windows = np.where(inside, coded[np.minimum(place, len(coded) - 1)], len(items.vocabulary) + 1)
        keys = iter(items.keys)
        for walk in range(WALKS):
            mapped = _walk(windows, items.moves[walk])
            for sample in items.places[walk]:
                known, order = next(keys)
                key = _sample_keys(mapped, sample)
                low, high = np.searchsorted(known, key), np.searchsorted(known, key, "right")
                found.append(np.c_[np.repeat(part, high - low), order[spread(low, high - low)]])
    return np.unique(np.concatenate(found), axis=0)


def _matches(words: Words, hashes: np.ndarray, items: _Items, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, last word, edits) of the best match of each item in each text."""
    at = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    known = items.vocabulary[at] == hashes
    coded = np.where(known, at, len(items.vocabulary))
    # A window within the allowed edits of an item has at least this many of the items' words.
    seen = np.r_[0, np.cumsum(known)]
    # At the end of a text it may be shorter than the items by as many words as edits are allowed.
    starts = np.arange(len(coded))
    ends = np.minimum(starts + items.size, np.repeat(words.first[1:], np.diff(words.first)))
    near = seen[ends] - seen[starts] >= items.size - items.edits
    pairs = _candidates(coded, starts[near], ends[near], items)
    # Neighbouring windows of one text and item are verified as one stretch.
    step = items.edits + 1
    text = np.searchsorted(words.first, pairs[:, 0], "right") - 1
    blocks = np.unique(np.c_[pairs[:, 1], text, (pairs[:, 0] - words.first[text]) // step], axis=0)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for number in np.unique(blocks[:, 0]):
        own = blocks[blocks[:, 0] == number]
        item = items.words[number]
        for k in range(0, len(own), 2000):
            part = own[k : k + 2000]
            first, end = words.first[part[:, 1]], words.first[part[:, 1] + 1]
            begin = first + part[:, 2] * step - items.edits
            place = begin[:, None] + np.arange(len(item) + 3 * step)
            beyond = (place < first[:, None]) | (place >= end[:, None])
            stretch = np.where(beyond, -1, coded[np.clip(place, 0, len(coded) - 1)])
            edits, last = _edits_inside(item, stretch)
            near = np.flatnonzero(edits <= (1 - similarity) * len(item) + 1e-9)
            for t, e, w in zip(part[near, 1].tolist(), edits[near].tolist(), (begin - first + last)[near].tolist()):
                if e < best.get((t, int(number)), (len(item), 0))[0]:
                    best[t, int(number)] = e, w
    for (t, number), (e, w) in best.items():
        yield t, int(items.numbers[number]), w, e


def _exact_matches(words: Words, items: _ShortItems) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, last word, 0) of the first place of each item in each text."""
    starts = np.arange(len(words.start))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = starts + items.size <= words.first[text + 1]
    starts, text = starts[inside], text[inside]
    keys = _row_hashes(words, starts, items.size)
    low, high = np.searchsorted(items.keys, keys), np.searchsorted(items.keys, keys, "right")
    number = items.numbers[spread(low, high - low)]
    text, last = (np.repeat(x, high - low) for x in (text, starts - words.first[text] + items.size))
    pairs, at = np.unique(np.c_[text, number], axis=0, return_index=True)
    for (t, i), w in zip(pairs.tolist(), last[at].tolist()):
        yield t, i, w, 0


def _batch_matches(
    texts: pa.Array, groups: list[_Items | _ShortItems], similarity: float
) -> list[tuple[int, int, int, int]]:
    words = split_words(texts)
    if not len(words.start):
        return []
    hashes = hash_ranges(words.data, words.start, words.end)
    return [
        match
        for items in groups
        for match in (
            _exact_matches(words, items)
            if isinstance(items, _ShortItems)
            else _matches(words, hashes, items, similarity)
        )
    ]


def _item_blocks(benchmark: DataFrame, items_per_block: int) -> Iterator[list]:
    """Items (item_id, text) in blocks of about ``items_per_block``."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    blocks = -(-items.count() // items_per_block)
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, first_word and last_word (about where the match
    lies, counted from 0), edits, similarity. Words are compared in lower case; a
    match needs at most (1 - similarity) edits per word of the item. Items with
    fewer than eight words match only where all their words stand in a row. Null
    and blank texts on either side match nothing. Repeated rows are all reported;
    no documents or no items give no rows.
    """
    schema = "doc_id long, item_id long, first_word long, last_word long, edits int, similarity double"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, items_per_block):
        ids, spelled = [r["item_id"] for r in items], [r["text"] for r in items]

        def search(batches: Iterator[pa.RecordBatch], ids=ids, spelled=spelled) -> Iterator[pa.RecordBatch]:
            groups = _index_items(spelled, similarity)
            lengths = [len(t.encode().split()) for t in spelled]
            for batch in text_slices(batches, max_bytes=SLICE_BYTES):
                doc_ids = batch.column("doc_id").to_pylist()
                rows = [
                    (doc_ids[t], ids[i], max(0, w - lengths[i]), w - 1, e, 1 - e / lengths[i])
                    for t, i, w, e in _batch_matches(batch.column("text"), groups, similarity)
                ]
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.int32(), pa.float64()]
                    yield pa.record_batch(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        ["doc_id", "item_id", "first_word", "last_word", "edits", "similarity"],
                    )

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Rows of ``docs`` whose text holds no benchmark item, by the rules of ``benchmark_matches``."""
    for items in _item_blocks(benchmark, items_per_block):
        spelled = [r["text"] for r in items]

        def clean(batches: Iterator[pa.RecordBatch], spelled=spelled) -> Iterator[pa.RecordBatch]:
            groups = _index_items(spelled, similarity)
            for batch in text_slices(batches, max_bytes=SLICE_BYTES):
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, *_ in _batch_matches(batch.column("text"), groups, similarity)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
