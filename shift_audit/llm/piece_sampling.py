"""Sampled segmentations of texts into SentencePiece pieces, and the way back.

A text can be cut into pieces in many ways. One of them is drawn with a
probability in proportion to the product of its pieces' weights: a forward pass
over the lattice of pieces sums up all ways to reach each place, and a backward
pass samples the pieces from the end. Random numbers depend on the document's
key and the place in its text only, so a rerun, on any number of machines,
gives the same pieces. No piece reaches over the start of a word, so the lattice
of a word is built once per batch however often the word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.llm.word_arrays import hash_ranges, spread, text_bytes, text_slices

# Weight of a piece: its rank in the model to the power of minus this.
RANK_POWER = 1.0
# A word of more bytes is cut into parts of about this size first.
LONGEST_UNIT = 240
# Text bytes handled at once. Their lattice stays small enough to reuse memory instead of asking for more.
SLICE_BYTES = 1 << 19
_SPACE_MARK = "▁"


class Pieces(NamedTuple):
    """A model's pieces: a trie over their bytes, their weights, and the bytes of every id."""

    follow: np.ndarray  # node after node * 256 + byte, or 0
    piece: np.ndarray  # id of the piece that ends at a node, or -1
    weight: np.ndarray  # per id
    byte_ids: np.ndarray
    data: np.ndarray
    start: np.ndarray
    size: np.ndarray


@cache
def load_pieces(model_file: str, rank_power: float = RANK_POWER) -> Pieces:
    """Read a SentencePiece model with byte pieces; its unknown and control pieces are not used."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    spelled: list[bytes] = []
    weight = np.zeros(len(model))
    byte_ids = np.zeros(256, np.int64)
    arcs: dict[int, int] = {}
    piece = [-1]
    for i in range(len(model)):
        text = model.id_to_piece(i)
        # Later pieces of the model are merged later and so are rarer.
        weight[i] = float(max(1.0, 1 - model.get_score(i))) ** -rank_power
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            spelled.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            spelled.append(text.replace(_SPACE_MARK, " ").encode())
            node = 0
            for byte in spelled[-1]:
                arc = node * 256 + byte
                if arc not in arcs:
                    arcs[arc] = len(piece)
                    piece.append(-1)
                node = arcs[arc]
            piece[node] = i
    follow = np.zeros(256 * len(piece), np.int32)
    follow[np.fromiter(arcs.keys(), np.int64)] = np.fromiter(arcs.values(), np.int32)
    size = np.array([len(s) for s in spelled])
    return Pieces(
        follow,
        np.array(piece),
        weight,
        byte_ids,
        np.frombuffer(b"".join(spelled), np.uint8),
        np.cumsum(size) - size,
        size,
    )


def _units(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin, counting the spaces before a word to it; control characters stand alone."""
    cut = np.zeros(len(data) + 1, bool)
    cut[texts] = True
    cut[-1] = True
    if len(data) > 1:
        space, control = data == 0x20, data < 0x20
        cut[1:-1] |= (space[1:] & ~space[:-1]) | control[1:] | control[:-1]
    at = np.flatnonzero(cut)
    long = np.flatnonzero(np.diff(at) > LONGEST_UNIT)
    if len(long):
        more = np.concatenate([np.arange(at[i] + LONGEST_UNIT, at[i + 1], LONGEST_UNIT) for i in long])
        for _ in range(3):  # back to the start of a character
            more = more - ((data[more] & 0xC0) == 0x80)
        at = np.union1d(at, more)
    return at


def _lattice(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces):
    """Edges (from, to, id, local end) over the bytes of the given units, laid end to end."""
    size = end - start
    codes = data[spread(start, size)].astype(np.int64)
    ends = np.repeat(np.cumsum(size), size)
    local = np.arange(len(codes)) - (ends - np.repeat(size, size))
    heads = np.flatnonzero((codes & 0xC0) != 0x80)
    source, target, found = [], [], []
    at, node, reach = heads, np.zeros(len(heads), np.int64), heads.copy()
    while len(at):
        node = pieces.follow[node * 256 + codes[reach]]
        known = node > 0
        at, node, reach = at[known], node[known].astype(np.int64), reach[known] + 1
        whole = pieces.piece[node] >= 0
        source.append(at[whole])
        target.append(reach[whole])
        found.append(pieces.piece[node[whole]])
        more = reach < ends[at]
        at, node, reach = at[more], node[more], reach[more]
    source, target, found = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (source, target, found))
    # A character that is no piece itself is spelled by its bytes.
    after = np.append(heads[1:], len(codes))
    single = np.zeros(len(codes) + 1, np.int64)
    single[heads] = after
    spelled = np.zeros(len(codes) + 1, bool)
    spelled[source[target == single[source]]] = True
    missing = ~spelled[heads]
    source = np.r_[source, heads[missing]]
    target = np.r_[target, after[missing]]
    found = np.r_[found, np.full(int(missing.sum()), -1)]
    return source, target, found, local[target - 1], local


def _forward(source: np.ndarray, target: np.ndarray, weight: np.ndarray, level: np.ndarray, local: np.ndarray) -> np.ndarray:
    """Summed weight of all ways to reach the place after each byte, places before it done first.

    Weights and sums are logarithms, as those of a long unit are too small for a number.
    """
    reached = np.full(len(local) + 1, -np.inf)
    begins = np.append(local == 0, False)
    order = np.argsort(level * len(reached) + target, kind="stable")
    cuts = np.searchsorted(level[order], np.arange(int(level.max(initial=-1)) + 2))
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low == high:
            continue
        edges = order[low:high]
        value = np.where(begins[source[edges]], 0.0, reached[source[edges]]) + weight[edges]
        places = target[edges]
        heads = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        ways = np.diff(np.append(heads, len(places)))
        most = np.maximum.reduceat(value, heads)
        reached[places[heads]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, ways)), heads))
    return reached


def _uniform(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on the document's key and the place in its text."""
    with np.errstate(over="ignore"):
        x = key + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def encode_sampled(texts: pa.Array, keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Sampled ids of all texts in order, and where each text's ids begin (one more at the end)."""
    flat, offsets = text_bytes(texts)
    full = np.diff(offsets) > 0
    # Like the model itself, put a space before each text that is not empty.
    data = np.insert(flat, offsets[:-1][full], 0x20)
    offsets = offsets + np.r_[0, np.cumsum(full)]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    at = _units(data, offsets[:-1][full])
    start, end = at[:-1], at[1:]
    _, one_of, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
    source, target, found, level, local = _lattice(data, start[one_of], end[one_of], pieces)
    size = target - source
    by_bytes = found < 0
    weight = np.log(pieces.weight[np.where(by_bytes, pieces.byte_ids[0], found)])
    weight[by_bytes] = np.log(pieces.weight.min(where=pieces.weight > 1e-8, initial=1.0)) * size[by_bytes]
    reached = _forward(source, target, weight, level, local)
    begins = np.append(local == 0, False)
    share = np.exp(np.where(begins[source], 0.0, reached[source]) + weight - reached[target])
    # Whole numbers add up alike whatever else is in the batch.
    share = np.rint(share * 2.0**32).astype(np.int64)
    order = np.argsort(target, kind="stable")
    source, target, found, share = source[order], target[order], found[order], share[order]
    first = np.searchsorted(target, np.arange(len(local) + 2))
    total = np.cumsum(share)
    before = np.r_[0, total]

    distinct_end = np.cumsum(end[one_of] - start[one_of])
    place = distinct_end[which]
    unit = np.arange(len(start))
    text = np.searchsorted(offsets, start, "right") - 1
    key = keys.astype(np.uint64)[text]
    behind = end - offsets[text] - place  # from a place in the lattice to one in the text
    chosen_place, chosen_edge = [], []
    while len(unit):
        low, high = first[place], first[place + 1]
        draw = _uniform(key[unit], place + behind[unit]) * (before[high] - before[low])
        edge, draw = low.copy(), before[low] + draw.astype(np.int64)
        later = np.flatnonzero(total[edge] <= draw)
        while len(later):
            edge[later] += 1
            later = later[total[edge[later]] <= draw[later]]
        place = source[edge]
        chosen_place.append(place + behind[unit] + offsets[text[unit]])
        chosen_edge.append(edge)
        more = ~begins[place]
        unit, place = unit[more], place[more]
    spot, edge = np.concatenate(chosen_place), np.concatenate(chosen_edge)
    order = np.argsort(spot)
    spot, edge = spot[order], edge[order]
    ids = found[edge]
    count = np.where(ids < 0, target[edge] - source[edge], 1)
    out = np.repeat(ids, count)
    raw = np.flatnonzero(ids < 0)
    out[out < 0] = pieces.byte_ids[data[spread(spot[raw], count[raw])]]
    done = np.r_[0, np.cumsum(count)]
    return out, done[np.searchsorted(spot, offsets)]


def decode(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets; the space put before each text is taken off."""
    size = pieces.size[ids]
    data = pieces.data[spread(pieces.start[ids], size)]
    offsets = np.r_[0, np.cumsum(size)][first]
    full = np.diff(offsets) > 0
    return np.delete(data, offsets[:-1][full]), offsets - np.r_[0, np.cumsum(full)]


def sample_pieces(docs: DataFrame, model_file: str, rank_power: float = RANK_POWER) -> DataFrame:
    """One row per document: doc_id, token_ids, n_tokens, lossless.

    The doc_id seeds the choice of pieces; rows with the same doc_id and text get
    the same pieces, and a null doc_id counts as 0. The ids are decoded again, and
    ``lossless`` says whether that gave the text back byte for byte. A character
    that the model lacks is spelled by its bytes, as is the model's own space
    mark. A null or empty text has no ids. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file, rank_power)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = batch.column("text")
            keys = np.asarray(batch.column("doc_id").fill_null(0), np.int64)
            ids, first = encode_sampled(texts, keys, pieces)
            back, ends = decode(ids, first, pieces)
            flat, offsets = text_bytes(texts)
            same = np.array([np.array_equal(back[a:b], flat[c:d]) for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch(
                [batch.column("doc_id"), lists, pa.array(np.diff(first)), pa.array(same, pa.bool_())],
                ["doc_id", "token_ids", "n_tokens", "lossless"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
    )
