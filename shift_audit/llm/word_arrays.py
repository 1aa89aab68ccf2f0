"""Texts as flat byte arrays, so that work on words runs on whole batches.

Operators that read every word of every document receive Arrow batches from
``mapInArrow``. The helpers here cut a batch into slices of bounded size, find
the words of a slice, and hash any byte ranges of it, without a Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once. A longer single text is handled alone.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Constants of the public XXH64 hash.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


class Words(NamedTuple):
    """Words of several texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``data`` holds the words of a text with one space between neighbours, so
    the bytes from the start of one word to the end of a later one are those
    words joined by spaces.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = True) -> Words:
    """Runs of anything but ASCII white space; ``lower`` puts A-Z in lower case."""
    flat, offsets = text_bytes(column)
    data = _LOWER[flat] if lower else flat.copy()
    space = _SPACE[flat]
    data[space] = 0x20
    begins = np.ones(len(data) + 1, bool)  # one more, for a text that ends at the end
    begins[1:] = np.append(space[1:] != space[:-1], True) if len(data) else True
    begins[offsets] = True
    at = np.flatnonzero(begins)
    word = ~space[at[:-1]]
    start, end = at[:-1][word], at[1:][word]
    keep = ~space
    keep[end[end < len(data)]] = True  # the space after each word
    place = np.cumsum(keep)
    length = end - start
    start = place[start] - 1 if len(start) else start
    first = np.searchsorted(at[:-1][word], offsets)
    return Words(data[keep], start, start + length, first)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * _P2, 31) * _P1


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each byte range, equal to Spark's ``xxhash64`` of that text for seed 42."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at, length = start.copy(), end - start
    with np.errstate(over="ignore"):
        s = np.uint64(seed)
        h = np.full(len(start), s + _P5, np.uint64)
        long = np.flatnonzero(length >= 32)
        if len(long):
            acc = [np.full(len(long), v, np.uint64) for v in (s + _P1 + _P2, s + _P2, s, s - _P1)]
            live = np.arange(len(long))
            while len(live):
                rows = long[live]
                for k in range(4):
                    acc[k][live] = _round(acc[k][live], eights[at[rows] + 8 * k])
                at[rows] += 32
                live = live[end[rows] - at[rows] >= 32]
            mixed = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
            for v in acc:
                mixed = (mixed ^ _round(np.uint64(0), v)) * _P1 + _P4
            h[long] = mixed
        h += length.astype(np.uint64)
        rest = end - at
        for _ in range(3):
            rows = np.flatnonzero(rest >= 8)
            if not len(rows):
                break
            h[rows] = _rotate(h[rows] ^ _round(np.uint64(0), eights[at[rows]]), 27) * _P1 + _P4
            at[rows] += 8
            rest[rows] -= 8
        rows = np.flatnonzero(rest >= 4)
        four = eights[at[rows]] & np.uint64(0xFFFFFFFF)
        h[rows] = _rotate(h[rows] ^ (four * _P1), 23) * _P2 + _P3
        at[rows] += 4
        rest[rows] -= 4
        for _ in range(3):
            rows = np.flatnonzero(rest > 0)
            if not len(rows):
                break
            h[rows] = _rotate(h[rows] ^ (padded[at[rows]].astype(np.uint64) * _P5), 11) * _P1
            at[rows] += 1
            rest[rows] -= 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices ``start[i] .. start[i] + length[i] - 1`` of every range, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - (ends - length), length) + np.arange(total)
