"""Toxicity of a text by a string-kernel classifier trained on labelled sentences.

Two stretches of text are alike when they share letters in the same order, gaps
allowed: the kernel counts common subsequences of four symbols, each discounted
for those it skips. Symbols are letters and the spaces between words, so a stretch runs
across words, and an insult that is spelled with blanks, dots or added letters still
resembles those the model has seen. A support vector machine on a few landmarks
(Nystroem method) learns from the most toxic stretch of each labelled sentence.
As the kernel is a sum over subsequences, the trained machine is a table of
subsequence weights, and scoring a text costs the same however many landmarks
there are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.llm.labels import bounded_sample, is_held_out
from shift_audit.llm.word_arrays import text_bytes, text_slices
from shift_audit.session import saved

SAMPLE_DOCS_PER_LABEL = 4_000
SAMPLE_SENTENCES_PER_LABEL = 6_000
# Text bytes scored at once; small arrays are reused instead of given back to the system.
SLICE_BYTES = 1 << 17
LANDMARKS = 240
# A word is taken for toxic if chance would put it into so many toxic sentences with this probability at most.
CHANCE = 1e-6
# Times the machine is trained, each time on the stretches that the one before finds most toxic.
ROUNDS = 4
GAP_DISCOUNT = 0.6
# Offsets of the second to fourth letter of a subsequence that spans seven at most.
_OFFSETS = [o for o in product(range(1, 7), repeat=3) if o[0] < o[1] < o[2]]
# Subsequences that begin within so many letters make up a stretch.
_STRETCH = 8
# a to z are told apart, bytes of other letters fall into four classes, white space parts words, and the rest is left out.
_PART, _END = 30, 31
_SYMBOLS = np.full(256, -1, np.int32)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(26)
_SYMBOLS[128:] = 26 + np.arange(128) % 4
_SYMBOLS[[0x20, *range(0x09, 0x0E)]] = _PART
_SYMBOLS[0] = _END


class ToxicityModel(NamedTuple):
    """Weight per subsequence, the machine's offset, and the scale from stretches to a document's score."""

    weights: np.ndarray
    offset: float
    scale: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each text followed by end marks as long as a stretch; and where each begins.

    Single letters in a row are one word.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise("", texts.fill_null(""), "\0" * _STRETCH, " "))
    codes = _SYMBOLS[data]
    at = np.flatnonzero(codes >= 0)
    part = codes[at] == _PART
    at = at[~(part & np.append(False, part[:-1]))]
    part = codes[at] == _PART
    lone = np.zeros(len(at), bool)
    lone[2:-2] = part[2:-2] & part[:-4] & part[4:]
    at = at[~lone]
    return codes[at], np.searchsorted(at, offsets)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Per gap pattern, the subsequence that begins at each letter, and its discount."""
    n = len(codes) - 6
    pairs = {gap: (codes[: len(codes) - gap] << 5) | codes[gap:] for gap in range(1, 7)}
    for one, two, three in _OFFSETS:
        yield (pairs[one][:n] << 10) | pairs[three - two][two : two + n], GAP_DISCOUNT ** (three + 1)


def _margins(codes: np.ndarray, weights: np.ndarray, offset: float) -> np.ndarray:
    """Margin of the stretch that begins at each letter."""
    total = np.zeros(len(codes) + _STRETCH + 1)
    for found, discount in _subsequences(codes):
        total[1 : len(found) + 1] += np.float32(discount) * weights[found]
    total = np.cumsum(total)
    return total[_STRETCH : _STRETCH + len(codes)] - total[: len(codes)] + offset


class _Landmarks:
    """Nystroem features of stretches: similarities to the landmarks, made independent of each other."""

    def __init__(self, words: list[str]):
        codes, first = _letters(pa.array(words))
        owner = np.searchsorted(first, np.arange(len(codes)), "right") - 1
        length = np.append(first[1:] - _STRETCH, 0)[owner] - np.arange(len(codes))
        parts = []
        for (found, discount), (_, _, three) in zip(_subsequences(codes), _OFFSETS):
            at = np.flatnonzero(length[: len(found)] > three)
            parts.append((found[at], owner[at], np.full(len(at), discount)))
        found, owners, values = (np.concatenate(x) for x in zip(*parts))
        self.keys, row = np.unique(found, return_inverse=True)
        table = np.zeros((len(self.keys) + 1, len(words)))  # the last row is for subsequences no landmark has
        np.add.at(table, (row, owners), values)
        table /= np.maximum(np.linalg.norm(table, axis=0), 1e-9)
        values, vectors = np.linalg.eigh(table.T @ table)
        kept = values > 1e-6 * values.max()
        self.table = table @ (vectors[:, kept] / np.sqrt(values[kept]))
        self.row = np.full(1 << 20, len(self.keys), np.int32)
        self.row[self.keys] = np.arange(len(self.keys))

    def features(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One row for each stretch that begins at ``at``, and a column of ones."""
        out = np.zeros((len(at), self.table.shape[1]))
        for found, discount in _subsequences(np.append(codes, np.full(_STRETCH + 6, _END, np.int32))):
            for k in range(_STRETCH):
                row = self.row[found[at + k]]
                hit = np.flatnonzero(row < len(self.keys))
                out[hit] += discount * self.table[row[hit]]
        return np.c_[out, np.ones(len(at))]

    def weights(self, w: np.ndarray) -> np.ndarray:
        out = np.zeros(1 << 20, np.float32)
        out[self.keys] = self.table[:-1] @ w
        return out


def _fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, both labels weighing the same."""
    cost = np.where(y > 0, (y < 0).sum() / (y > 0).sum(), 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # solve for the rows inside the margin until they stay the same
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        solved = np.linalg.solve(a.T @ x[inside] + np.eye(len(w)), a.T @ y[inside])
        if np.allclose(solved, w, atol=1e-9):
            break
        w = solved
    return w


def _most_toxic(first: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Where the most toxic stretch of each text begins."""
    top = np.maximum.reduceat(margins, first[:-1])
    at = np.flatnonzero(margins[: first[-1]] == np.repeat(top, np.diff(first)))
    return at[np.unique(np.searchsorted(first, at, "right"), return_index=True)[1]]


def _respelled(sentences: list[str], marks: list[str]) -> list[str]:
    """The sentences, and every fourth again with a letter put into its toxic words."""
    inside = re.compile(r"\b(?:" + "|".join(map(re.escape, marks)) + r")\b")
    halves = ((m, len(m) // 2) for m in marks)
    longer = {m: f"{m[:k]}x{m[k:]}" for m, k in halves}
    return sentences + [inside.sub(lambda found: longer[found[0]], s) for s in sentences[::4]]


def _train_sentences(toxic: list[str], clean: list[str], marks: list[str], others: list[str]) -> tuple[np.ndarray, float]:
    """Subsequence weights of a machine that tells ``toxic`` from ``clean`` sentences.

    A sentence is judged by its most toxic stretch, which the machine of the step before
    names; at first, that is the one most like ``marks``, the toxic landmarks. Stretches of
    clean sentences stay in the training set, so that each step adds those it got wrong.
    """
    landmarks = _Landmarks(marks + others)
    toxic = _respelled(toxic, marks)
    bad, good = _letters(pa.array(toxic)), _letters(pa.array(clean))
    codes, first = _letters(pa.array(marks))
    w = landmarks.features(codes, first[:-1]).mean(axis=0)
    kept = []
    for _ in range(ROUNDS):
        weights = landmarks.weights(w[:-1])
        picked = [_most_toxic(first, _margins(codes, weights, 0.0)) for codes, first in (bad, good)]
        kept.append(landmarks.features(good[0], picked[1]))
        x = np.concatenate([landmarks.features(bad[0], picked[0]), *kept])
        w = _fit_machine(x, np.where(np.arange(len(x)) < len(toxic), 1.0, -1.0))
    return landmarks.weights(w[:-1]), float(w[-1])


def _evidence(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text, the largest margin of its stretches and the number of separate toxic places."""
    codes, first = _letters(texts)
    margins = _margins(codes, model.weights, model.offset)
    toxic = margins > 0
    begins = np.append(0, np.cumsum(toxic & ~np.append(False, toxic[:-1])))
    most = np.maximum.reduceat(margins, first[:-1]) if len(texts) else np.zeros(0)
    return np.c_[most, np.log1p(begins[first[1:]] - begins[first[:-1]])]


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        raw = np.c_[_evidence(batch.column("text"), model), np.ones(batch.num_rows)] @ model.scale
        score = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(score)], [*rest, "score"])


def _fit_scale(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression from a document's evidence to its label."""
    x = np.c_[evidence, np.ones(len(evidence))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), x.T @ (toxic - p) - 0.1 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS_PER_LABEL,
    sample_sentences: int = SAMPLE_SENTENCES_PER_LABEL,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Learn from about ``sample_docs`` documents of each label (0 or 1) that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. The sample is drawn from the
    labels, so its few ids go to the documents and no text is shuffled.

    Most sentences of a toxic document are harmless. Those with a word that occurs far
    more often in toxic documents than chance allows are the toxic examples, and sentences
    of clean documents the others, at most ``sample_sentences`` of each. The words that stand
    out most are landmarks too. The driver receives these sentences, the landmarks, and one
    row per sampled document. Without both labels every text scores 0.
    """
    known = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    chosen = F.broadcast(bounded_sample(known, "toxic", sample_docs))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    sample = saved(texts.join(chosen, "doc_id"), "labelled-sample")
    rows = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    unable = ToxicityModel(np.zeros(1 << 20, np.float32), -1.0, np.array([0.0, 0.0, -30.0]))
    if not rows.get(0) or not rows.get(1):
        return unable
    # A sentence counts once, so that copies of a toxic text don't make its other words suspicious.
    # One without an end is cut after 40 words.
    sentences = saved(
        sample.select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?:[^\s.!?]{1,100}[^\S\n]*){1,40}"), 0)).alias("sentence"))
        .distinct()
        .withColumn("words", F.array_distinct(F.split("sentence", r"[^\p{L}\p{N}]+"))),
        "labelled-sentences",
    )
    words = (
        sentences.select("toxic", F.explode("words").alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    share = rows[1] / (rows[0] + rows[1])
    own_share = F.col("bad") / (F.col("bad") + F.col("good"))
    surprise = F.col("bad") * F.log(own_share / share) + F.when(F.col("good") == 0, 0.0).otherwise(
        F.col("good") * F.log((1 - own_share) / (1 - share))
    )
    tied = words.filter((own_share > (1 + share) / 2) & (surprise > -math.log(CHANCE))).orderBy(F.desc(surprise), "word")
    marks = [r["word"] for r in tied.limit(landmarks // 2).collect()]
    others = [r["word"] for r in words.filter("bad = 0 or good > 3 * bad").orderBy(F.xxhash64("word")).limit(landmarks - len(marks)).collect()]
    told = F.arrays_overlap("words", F.array(*map(F.lit, marks))) if marks else F.lit(False)
    toxic, clean = (
        [r["sentence"] for r in sentences.filter(wanted).orderBy(F.xxhash64("sentence")).limit(sample_sentences).collect()]
        for wanted in ((F.col("toxic") == 1) & told, F.col("toxic") == 0)
    )
    if not toxic or not clean:
        return unable
    model = ToxicityModel(*_train_sentences(toxic, clean, marks, others), np.zeros(3))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            found = _evidence(batch.column("text"), model)
            yield pa.record_batch([batch.column("toxic"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["toxic", "most", "places"])

    seen = sample.select("toxic", "text").mapInArrow(evidence, "toxic int, most double, places double").toPandas()
    return model._replace(scale=_fit_scale(seen[["most", "places"]].to_numpy(), seen["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and toxic (0 or 1); the model learns only from
    documents that are not held out. ``score`` lies between 0 and 1, and
    ``predicted`` is 1 from 0.5 on. Null, empty and blank texts get the score of
    a text without a letter. Repeated rows are all returned; rows with a null
    doc_id are scored but not learned from; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), is_held_out().alias("held_out"))
    model = train_toxicity(docs, labels, **settings)
    return texts.mapInArrow(
        partial(_score_batches, model=model), "doc_id long, held_out boolean, score double"
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Rows of ``docs`` that are not predicted to be toxic."""
    model = train_toxicity(docs, labels, **settings)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            scored = next(_score_batches(iter([batch.select(["text"])]), model))
            yield batch.filter(pc.less(scored.column("score"), 0.5))

    return docs.mapInArrow(clean, docs.schema)
