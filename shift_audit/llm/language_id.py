"""Language of a text by the rank order of its character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shift_audit.llm.labels import bounded_sample, is_held_out
from shift_audit.llm.word_arrays import text_bytes, text_slices

PROFILE_GRAMS = 400
SAMPLE_DOCS_PER_LANGUAGE = 1_500
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point up to the end of the third plane is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x40000)), bool, 0x40000)


def _letter_codes(texts: pa.Array) -> list[np.ndarray]:
    """Per text, its letters in lower case as code points, with one 0 around and between words."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    flat, _ = text_bytes(texts)
    codes = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[~_letters()[np.minimum(codes, 0x3FFFF)]] = 0
    ends = np.cumsum(np.asarray(pc.utf8_length(texts), np.int64))
    found = []
    for part in np.split(codes, ends[:-1]):
        part = np.concatenate([[0], part, [0]])
        found.append(part[(part > 0) | np.r_[True, part[:-1] > 0]])
    return found


def _gram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters, packed into one number each, and their counts.

    A gap may begin or end an n-gram, not lie inside it.
    """
    two = (codes[:-1] << 21) | codes[1:]
    three = ((two[:-1] << 21) | codes[2:])[codes[1:-1] > 0]
    grams = np.concatenate([codes[codes > 0], two, three])
    grams.sort()
    at = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, np.int64)
    return grams[at], np.diff(np.r_[at, len(grams)])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        languages = np.array(batch.column("lang").to_pylist())
        texts = _letter_codes(batch.column("text"))
        for language in np.unique(languages):
            own = [texts[i] for i in np.flatnonzero(languages == language)]
            grams, counts = _gram_counts(np.concatenate(own))
            yield pa.record_batch(
                [pa.array([str(language)] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
            )


def language_profiles(labelled: DataFrame, grams: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """Most frequent n-grams of each language in ``labelled`` (lang, text), most frequent first.

    The driver receives ``grams`` numbers per language.
    """
    counts = labelled.mapInArrow(_count_batches, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= grams)
        .toPandas()
        .sort_values(["lang", "rank"])
    )
    return {lang: own["gram"].to_numpy(np.int64) for lang, own in top.groupby("lang")}


def _predict_batches(batches: Iterator[pa.RecordBatch], profiles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    size = max(map(len, profiles.values()), default=0)
    languages = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    # Rank of each known n-gram in each language; one past the last if absent.
    ranks = np.full((len(known) + 1, len(languages)), -1, np.int64)
    for k, language in enumerate(languages):
        ranks[np.searchsorted(known, profiles[language]), k] = np.arange(len(profiles[language]))
    for batch in text_slices(batches):
        found = []
        for codes in _letter_codes(batch.column("text")):
            if not languages or not codes.any():
                found.append((UNKNOWN, 0.0))
                continue
            grams, counts = _gram_counts(codes)
            top = grams[np.argsort(-counts, kind="stable")[:size]]
            at = np.searchsorted(known, top)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
            theirs = ranks[at]
            apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(apart.argmin())
            found.append((languages[best], 1 - apart[best] / (size * len(top))))
        predicted, score = zip(*found)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(predicted), pa.array(score, pa.float64())],
            ["doc_id", "held_out", "lang_pred", "score"],
        )


def identify_languages(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS_PER_LANGUAGE, profile_grams: int = PROFILE_GRAMS
) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    Profiles are learned from about ``sample_docs`` documents of each language
    that are labelled and not held out. Every whole text is then ranked and given
    the language at the smallest out-of-place distance, the first in
    alphabetical order on a tie. ``score`` is 1 for a text in the very order of
    the profile and 0 for one that shares nothing with it. A text that is null or
    has no letter, and every text when no label was given, is ``und`` with score 0.
    Repeated rows are all returned; other columns are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), is_held_out().alias("held_out")
    )
    labelled = texts.filter(~F.col("held_out") & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    profiles = language_profiles(bounded_sample(labelled, "lang", sample_docs).select("lang", "text"), profile_grams)
    return texts.select("doc_id", "text", "held_out").mapInArrow(
        partial(_predict_batches, profiles=profiles), "doc_id long, held_out boolean, lang_pred string, score double"
    )
