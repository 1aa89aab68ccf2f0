"""Repeated lines, cut from all but their first place, found by winnowing.

The least line hash of every window of neighbouring lines is a fingerprint. A line
long enough to matter is the least of any window, so each of these is one as
well. Whatever company it stands in, a repeated run that fills a window has the
same fingerprint at all its places. Fingerprints seen at more than one place are
extended line by line to both sides, as far as the next fingerprint can be, and
the runs that occurred before are cut. A short line, such as a closing bracket,
goes only as part of a longer run. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.session import saved

# A single repeated line of fewer characters is left alone.
LEAST_CHARS = 12
# Lines in a window: all repeated runs of so many lines are found.
WINDOW = 2


def line_fingerprints(docs: DataFrame, least_chars: int = LEAST_CHARS, window: int = WINDOW) -> DataFrame:
    """(doc_id, hash, runs): window minima, each with the runs that begin or end there.

    ``runs`` holds (line, size, content): where a run begins, counting lines that are
    not blank from 0, its number of lines and their hash. A run of one line is listed
    if the line is long, a longer one if it has a short line.
    """
    texts = F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line)), lambda line: line != "")
    # Ordered so that long lines come before short ones, then by hash.
    marked = F.transform(
        texts,
        lambda line, k: F.struct(
            (F.length(line) < least_chars).alias("short"), F.xxhash64(line).alias("hash"), k.alias("line")
        ),
    )
    lines = docs.select("doc_id", marked.alias("lines"))
    full = F.slice("lines", 1, F.greatest(F.size("lines") - (window - 1), F.lit(0)))
    least = F.transform(full, lambda x: F.array_min(F.slice("lines", x["line"] + 1, window))["line"])
    long = F.transform(F.filter("lines", lambda x: ~x["short"]), lambda x: x["line"])
    prints = lines.select("doc_id", "lines", F.explode(F.array_distinct(F.concat(long, least))).alias("at"))

    def run(first, size: int):
        held = F.slice("lines", first + 1, size)
        wanted = F.exists(held, lambda x: x["short"]) if size > 1 else ~F.get("lines", first)["short"]
        content = F.xxhash64(F.transform(held, lambda x: x["hash"]))
        inside = (first >= 0) & (first + size <= F.size("lines"))
        return F.when(inside, F.when(wanted, F.struct(first.alias("line"), F.lit(size).alias("size"), content.alias("content"))))

    at = F.col("at")
    runs = [run(at, 1)] + [run(first, size) for size in range(2, window + 1) for first in (at, at - (size - 1))]
    return prints.select("doc_id", F.get("lines", at)["hash"].alias("hash"), F.array_compact(F.array(*runs)).alias("runs"))


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, window: int = WINDOW) -> DataFrame:
    """(doc_id, lines): the lines of each document that were seen before.

    A place comes before another if its doc_id is smaller, then its line.
    """
    prints = saved(line_fingerprints(docs, least_chars, window), "line-fingerprints")
    shared = prints.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    runs = saved(prints.join(shared, "hash", "left_semi").select("doc_id", F.inline("runs")), "matching-runs")
    place = F.struct("doc_id", "line")
    first = (
        runs.groupBy("size", "content")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last")
        .select("size", "content", "first")
    )
    return (
        runs.join(first, ["size", "content"])
        .filter(place != F.col("first"))
        .select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def _free_name(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores before it as no column has."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = "_" + name
    return name


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, window: int = WINDOW) -> DataFrame:
    """``docs`` without the lines that occur earlier, and ``removed_lines``.

    Lines are compared without spaces at their ends; blank lines neither
    break a run nor belong to one, and are dropped from a text that loses lines.
    A line of fewer than ``least_chars`` characters goes only if a neighbour is
    repeated with it; runs of short lines are sure to be found from ``window`` lines on.
    A document left without a line keeps an empty text. Null
    and empty texts, and rows with a null doc_id, stay as they are. Rows that
    repeat a doc_id count as one document and lose the same lines. All columns of
    ``docs`` are returned, a ``removed_lines`` of its own replaced.
    """
    texts = docs.select("doc_id", F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    id_name, cut_name = (_free_name(name, docs.columns) for name in ("_doc_id", "_lines"))
    cuts = repeated_lines(texts, least_chars, window).withColumnsRenamed({"doc_id": id_name, "lines": cut_name})
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut_name))
    shorter = F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    return docs.join(cuts, F.col("doc_id") == F.col(id_name), "left").select(
        *[c for c in docs.columns if c not in ("text", "removed_lines")],
        F.when(F.col(cut_name).isNull(), F.col("text")).otherwise(shorter).alias("text"),
        F.coalesce(F.size(cut_name), F.lit(0)).alias("removed_lines"),
    )
