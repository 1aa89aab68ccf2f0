"""Stored tables with one row per key, kept current by merges and compaction.

A store is a folder of parts and a manifest. A merge writes the new rows of the keys
it changes as one more part; of a key's rows, the one merged last counts. Compaction
writes these rows as a single part. Either ends with one new manifest file, which
names the parts that now make up the store. So readers see the state before or after,
and a job that stops halfway leaves the store as it was.

One job may write to a store at a time; a second one fails at its manifest. Parts that
the latest manifest leaves out are listed by ``unused_parts`` and are never deleted here.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"
# Number of the commit that wrote a row.
COMMIT = "commit_number"


@dataclass(frozen=True)
class StoredTable:
    """Name, columns (as a schema text) and keys of a table in a store.

    ``section`` is a column that follows from the keys and has few values, such as a
    week. Rows lie in folders by section, and a merge reads those of its rows only.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    section: str


def _state(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the latest commit, 0 for a new store, and the parts of each table."""
    try:
        manifests = spark.read.schema("name string, part string, commit long").parquet(posixpath.join(root, MANIFEST))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    number = manifests.agg(F.max("commit")).first()[0]
    parts: dict[str, list[str]] = {}
    for row in manifests.filter(F.col("commit") == number).collect():
        parts.setdefault(row["name"], []).append(row["part"])
    return number, parts


def _commit(spark: SparkSession, root: str, number: int, parts: dict[str, list[str]]) -> None:
    rows = [(name, part) for name, names in parts.items() for part in names]
    manifest = spark.createDataFrame(rows, "name string, part string").coalesce(1)
    manifest.write.parquet(posixpath.join(root, MANIFEST, f"commit={number}"))


def _write_part(rows: DataFrame, root: str, table: StoredTable) -> str:
    part = uuid.uuid4().hex
    rows.hint("rebalance", table.section).write.partitionBy(table.section).parquet(posixpath.join(root, table.name, part))
    return part


def _newest(spark: SparkSession, root: str, table: StoredTable, parts: list[str], sections: list | None) -> DataFrame:
    """The row of each key that was merged last, with its commit."""
    rows = spark.createDataFrame([], f"{table.schema}, {COMMIT} long")
    for part in parts:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(posixpath.join(root, table.name, part)))
    if sections is not None:
        rows = rows.filter(F.col(table.section).isin(sections))
    if len(parts) < 2:
        return rows
    newest = rows.groupBy(*table.keys).agg(F.max_by(F.struct(*rows.columns), COMMIT).alias("newest"))
    return newest.select("newest.*")


def read_store(spark: SparkSession, root: str, table: StoredTable, sections: list | None = None) -> DataFrame:
    """Current row of every key, or of the keys in some sections."""
    return _newest(spark, root, table, _state(spark, root)[1].get(table.name, []), sections).drop(COMMIT)


def merge(
    changes: DataFrame,
    root: str,
    table: StoredTable,
    fold: Callable[[DataFrame], DataFrame],
    beside: tuple[StoredTable, DataFrame] | None = None,
) -> None:
    """Merge ``changes``, with the columns of ``table``, into the stored rows of the same keys.

    ``fold`` takes stored and new rows together and returns one row per key.
    ``beside`` adds rows with new keys to another table in the same commit.
    """
    spark = changes.sparkSession
    number, parts = _state(spark, root)
    sections = [r[0] for r in changes.select(table.section).distinct().collect()]
    if not sections:
        return
    stored = _newest(spark, root, table, parts.get(table.name, []), sections).drop(COMMIT)
    touched = stored.join(changes.select(*table.keys).distinct(), list(table.keys), "left_semi")
    written = [(table, fold(touched.unionByName(changes))), *([beside] if beside else [])]
    for target, rows in written:
        part = _write_part(rows.withColumn(COMMIT, F.lit(number + 1).cast("long")), root, target)
        parts.setdefault(target.name, []).append(part)
    _commit(spark, root, number + 1, parts)


def compact(spark: SparkSession, root: str, tables: list[StoredTable]) -> None:
    """Write the current rows of each table as one part, and switch to these parts at once."""
    number, parts = _state(spark, root)
    for table in tables:
        if len(parts.get(table.name, [])) > 1:
            parts[table.name] = [_write_part(_newest(spark, root, table, parts[table.name], None), root, table)]
    _commit(spark, root, number + 1, parts)


def unused_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders of parts that earlier manifests name and the latest does not."""
    used = {(name, part) for name, names in _state(spark, root)[1].items() for part in names}
    manifests = spark.read.parquet(posixpath.join(root, MANIFEST)).select("name", "part").distinct()
    return sorted(posixpath.join(root, r["name"], r["part"]) for r in manifests.collect() if tuple(r) not in used)
