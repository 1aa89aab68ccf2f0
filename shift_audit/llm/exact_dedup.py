"""Exact duplicates of whole texts, white space aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.session import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of equal texts, the one that was longest in code
    points before white space was removed stays, then the smallest doc_id.

    Documents are grouped by ``hash_of`` their text. The texts themselves are
    then compared within each hash: grouping by hash and text collapses equal
    ones before the shuffle, however many there are, and a hash left with two
    texts is a collision, whose groups are told apart by SHA-256.

    A null doc_id stays only where its group has no other. Rows that repeat a
    doc_id count one by one but cannot be told apart, so all or none of them
    are kept. Other columns of ``docs`` are not read; no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normal = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("length"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("normal"),
    ).withColumn("hash", hash_of(F.col("normal")))
    marked = saved(
        normal.select("doc_id", "length", "hash", F.unhex(F.sha2("normal", 256)).alias("sha256")), "text-digests"
    )
    collisions = normal.groupBy("hash", "normal").count().groupBy("hash").count().filter("count > 1")
    keyed = marked.join(collisions.select("hash", F.lit(True).alias("collides")), "hash", "left").select(
        "doc_id",
        "length",
        "sha256",
        F.when(F.col("collides"), F.concat("hash", "sha256")).otherwise(F.col("hash")).alias("key"),
    )
    keyed = saved(keyed, "text-keys")
    first = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id"))["doc_id"]
    groups = keyed.groupBy("key").agg(first.alias("keep_id"), F.count("*").alias("group_size"))
    copies = saved(groups.filter("group_size > 1"), "text-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return keyed.join(copies, "key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
