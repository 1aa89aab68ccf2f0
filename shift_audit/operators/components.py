"""Connected components of a graph given as links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Alternates two steps until the links stop changing. In the first, every
    node ties its larger neighbours to the smallest node it knows; in the
    second, it does so for itself and its smaller neighbours. Each pair of steps
    shortens the longest path by a constant factor, so the rounds grow with
    the logarithm of the longest chain, and no node's neighbours are gathered
    in one place. Rows with a null key and links from a node to itself are
    ignored.
    """
    tied = saved(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    before = None
    while (state := _digest(tied)) != before:
        before = state
        both = tied.unionByName(tied.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "nearest")
        larger = saved(
            tied.join(nearest.withColumnRenamed("u", "v"), "v")
            .select("u", F.col("least").alias("v"))
            .distinct(),
            "larger",
        )
        own = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(own, "u").filter(F.col("v") != F.col("least")).select(F.col("v").alias("u"), "least")
        tied = saved(smaller.unionByName(own).select("u", F.col("least").alias("v")).distinct(), "links")
    members = tied.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = tied.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def _digest(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
