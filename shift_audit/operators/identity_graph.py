"""Linking emails, provider numbers and institution IDs into trainee identities.

Every shift row links its email and provider number (npi); every roster row
links its email, npi and institution ID. Identities are the connected
groups of these values, however long the chain of links.

The groups are the connected components of these links
(``operators/components.py``), found in a number of rounds that grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.functions.text import email_key, strip
from shift_audit.operators.components import connected_components
from shift_audit.session import saved

# Node kinds in the order an identity is named by: the smallest email of
# the group, else the smallest npi, else the smallest institution ID.
NODE_TYPES = ("email", "npi", "person_id")


def node_key(kind: str, value: Column) -> Column:
    """Sortable node key: the kind's rank, then the value in code-point order."""
    rank = NODE_TYPES.index(kind)
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(str(rank)), value))


def _row_links(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Edges joining every node of a row to the row's smallest node."""
    arr = F.array_compact(F.array(*keys))
    return (
        df.select(arr.alias("_nodes"))
        .filter(F.size("_nodes") >= 1)
        .select(F.array_min("_nodes").alias("src"), F.explode("_nodes").alias("dst"))
        .distinct()
    )


def identity_edges(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct (src, dst) links between node keys, self-links included for lone nodes."""
    shift_links = _row_links(
        shifts,
        [node_key("email", email_key("email")), node_key("npi", strip("npi"))],
    )
    roster_links = _row_links(
        roster,
        [
            node_key("email", email_key("email")),
            node_key("npi", strip("npi")),
            node_key("person_id", F.col("person_id")),
        ],
    )
    return shift_links.unionByName(roster_links).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node key of the node's group."""
    edges = saved(edges, "identity-edges")
    groups = connected_components(edges, "src", "dst")
    return (
        edges.select(F.col("dst").alias("node"))
        .distinct()
        .join(groups, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )


def link_identities(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per node: node_type, node value and the identity that names its group."""
    labels = connected_labels(identity_edges(shifts, roster))
    kind = F.substring("node", 1, 1).cast("int")
    return labels.select(
        F.element_at(F.array(*[F.lit(t) for t in NODE_TYPES]), kind + 1).alias("node_type"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(label, 2)").alias("identity"),
        F.substring("label", 1, 1).alias("_identity_rank"),
    )


def attribute_keyless_shifts(shifts: DataFrame, identities: DataFrame) -> DataFrame:
    """Shifts without an email, attributed to a trainee through their npi's identity.

    The identity is given only when the npi's group contains an email;
    otherwise it is null.
    """
    npis = identities.filter(F.col("node_type") == "npi").select(
        F.col("node").alias("npi"),
        F.when(F.col("_identity_rank") == "0", F.col("identity")).alias("identity"),
    )
    keyless = shifts.filter(
        (F.col("email").isNull() | (strip("email") == "")) & strip("npi").isNotNull()
    ).select("row_id", strip("npi").alias("npi"))
    return keyless.join(npis, "npi", "left").select("row_id", "npi", "identity")
