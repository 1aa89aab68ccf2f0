"""Trie of the turns that conversations share from their start.

The trie is built from its deepest nodes up. At each depth the conversations that
end there join the nodes left over from below; equal prefixes are merged into one
node, which is complete at once; then every node loses its last turn and counts
towards its parent.

A task does this for whole subtrees of at most ``SUBTREE`` different sequences. The
prefixes above them take the subtrees' totals as new, shorter sequences, one for
each prefix, and the next pass goes on from there. Each pass leaves a small
fraction of the sequences, so a few passes reach the root at any size, and a
first turn that most conversations share loads no single task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shift_audit.session import saved

# Most different sequences whose subtree one task builds.
SUBTREE = 10_000
# Conversation ids that are sorted and joined at a time, by range of ids.
ID_RANGE = 10_000

PATHS = "conv_id long, path array<binary>, lengths array<long>"
NODES = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, is_top boolean"
)
TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def collect_turns(messages: DataFrame) -> DataFrame:
    """conv_id and its turns, an array of (role, text), ordered by turn number, role and text.

    A null turn number comes first, and a null role or text becomes empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return (
        messages.select("conv_id", "turn", role, text)
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    )


def _prefix_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every prefix of each conversation, the empty one first, and its last text's length."""
    for batch in batches:
        paths, lengths = [], []
        for turns in batch["turns"].to_pylist():
            digest = hashlib.blake2b(digest_size=16)
            path, sizes = [digest.digest()], [0]
            for turn in turns or ():
                role, text = (turn["role"] or "").encode(), turn["text"] or ""
                digest.update(b"%d:%b%d:%b" % (len(role), role, len(text), text.encode()))
                path.append(digest.digest())
                sizes.append(len(text))
            paths.append(path)
            lengths.append(sizes)
        columns = [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(lengths, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "lengths"])


def _hash_sorted_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, given in order as pieces of comma-separated text."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    yield _digest_batch([] if current is None else [(current, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
        ["node", "ends_sha256"],
    )


def _peel(sequences: list[dict]) -> pa.RecordBatch:
    """All nodes of some whole subtrees, from the sequences below their tops.

    A sequence brings the totals of what lies below its end. ``top`` is the depth
    at which its subtree begins.
    """
    ending = defaultdict(list)
    for sequence in sequences:
        ending[len(sequence["path"]) - 1].append(sequence)
    done, level = [], {}
    for depth in range(max(ending), -1, -1):
        below, level = level.values(), {}
        for part in [*below, *ending.pop(depth, ())]:
            node = level.get(part["path"][depth])
            if node is None:
                node = level[part["path"][depth]] = dict.fromkeys(TOTALS, 0)
                node.update({c: part[c] for c in ("path", "lengths", "top", "conv_id")})
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["n_convs"] += part["n_convs"]
            node["n_leaves"] += part["n_leaves"]
            node["saved_tokens"] += part["saved_tokens"]
            node["n_children"] += part.get("child", part["n_children"])
        for digest, node in level.items():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["lengths"][depth]
            parent = node["path"][depth - 1] if depth else None
            done.append((digest, parent, depth, *(node[c] for c in TOTALS), depth == node["top"]))
            node["child"] = 1
        level = {digest: node for digest, node in level.items() if node["top"] < depth}
    types = [pa.binary(), pa.binary(), *[pa.int64()] * (1 + len(TOTALS)), pa.bool_()]
    names = ["node", "parent", "depth", *TOTALS, "is_top"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sequences that arrive sorted by subtree, a few whole subtrees at a time."""
    waiting: list[dict] = []
    for batch in batches:
        rows = batch.to_pylist()
        if not rows:
            continue
        last = rows[-1]["subtree"]
        whole = [r for r in rows if r["subtree"] != last]
        if waiting and (whole or waiting[-1]["subtree"] != last):
            yield _peel(waiting + whole)
            waiting = []
        elif whole:
            yield _peel(whole)
        waiting += rows[len(whole) :]
    if waiting:
        yield _peel(waiting)


def prefix_trie(conversations: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` has a conv_id and turns, an array of (role, text); ``collect_turns``
    makes it from a table of turns. Null or no turns make a member of the root only,
    a null role or text counts as empty, rows that repeat a conv_id count one by one,
    and rows with a null one are left out. Other columns are not read. No rows give no rows.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (conversations
    that start so), n_children, n_leaves (childless nodes at or below), saved_tokens
    (characters that storing each shared turn once saves, at and below), ends_sha256
    (hash of the comma-separated ids of the conversations that end here).
    """
    known = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turns")
    paths = saved(known.mapInArrow(_prefix_digests, PATHS), "conversation-prefixes")
    end = F.element_at("path", -1)

    id_text = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = (
        paths.groupBy(end.alias("node"), F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
        .agg(F.array_join(id_text, ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .select("node", "ids")
    )
    ends = pieces.mapInArrow(_hash_sorted_ids, "node binary, ends_sha256 string")

    no = F.lit(0).cast("long")
    sequences = saved(
        paths.groupBy(end.alias("node")).agg(
            F.any_value("path").alias("path"),
            F.any_value("lengths").alias("lengths"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            *[F.any_value(no).alias(c) for c in TOTALS[2:]],
        ),
        "sequences",
    )
    passes = []
    while sequences is not None:
        nodes, sequences = _one_pass(sequences, subtree)
        passes.append(nodes)
    nodes = passes[0]
    for more in passes[1:]:
        nodes = nodes.unionByName(more)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(parents, "parent", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )


def _one_pass(sequences: DataFrame, subtree: int) -> tuple[DataFrame, DataFrame | None]:
    """Nodes of all subtrees with at most ``subtree`` sequences, and the sequences left above them."""
    prefixes = sequences.select("node", F.posexplode("path").alias("depth", "prefix"))
    large = saved(prefixes.groupBy("prefix").count().filter(F.col("count") > subtree), "large-prefixes")
    above = prefixes.join(large, "prefix").groupBy("node").agg((F.max("depth") + 1).alias("top"))
    placed = saved(sequences.join(above, "node", "left").fillna(0, "top"), "placed-sequences")
    inside = F.col("top") < F.size("path")
    nodes = (
        placed.filter(inside)
        .select(F.get("path", F.col("top")).alias("subtree"), "top", "path", "lengths", *TOTALS)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(_peel_subtrees, NODES)
    )
    nodes = saved(nodes, "trie-nodes")
    if large.isEmpty():
        return nodes, None

    # What lies below each large prefix becomes one sequence that ends there.
    own = [F.when(~inside, F.col(c)).alias(c) for c in TOTALS]
    cut = [F.slice(c, F.lit(1), F.col("top")).alias(c) for c in ("path", "lengths")]
    ended = placed.filter("top > 0").select(F.get("path", F.col("top") - 1).alias("node"), *cut, *own)
    children = F.lit(1).cast("long").alias("n_children")
    tops = nodes.filter("is_top").select(
        F.col("parent").alias("node"), "conv_id", "n_convs", children, "n_leaves", "saved_tokens"
    )
    rest = (
        ended.unionByName(tops, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.any_value("path", F.lit(True)).alias("path"),
            F.any_value("lengths", F.lit(True)).alias("lengths"),
            F.min("conv_id").alias("conv_id"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS[1:]],
        )
    )
    return nodes, saved(rest, "sequences")
