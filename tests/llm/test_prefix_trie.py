"""The trie of shared turns against a plain dictionary, on made-up conversations."""

import hashlib
import random

import pytest

from shift_audit.llm.prefix_trie import collect_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, node int"


def slow_trie(conversations):
    """Every column of every node, worked out node by node."""
    members, ends = {(): []}, {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        leaves = [a for a in subtree if not any(b[:-1] == a for b in subtree if b)]
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in subtree), len(leaves),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))  # one row of the trie
    return sorted(rows, key=str)


@pytest.mark.parametrize("subtree", [2, 10_000])
def test_trie_equals_brute_force(spark, subtree):
    rng = random.Random(5)
    texts = ["", "a", "é𝄞", "one, two"]
    turns = [tuple((rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 6))) for _ in range(60)]
    turns += [turns[0]] * 20 + [turns[1][:1] * 40, (("u", "ab"),), (("ua", "b"),)]
    conversations = [(k * 7919 - 50_000, t) for k, t in enumerate(turns)]
    rows = [(i, [*t], "x", 1) for i, t in conversations]
    rows[-1] = (rows[-1][0], [("ua", "b")], None, None)
    got = prefix_trie(spark.createDataFrame([*rows, (None, [("user", "a")], "x", 1)], SCHEMA), subtree).collect()
    assert sorted((tuple(r) for r in got), key=str) == slow_trie(conversations)


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(4, None, "", 1), (5, [], "", 1), (6, [(None, None)], "", 1)], SCHEMA)
    got = sorted(tuple(r)[:7] for r in prefix_trie(table).collect())
    assert got == [(4, 0, None, 3, 1, 1, 0), (6, 1, 4, 1, 0, 1, 0)]
    assert prefix_trie(table.limit(0)).count() == 0


def test_turns_are_collected_in_order(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 0, "user", "c"), (1, 1, "user", "a"), (1, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = collect_turns(table).first()["turns"]
    assert [tuple(t) for t in turns] == [("", ""), ("user", "c"), ("user", "a"), ("user", "a"), ("user", "b")]
