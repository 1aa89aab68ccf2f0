"""Even shards, few moved bytes and unchanged rows, on made-up texts."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shift_audit.llm.resharding import capacities, cheapest_flow, read_shards, reshard, shard_index

SCHEMA = "doc_id long, text string, size string, block int, shard int"


def test_flow_is_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(30):
        supply, cost = rng.integers(0, 4, 2), rng.integers(0, 5, (2, 3)).astype(float)
        demand = np.bincount(rng.integers(0, 3, supply.sum()), minlength=3)
        flow = cheapest_flow(supply, demand, cost)
        splits = [[s for s in itertools.product(range(n + 1), repeat=3) if sum(s) == n] for n in supply]
        every = [np.array(pair) for pair in itertools.product(*splits) if (np.sum(pair, axis=0) == demand).all()]
        assert any((flow == one).all() for one in every)
        assert (flow * cost).sum() == min((one * cost).sum() for one in every)


def test_capacities_leave_shards_near_their_share():
    assert capacities([100, 101, 140, 59], 4, 0.05) == [100, 101, 100, 99]
    assert capacities([104, 104, 104, 88], 4, 0.05) == [100, 100, 100, 100]
    assert capacities([10, 10], 3, 0.0) == [7, 7, 6]


@pytest.mark.parametrize("shards", [2, 5, 7])
def test_rows_are_spread_evenly_and_unchanged(spark, scratch_dir, shards):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 400), "a", 2, rng.choice([0, 0, 0, 1, 2, 4])) for i in range(600)]
    rows += [(None, None, None, None, 1), (7, "x", "a", 2, 0), (7, "x", "a", 2, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    source, target = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    docs.write.partitionBy("shard").parquet(source)
    spread = reshard(spark, source, target, docs.schema, shards)
    assert Counter(tuple(r)[:4] for r in spread.select(docs.columns).collect()) == Counter(r[:4] for r in rows)

    index = shard_index(spread).collect()
    bytes_of, slots = Counter(), {}
    for r in index:
        bytes_of[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A shard may be off by a hundredth of its share, and by one text.
    assert max(bytes_of.values()) - min(bytes_of.values()) < 0.02 * sum(bytes_of.values()) / shards + 816
    texts = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in index) == texts


def test_even_shards_stay_where_they_are(spark, scratch_dir):
    rows = [(i, "x" * 84, "a", 1, i % 3) for i in range(300)] + [(1000 + i, "x" * 84, "a", 1, 3) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    source, target = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    docs.write.partitionBy("shard").parquet(source)
    reshard(spark, source, target, docs.schema, 5)
    assert sorted(f for f in os.listdir(os.path.join(target, "data")) if f.startswith("shard")) == ["shard=3", "shard=4"]
    assert read_shards(spark, target, docs.schema).filter("shard < 3").count() == 300


def test_an_empty_table_gives_empty_shards(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    source, target = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    docs.write.partitionBy("shard").parquet(source)
    assert shard_index(reshard(spark, source, target, docs.schema, 3)).count() == 0
