"""Resharding: cheapest flows against all flows, and documents that arrive whole, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.llm.shards import cheapest_flow, even_capacities, read_shards, reshard, store_shards

SCHEMA = "doc_id long, text string, shard string, slot long, size int, file string"


def least_cost(supply: list[int], demand: list[int], cost: np.ndarray) -> int:
    """Price of the cheapest of all flows, by trying what the first supplier can send."""
    if not supply:
        return 0
    ways = (w for w in product(*(range(min(supply[0], d) + 1) for d in demand)) if sum(w) == supply[0])
    return min(int(np.dot(w, cost[0])) + least_cost(supply[1:], [d - x for d, x in zip(demand, w, strict=True)], cost[1:]) for w in ways)


def test_flow_is_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n, m = rng.integers(1, 4, 2)
        supply, demand = rng.multinomial(7, np.ones(n) / n), rng.multinomial(7, np.ones(m) / m)
        cost = rng.integers(0, 6, (n, m))
        flow = cheapest_flow(supply, demand, cost)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == demand).all()
        assert (flow * cost).sum() == least_cost(supply.tolist(), demand.tolist(), cost)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [None, "", "é" * 3000, *["a copy"] * 40, *("x" * rng.randrange(1, 400) for _ in range(400))]
    return [(i if i % 50 else None, t, "s", 1, i, "f") for i, t in enumerate(texts)] + [(3, "twice", "s", 1, 2, "f")] * 2


def contents(files) -> dict[int, list]:
    shards = defaultdict(list)
    for r in read_shards(files, f"struct<{SCHEMA.replace(' ', ':').replace(',:', ',')}>").collect():
        shards[r["shard"]].append((r["slot"], tuple(r["document"]), r["size"]))
    return {shard: sorted(docs, key=lambda d: d[0]) for shard, docs in shards.items()}


def test_resharding_moves_little_and_keeps_every_document(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    old = store_shards(docs, F.when(F.col("doc_id") % 2 == 0, 0).otherwise(F.pmod("doc_id", F.lit(5)) + 1).cast("int"), size)
    old = old.where("shard is not null")
    schema = docs.schema.simpleString()
    before = {r["shard"]: r["bytes"] for r in old.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    for shards in (3, 6, 9):
        capacities = even_capacities(old, shards)
        new = reshard(old, schema, capacities)
        held, was = contents(new), contents(old)
        assert Counter(d[1] for docs in held.values() for d in docs) == Counter(d[1] for docs in was.values() for d in docs)
        for shard, found in held.items():
            assert [slot for slot, *_ in found] == list(range(len(found)))
            assert abs(sum(d[2] for d in found) - capacities[shard]) < 200
        kept = {r["file"] for r in old.collect()} & {r["file"] for r in new.collect()}
        least = sum(max(0, b - (capacities[s] if s < shards else 0)) for s, b in before.items())
        home = {(d[1], s) for s, docs in was.items() for d in docs}
        moved = sum(d[2] for s, docs in held.items() for d in docs if (d[1], s) not in home)
        assert kept and moved < least + 200 * shards


def test_even_shards_stay_untouched(spark):
    docs = spark.createDataFrame([(i, "same size", "s", 1, 1, "f") for i in range(40)], SCHEMA)
    old = store_shards(docs, F.col("doc_id") % 4, F.octet_length("text"))
    assert sorted(reshard(old, docs.schema.simpleString(), even_capacities(old, 4)).collect()) == sorted(old.collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    old = store_shards(docs, F.lit(0), F.lit(1))
    new = reshard(old, docs.schema.simpleString(), even_capacities(old, 16))
    assert new.isEmpty() and read_shards(new, docs.schema.simpleString()).isEmpty()
