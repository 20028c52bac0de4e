"""Approximate nearest neighbours by inner product, over stable random projections.

Vectors get one more coordinate that gives all the same length, so that the largest inner
product is the smallest distance.  Gaussian projections to a few dimensions keep
distances up to a chi-square factor.  A kd-tree over the projections hands out the
vectors near a query's projection in growing distance; each is verified on the original
vectors, until the chi-square test says that what is left can hardly be nearer than the
neighbours found.
"""

from __future__ import annotations

from math import ceil, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import stored, table

DIMENSIONS = 8  # even, for the closed form of the chi-square distribution
CERTAINTY = 0.99
LEAF = 32
SHARD = 50_000
QUERY_BLOCK = 5_000


def chi_square(x: np.ndarray) -> np.ndarray:
    """Probability that a chi-square variable of DIMENSIONS degrees is at most x."""
    half = np.asarray(x, np.float64) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Leaves of a kd-tree with median splits: (point order, leaf starts, lowest and highest corners)."""
    order, starts, todo = np.arange(len(points)), [], [(0, len(points))]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF:
            starts.append(a)
            continue
        own = points[order[a:b]]
        axis = int(np.argmax(np.ptp(own, axis=0)))
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, axis], middle)]
        todo += [(a, a + middle), (a + middle, b)]
    starts = np.sort(starts)
    return order, starts, np.minimum.reduceat(points[order], starts), np.maximum.reduceat(points[order], starts)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, seed: int = 0) -> list[tuple[int, int, float]]:
    """(query id, vector id, inner product) of the k nearest found for each query, its own id left out."""
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    full = np.column_stack([vectors, np.sqrt(longest - squares)])
    projection = np.random.default_rng(seed).standard_normal((full.shape[1], DIMENSIONS))
    order, starts, low, high = kd_leaves(full @ projection)
    vectors, ids = vectors[order], ids[order]
    ends = np.append(starts[1:], len(ids))
    found = []
    for query, own in zip(queries, query_ids, strict=True):
        at = query @ projection[:-1]
        away = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)
        nearest = np.argsort(away)
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        done, step = 0, 8
        while done < len(nearest):
            leaves = nearest[done : done + step]
            rows = np.concatenate([np.arange(starts[i], ends[i]) for i in leaves])
            rows = rows[ids[rows] != own]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, vectors[rows] @ query)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            done, step = done + len(leaves), step * 2
            if done < len(nearest) and len(best) == k:
                distance = query @ query + longest - 2 * best[-1]
                if distance <= 0 or chi_square(away[nearest[done]] / distance) >= CERTAINTY:
                    break
        found += [(int(own), int(i), float(s)) for i, s in zip(best_ids, best, strict=True)]
    return found


def nearest_vectors(vectors: DataFrame, is_query: str, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors of every row for which the SQL condition ``is_query`` on ``id`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product in
    double precision), ties going to the smaller id.  Rows without an id, and vectors that
    are null, zero or hold null or non-finite components, take no part; only vectors of
    equal length are compared.  All vectors are indexed, in shards of about 50,000, and
    each block of queries visits each shard.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).dropna().where(sound)
    rows = stored(rows.withColumn("size", F.size("v")), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    copies = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    indexed = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "indexed-vectors")
    queries = rows.where(is_query)
    shards, blocks = max(1, ceil(indexed.count() / SHARD)), max(1, ceil(queries.count() / QUERY_BLOCK))
    indexed = indexed.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = search(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(held["v"]), held["id"].to_numpy(), k) if len(asked) and len(held) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["size", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInPandas(find, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_vectors(table(spark, folder, "embeddings"), "id % 20 = 0", 20)
