"""Min-max scaling and Lloyd's k-means over ``array<double>`` points.

Points stay on the executors.  Only centroids (k small vectors per run) come
to the driver: each iteration is one distributed assignment plus one
aggregate of per-cluster sums, and the new centroids go back into the plan as
literals (one run) or with the tasks, which compare whole batches of points with
them (many runs, bounded by the number of runs times k).  Ties between equally near centroids
go to the lowest centroid id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions.columns import squared_distance
from reelframe.operators.grouping import sample_k

Centroids = dict[int, list[float]]


def minmax_scale(df: DataFrame, cols: list[str], out: str = "kmeansnorm", keep: list[str] | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per feature over the whole frame, into one array.

    The bounds are one global aggregate (a single row); a constant feature
    scales to 0.5.
    """
    bounds = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    parts = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            parts.append(F.lit(0.5))
        else:
            parts.append((F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return df.select(*(keep or []), F.array(*parts).alias(out))


_CENTROIDS_TYPE = "array<struct<id:int,v:array<double>>>"


def centroid_literal(centroids: Centroids) -> Column:
    """Centroids as a literal ``array<struct<id:int, v:array<double>>>``, ascending by id."""
    if not centroids:
        return F.array().cast(_CENTROIDS_TYPE)
    return F.array(
        *[
            F.struct(F.lit(int(cid)).alias("id"), F.array(*[F.lit(float(x)) for x in vec]).alias("v"))
            for cid, vec in sorted(centroids.items())
        ]
    )


def nearest(point: Column, centroids: Column) -> Column:
    """Id of the nearest centroid."""
    return F.array_min(F.transform(centroids, lambda c: F.struct(squared_distance(point, c["v"]).alias("d"), c["id"].alias("id"))))["id"]


def kmeans_init(points: DataFrame, key: str, vec: str, k: int, seed: int) -> Centroids:
    """k distinct points drawn uniformly by a seeded hash order, numbered 1..m (m <= k)."""
    picked = sample_k(points.select(key, vec), key, k, seed).orderBy("_rank").collect()
    return {int(r["_rank"]): [float(x) for x in r[vec]] for r in picked}


def kmeans_assign(points: DataFrame, vec: str, centroids: Centroids, out: str = "cluster") -> DataFrame:
    return points.withColumn(out, nearest(F.col(vec), centroid_literal(centroids)))


def _cluster_means(assigned: DataFrame, vec: str, dims: int, keys: list[str]) -> DataFrame:
    return assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"), *[F.avg(F.col(vec)[i]).alias(f"m{i}") for i in range(dims)])


def kmeans_update(assigned: DataFrame, vec: str, centroids: Centroids, cluster: str = "cluster") -> tuple[Centroids, dict[int, int]]:
    """Mean of each cluster's points; a cluster with no points keeps its position."""
    if not centroids:
        return {}, {}
    dims = len(next(iter(centroids.values())))
    rows = _cluster_means(assigned, vec, dims, [cluster]).collect()
    moved = dict(centroids)
    counts = {cid: 0 for cid in centroids}
    for r in rows:
        moved[int(r[cluster])] = [float(r[f"m{i}"]) for i in range(dims)]
        counts[int(r[cluster])] = int(r["points"])
    return moved, counts


def _shift(a: Centroids, b: Centroids) -> float:
    return max((sum((x - y) ** 2 for x, y in zip(a[c], b[c])) ** 0.5 for c in a), default=0.0)


@dataclass
class Fit:
    """Result of one k-means run."""

    centroids: Centroids  # final positions
    assigned_with: Centroids  # centroids used by the last assignment
    counts: dict[int, int] = field(default_factory=dict)
    iterations: int = 0


def kmeans_fit(points: DataFrame, vec: str, start: Centroids, max_iter: int = 100, tol: float = 1e-9) -> Fit:
    """Assign and update until no centroid moves by more than ``tol`` (or ``max_iter``).

    ``points`` should be cached or stored by the caller: every iteration
    scans it once.
    """
    current = dict(start)
    fit = Fit(current, current)
    if not current:
        return fit
    for it in range(1, max_iter + 1):
        assigned = kmeans_assign(points, vec, current)
        moved, counts = kmeans_update(assigned, vec, current)
        fit = Fit(moved, current, counts, it)
        if _shift(current, moved) <= tol:
            break
        current = moved
    return fit


def kmeans_sse(points: DataFrame, vec: str, fit: Fit) -> DataFrame:
    """Sum of squared distances to the final centroid of each point's last assignment."""
    assigned = kmeans_assign(points, vec, fit.assigned_with)
    final = centroid_literal(fit.centroids)
    own = F.filter(final, lambda c: c["id"] == F.col("cluster"))[0]["v"]
    return assigned.agg(F.coalesce(F.sum(squared_distance(F.col(vec), own)), F.lit(0.0)).alias("sse"))


# ---------------------------------------------------------------------------
# Many runs at once
# ---------------------------------------------------------------------------

Runs = dict[tuple[str, int], Centroids]


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row per vector, one column per centroid."""
    total = np.zeros((len(vectors), len(centroids)))
    for i in range(vectors.shape[1]):
        total += (vectors[:, i, None] - centroids[None, :, i]) ** 2
    return total


def _assigned(batches: Iterable[pa.RecordBatch], runs: Runs, tie: float) -> Iterator[tuple]:
    """For each batch and run: the batch, the run, the rows of its group, their vectors, and the place of each one's centroid.

    A batch starts with the group and the vector.  Centroids are in ascending order of their
    ids, so the first of those that tie has the lowest.
    """
    of_group: dict[str, list[tuple[int, np.ndarray]]] = {}
    for (group, k), cents in runs.items():
        if cents:
            of_group.setdefault(group, []).append((k, np.array([cents[c] for c in sorted(cents)], dtype=float)))
    for batch in batches:
        for group, fits in of_group.items():
            rows = np.flatnonzero(pc.fill_null(pc.equal(batch.column(0), group), False).to_numpy(zero_copy_only=False))
            if not len(rows):
                continue
            vectors = batch.column(1).take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            for k, cents in fits:
                far = _squared_distances(vectors, cents)
                yield batch, (group, k), rows, vectors, (far <= far.min(axis=1, keepdims=True) + tie).argmax(axis=1)


def kmeans_init_many(points: DataFrame, group: str, key: str, vec: str, ks: list[int], seed: int) -> dict[tuple[str, int], Centroids]:
    """Seed every ``(group, k)`` run at once: a seeded random sample of k points per run."""
    # One copy of each point per k, from a literal list of the k values.
    per_k = points.select(group, key, vec, F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    score = F.xxhash64(F.lit(seed), F.col("k"), F.col(key))
    w = Window.partitionBy(group, "k").orderBy(score, F.col(key))
    # The literal bound lets Spark keep at most max(ks) rows per run in each task before the shuffle.
    ranked = per_k.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max(ks))
    picked = ranked.where(F.col("_rank") <= F.col("k"))
    runs: dict[tuple[str, int], Centroids] = {}
    for r in picked.select(group, "k", "_rank", vec).collect():
        runs.setdefault((r[group], int(r["k"])), {})[int(r["_rank"])] = [float(x) for x in r[vec]]
    return runs


def kmeans_fit_many(
    points: DataFrame,
    group: str,
    vec: str,
    start: dict[tuple[str, int], Centroids],
    max_iter: int = 100,
    tol: float = 1e-9,
    tie: float = 0.0,
) -> dict[tuple[str, int], Fit]:
    """Advance every run in each pass over the points; converged runs drop out.

    Equal points count as one with a weight, so a pass reads distinct points only.

    Each task sums up its points per centroid.  The centroids go to the tasks; their
    size is the number of runs times k vectors, fixed by the parameters, not the data.
    """
    # The distinct points may be few bytes, but each pass compares them with every centroid of their group.
    points = points.groupBy(group, vec).agg(F.count(F.lit(1)).alias("_weight")).repartition(points.sparkSession.sparkContext.defaultParallelism).cache()
    vectors = [v for cents in start.values() for v in cents.values()]
    dims = len(vectors[0]) if vectors else 0
    active = {run: dict(c) for run, c in start.items() if c}
    fits = {run: Fit(dict(c), dict(c)) for run, c in start.items()}
    sums = ", ".join(f"s{i} double" for i in range(dims))
    for it in range(1, max_iter + 1):
        if not active:
            break

        def summed(batches: Iterable[pa.RecordBatch], runs: Runs = active) -> Iterator[pa.RecordBatch]:
            for batch, (name, k), rows, found, place in _assigned(batches, runs, tie):
                ids, weight = sorted(runs[(name, k)]), batch.column(2).to_numpy()[rows]
                n = np.bincount(place, weight, len(ids))
                totals = [np.bincount(place, found[:, i] * weight, len(ids)) for i in range(dims)]
                columns = [pa.array([name] * len(ids)), pa.array([k] * len(ids), pa.int32()), pa.array(ids, pa.int32()), pa.array(n.astype("int64"))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, totals)], names=["group", "k", "cluster", "points", *[f"s{i}" for i in range(dims)]])

        parts = points.select(group, vec, "_weight").mapInArrow(summed, f"group string, k int, cluster int, points bigint, {sums}")
        rows = parts.groupBy("group", "k", "cluster").agg(F.sum("points").alias("points"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dims)]).where("points > 0").collect()
        moved = {run: dict(c) for run, c in active.items()}
        counts = {run: {cid: 0 for cid in c} for run, c in active.items()}
        for r in rows:
            run = (r["group"], int(r["k"]))
            moved[run][int(r["cluster"])] = [float(r[f"s{i}"]) / r["points"] for i in range(dims)]
            counts[run][int(r["cluster"])] = int(r["points"])
        still = {}
        for run, cents in active.items():
            fits[run] = Fit(moved[run], cents, counts[run], it)
            if _shift(cents, moved[run]) > tol:
                still[run] = moved[run]
        active = still
    points.unpersist()
    return fits


def kmeans_final_assignment(points: DataFrame, group: str, key: str, vec: str, fits: dict[tuple[str, int], Fit], tie: float = 0.0) -> DataFrame:
    """Each point's cluster in its run's last iteration and its squared distance to that final centroid."""
    used, finals = {run: f.assigned_with for run, f in fits.items()}, {run: f.centroids for run, f in fits.items()}
    schema = T.StructType([T.StructField("group", T.StringType()), T.StructField("k", T.IntegerType()), points.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("sq", T.DoubleType())])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, run, rows, vectors, place in _assigned(batches, used, tie):
            ids = sorted(finals[run])
            own = np.array([finals[run][c] for c in ids], dtype=float)[place]
            far = np.zeros(len(rows))
            for i in range(vectors.shape[1]):
                far += (vectors[:, i] - own[:, i]) ** 2
            group_k = [pa.array([run[0]] * len(rows)), pa.array(np.full(len(rows), run[1], "int32"))]
            yield pa.RecordBatch.from_arrays([*group_k, batch.column(2).take(pa.array(rows)), pa.array(np.array(ids, "int32")[place]), pa.array(far)], names=schema.names)

    return points.select(group, vec, key).mapInArrow(placed, schema)
