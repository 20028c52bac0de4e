"""K-means, frequent itemsets and dependency discovery against brute-force results."""

from __future__ import annotations

import itertools
import random
import tempfile
import time

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reelframe.operators import itemsets as fi
from reelframe.operators import kmeans as km

# --- k-means -------------------------------------------------------------------


def _points(spark, pts):
    return spark.createDataFrame([(i + 1, [float(x), float(y)]) for i, (x, y) in enumerate(pts)], "title_id long, kmeansnorm array<double>")


def _lloyd(points: np.ndarray, cents: dict[int, np.ndarray], max_iter=100, tol=1e-9):
    ids = sorted(cents)
    cur = {i: cents[i].copy() for i in ids}
    for it in range(1, max_iter + 1):
        d = np.stack([((points - cur[i]) ** 2).sum(axis=1) for i in ids], axis=1)
        lab = np.array(ids)[d.argmin(axis=1)]
        new = {i: (points[lab == i].mean(axis=0) if (lab == i).any() else cur[i]) for i in ids}
        shift = max(np.sqrt(((new[i] - cur[i]) ** 2).sum()) for i in ids)
        sse = sum(((points[lab == i] - new[i]) ** 2).sum() for i in ids)
        if shift <= tol:
            return new, it, sse
        cur = new
    return cur, max_iter, sse


def test_tie_goes_to_lowest_centroid_and_empty_cluster_stays(spark):
    points = _points(spark, [(0, 0), (1, 0)])
    fit = km.kmeans_fit(points, "kmeansnorm", {1: [0.5, 0.0], 2: [0.5, 0.0]})
    assert fit.counts == {1: 2, 2: 0}
    assert fit.centroids[2] == [0.5, 0.0] and fit.centroids[1] == [0.5, 0.0]
    assert fit.iterations == 1
    assert km.kmeans_sse(points, "kmeansnorm", fit).first()["sse"] == pytest.approx(0.5)


def test_fit_matches_a_plain_lloyd_loop(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.random((60, 2)), 3)
    start = {i + 1: pts[i].copy() for i in range(5)}
    fit = km.kmeans_fit(_points(spark, pts.tolist()), "kmeansnorm", {k: v.tolist() for k, v in start.items()})
    want, iterations, sse = _lloyd(pts, start)
    assert fit.iterations == iterations
    for i in want:
        assert fit.centroids[i] == pytest.approx(want[i].tolist(), abs=1e-9)
    got_sse = km.kmeans_sse(_points(spark, pts.tolist()), "kmeansnorm", fit).first()["sse"]
    assert got_sse == pytest.approx(sse, rel=1e-9)


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(1, 2000, 5.0), (2, 2000, 7.0), (3, 2000, 6.0)], "title_id long, y int, r double")
    rows = {r["title_id"]: r["kmeansnorm"] for r in km.minmax_scale(df, ["y", "r"], keep=["title_id"]).collect()}
    assert rows == {1: [0.5, 0.0], 2: [0.5, 1.0], 3: [0.5, 0.5]}


def test_many_runs_at_once_match_single_fits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in ("A", "B"):
        for i in range(40):
            rows.append((g, len(rows) + 1, [float(x) for x in np.round(rng.random(2), 3)]))
    points = spark.createDataFrame(rows, "genre string, title_id long, kmeansnorm array<double>")
    start = km.kmeans_init_many(points, "genre", "title_id", "kmeansnorm", [2, 3, 50], seed=11)
    assert {run: len(c) for run, c in start.items()} == {("A", 2): 2, ("A", 3): 3, ("A", 50): 40, ("B", 2): 2, ("B", 3): 3, ("B", 50): 40}
    fits = km.kmeans_fit_many(points, "genre", "kmeansnorm", start)
    final = km.kmeans_final_assignment(points, "genre", "title_id", "kmeansnorm", fits)
    sse = {(r["group"], r["k"]): r["s"] for r in final.groupBy("group", "k").agg({"sq": "sum"}).withColumnRenamed("sum(sq)", "s").collect()}
    for (g, k), cents in start.items():
        one = km.kmeans_fit(points.where(f"genre = '{g}'"), "kmeansnorm", cents)
        assert fits[(g, k)].iterations == one.iterations
        assert sse[(g, k)] == pytest.approx(km.kmeans_sse(points.where(f"genre = '{g}'"), "kmeansnorm", one).first()["sse"], abs=1e-9)
    assert sse[("A", 50)] == pytest.approx(0.0, abs=1e-12)


def test_tied_centroids_cost_no_more_than_one_comparison_each(spark):
    rng = np.random.default_rng(3)
    pts = rng.random((4000, 2))
    points = spark.createDataFrame([("A", i, v) for i, v in enumerate(pts.tolist())], "genre string, title_id long, kmeansnorm array<double>")
    cents = np.repeat(pts[:200], 2, axis=0)  # every centroid twice, so that each nearest one ties
    began = time.monotonic()
    fit = km.kmeans_fit_many(points, "genre", "kmeansnorm", {("A", 400): dict(enumerate(cents.tolist(), 1))}, max_iter=1, tie=1e-9)[("A", 400)]
    assert time.monotonic() - began < 30
    near = ((pts[:, None] - pts[None, :200]) ** 2).sum(axis=2).argmin(axis=1)
    assert fit.counts == {c: int((near == c // 2).sum()) if c % 2 else 0 for c in range(1, 401)}


def test_seeded_init_is_reproducible(spark):
    points = _points(spark, [(i / 10, (i * 7 % 10) / 10) for i in range(30)])
    a = km.kmeans_init(points, "title_id", "kmeansnorm", 4, seed=1)
    b = km.kmeans_init(points, "title_id", "kmeansnorm", 4, seed=1)
    assert a == b and sorted(a) == [1, 2, 3, 4]
    assert len({tuple(v) for v in a.values()}) == 4


# --- itemsets ------------------------------------------------------------------


def _brute_itemsets(baskets: dict[int, set[int]], min_support: int):
    items = sorted({i for b in baskets.values() for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            s = sum(1 for b in baskets.values() if set(combo) <= b)
            if s >= min_support:
                out[tuple(sorted(combo, reverse=True))] = s
                found = True
        if not found:
            break
    return out


def test_itemsets_match_brute_force(spark, scratch):
    rng = random.Random(7)
    baskets = {m: set(rng.sample(range(1, 9), rng.randint(1, 5))) for m in range(1, 41)}
    rows = [(m, a) for m, b in baskets.items() for a in b] + [(1, next(iter(baskets[1])))]
    df = spark.createDataFrame(rows, "movie long, actor long")
    got = {tuple(r["items"]): r["support"] for r in fi.frequent_itemsets(df, "movie", "actor", 3, f"{scratch}/lattice").collect()}
    assert got == _brute_itemsets(baskets, 3)


def test_four_actors_sharing_five_baskets(spark, scratch):
    rows = [(m, a) for m in range(1, 6) for a in (10, 11, 12, 13)] + [(m, 100 + m) for m in range(6, 148)]
    df = spark.createDataFrame(rows, "movie long, actor long")
    sets = fi.frequent_itemsets(df, "movie", "actor", 5, f"{scratch}/lattice")
    summary = {r["level"]: (r["itemsets"], r["last_level"]) for r in fi.lattice_summary(sets).collect()}
    assert summary == {1: (4, 4), 2: (6, 4), 3: (4, 4), 4: (1, 4)}
    assert fi.level_columns(sets, 4).first().asDict() == {"actor1": 13, "actor2": 12, "actor3": 11, "actor4": 10, "support": 5}


def test_empty_baskets_give_empty_result(spark, scratch):
    df = spark.createDataFrame([], "movie long, actor long")
    sets = fi.frequent_itemsets(df, "movie", "actor", 5, f"{scratch}/lattice")
    assert sets.count() == 0 and fi.lattice_summary(sets).count() == 0


# --- functional dependencies ---------------------------------------------------


def _holds(rows, cols, lhs, rhs, nulls):
    groups = {}
    for r in rows:
        key = tuple(r[cols.index(c)] for c in lhs)
        groups.setdefault(key, []).append(r[cols.index(rhs)])
    for vals in groups.values():
        if nulls == "ignore":
            if len({v for v in vals if v is not None}) > 1:
                return False
        elif len(set(vals)) > 1:
            return False
    return True



@pytest.fixture(scope="module")
def fd_table(spark):
    rng = random.Random(11)
    cols = ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(60):
        a = rng.randint(0, 5)
        b = a % 3
        c = rng.choice([None, 1, 2])
        d = (a, c) if rng.random() < 0.9 else None
        d = None if d is None else d[0] * 10 + (d[1] or 0)
        e = rng.choice(["x", "y", None])
        rows.append((a, b, c, d, e))
    rows += [(9, 0, None, 1, "x"), (9, 0, 1, 1, "x")]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e string")
    return df, cols, rows


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(st.integers(1, 30), st.sets(st.integers(1, 7), min_size=1, max_size=5), min_size=1, max_size=25),
    st.integers(2, 4),
)
def test_itemsets_property(spark, baskets, support):
    rows = [(m, a) for m, b in baskets.items() for a in b]
    df = spark.createDataFrame(rows, "movie long, actor long")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {tuple(r["items"]): r["support"] for r in fi.frequent_itemsets(df, "movie", "actor", support, f"{out}/l").collect()}
    assert got == _brute_itemsets(baskets, support)
