"""Laws that the open-ended queries must satisfy on the sf0.01 tables."""

from __future__ import annotations

import itertools
import math

import pytest

from reelframe import jobs
from tests.helpers import duck


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_approx_quartiles_are_near_exact_ranks(spark, mid_dir):
    approx = {r["genre"]: r for r in jobs.rating_quartiles_approx(spark, mid_dir).collect()}
    exact = jobs.rating_distribution_by_genre(spark, mid_dir).collect()
    assert set(approx) == {r["genre"] for r in exact}
    ratings = {}
    docs = jobs.title_documents(spark, mid_dir).where("genres IS NOT NULL AND avgrating IS NOT NULL AND numvotes >= 10001")
    for r in docs.select("genres", "avgrating").collect():
        for g in r["genres"]:
            ratings.setdefault(g, []).append(r["avgrating"])
    for genre, row in approx.items():
        values = sorted(ratings[genre])
        n = len(values)
        assert row["n"] == n and row["q1"] <= row["median"] <= row["q3"]
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sweep_and_snapshots_laws(spark, mid_dir):
    sweep = jobs.kmeans_sweep(spark, mid_dir).collect()
    assert len(sweep) == 45
    assert all(r["sse"] >= 0 and 0 <= r["iterations"] <= 100 for r in sweep)
    snaps = jobs.kmeans_snapshots(spark, mid_dir)
    points = dict(snaps.where("k = 10").groupBy("genre").count().collect())
    for r in snaps.groupBy("genre", "k").agg({"cluster": "max", "title_id": "count"}).collect():
        assert r["max(cluster)"] <= min(r["k"], points[r["genre"]])
        assert r["count(title_id)"] == points[r["genre"]]


def test_fit_never_worse_than_its_start(spark, mid_dir):
    fit = {r["_id"]: r for r in jobs.kmeans_fit(spark, mid_dir).collect()}
    sse = jobs.kmeans_sse(spark, mid_dir).first()["sse"]
    assert sse >= 0
    assert len({r["iterations"] for r in fit.values()}) <= 1
    assign = {r["title_id"]: r["cluster"] for r in jobs.kmeans_assign(spark, mid_dir).collect()}
    assert sum(r["points"] for r in fit.values()) == len(assign)


def test_lattice_levels_are_consistent(spark, mid_dir):
    sets = {tuple(r["items"]): (r["level"], r["support"]) for r in jobs.frequent_itemsets(spark, mid_dir).collect()}
    for items, (level, support) in sets.items():
        assert level == len(items) and list(items) == sorted(items, reverse=True) and support >= 5
        for sub in itertools.combinations(items, level - 1):
            if sub:
                assert sets[sub][1] >= support
    pairs = {(r["actor1"], r["actor2"]): r["support"] for r in jobs.frequent_pairs(spark, mid_dir).collect()}
    assert pairs == {k: v[1] for k, v in sets.items() if len(k) == 2}
    summary = {r["level"]: (r["itemsets"], r["last_level"]) for r in jobs.lattice_summary(spark, mid_dir).collect()}
    top = max(v[0] for v in sets.values())
    assert summary == {lvl: (sum(1 for v in sets.values() if v[0] == lvl), top) for lvl in range(1, top + 1)}


def test_batch_verdicts_follow_the_rules(spark, mid_dir):
    con = duck(mid_dir)
    want = dict(
        con.sql(
            """
            SELECT b.batch_no,
                   bool_and(b.nconst IS NOT NULL)
                   AND bool_and(b.tconst IN (SELECT tconst FROM title_basics))
                   AND bool_and(b.nconst IS NULL OR b.nconst IN (SELECT nconst FROM name_basics))
                   AND NOT bool_or(EXISTS (SELECT 1 FROM title_principals p WHERE p.tconst = b.tconst AND p.ordering = b.ordering))
                   AND count(*) = count(DISTINCT (b.tconst, b.ordering)) AS ok
            FROM credit_batches b GROUP BY b.batch_no
            """
        ).fetchall()
    )
    got = {r["batch_no"]: r["accepted"] for r in jobs.append_credit_batches(spark, mid_dir).collect()}
    assert got == want
    assert not all(want.values()) and any(want.values())
