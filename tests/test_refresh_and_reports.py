"""Later deliveries, stored answers and the mining reports, on small tables made up for the tests."""

from __future__ import annotations

import os
import shutil
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelframe import jobs
from reelframe.operators.distances import group_distance
from reelframe.operators.itemsets import association_rules, frequent_itemsets
from reelframe.plans.catalogue import Catalogue, check_catalogue
from tests.helpers import bag, credit, person, title, write_inputs


def test_updated_dumps_are_worked_out_once(spark, small_dir, monkeypatch):
    """Each table of the later version starts from stored rows, not from applying the deliveries again."""
    given = []
    monkeypatch.setattr(jobs, "Catalogue", lambda dumps: given.append(dumps) or Catalogue(dumps))
    assert jobs.catalogue_changes(spark, small_dir).count() == 10
    assert not [name for name, df in given[-1].items() if "Join" in df._jdf.queryExecution().analyzed().toString()]


def test_stored_answers_follow_the_dumps(spark, small_dir, scratch):
    data = f"{scratch}/data"
    os.mkdir(data)
    for path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(path, f"{data}/{path.name}")  # not the read-only mode of the originals

    def live() -> list:
        prolific = [("prolific", *r) for r in jobs.global_prolific_actors(spark, data).collect()]
        return bag(prolific + [("never_in_genre", *r, None) for r in jobs.global_actors_never_in_genre(spark, data).collect()])

    def snapshots() -> int:
        return spark.read.json(f"{scratch}/views/snapshots").count()

    first = bag(jobs.answer_from_stored_views(spark, data, f"{scratch}/views").collect())
    assert first == live() and snapshots() == 1
    assert bag(jobs.answer_from_stored_views(spark, data, f"{scratch}/views").collect()) == first and snapshots() == 1
    renamed = spark.read.parquet(f"{small_dir}/name_basics.parquet").withColumn("primaryName", F.concat(F.lit("Ja "), "primaryName"))
    pq.write_table(renamed.toArrow(), f"{data}/name_basics.parquet")
    spark.catalog.refreshByPath(data)
    changed = bag(jobs.answer_from_stored_views(spark, data, f"{scratch}/views").collect())
    assert changed == live() != first and snapshots() == 2


@pytest.mark.parametrize("start", [1, 5, 99])
def test_distance_matches_breadth_first_search(spark, scratch, start):
    pairs = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, 13), (6, 13), (1, 10)]
    want: dict[int, int | None] = {m: None for m, _ in pairs}
    front, step = {start} & set(want), 0
    while front:
        want |= dict.fromkeys(front, step)
        groups = {g for m, g in pairs if m in front}
        front, step = {m for m, g in pairs if g in groups and want[m] is None}, step + 1
    found = group_distance(spark.createDataFrame(pairs, "m long, g long"), "m", "g", start, scratch)
    assert {r["m"]: r["distance"] for r in found.collect()} == want


def test_rules_match_counted_baskets(spark, scratch):
    baskets = {1: {1, 2, 3}, 2: {1, 2, 3}, 3: {1, 2}, 4: {3}, 5: {2}}
    rows = [(b, i) for b, items in baskets.items() for i in items]
    sets = frequent_itemsets(spark.createDataFrame(rows, "b long, i long"), "b", "i", 2, scratch)
    found = {(tuple(r["antecedent"]), r["consequent"]): r for r in association_rules(sets, len(baskets)).collect()}

    def support(items: tuple) -> int:
        return sum(set(items) <= b for b in baskets.values())

    want = {(tuple(x for x in s if x != c), c): support(s) for n in (2, 3) for s in combinations((3, 2, 1), n) if support(s) >= 2 for c in s}
    assert {k: r["support"] for k, r in found.items()} == want
    for (given, c), r in found.items():
        assert r["confidence"] == pytest.approx(support((*given, c)) / support(given))
        assert r["lift"] == pytest.approx(r["confidence"] / (support((c,)) / len(baskets)))


def test_broken_references_and_missing_names_are_counted(spark, scratch):
    folder = write_inputs(spark, scratch, basics=[title(1, genres="Drama")], names=[person(1, "Ann"), ("nm0000002", None, None, None, None, None)], principals=[credit(1, 1, 1)])
    tables = Catalogue.from_folder(spark, folder).tables()
    tables["title"] = tables["title"].limit(0)
    tables["character"] = tables["character"].limit(0)
    broken = {r["constraint"]: r["violations"] for r in check_catalogue(tables).where("violations > 0").collect()}
    assert broken == {"fk_title_genre_title": 1, "fk_title_role_title": 1, "fk_cast_role_character": 1, "nn_member_name": 1}
