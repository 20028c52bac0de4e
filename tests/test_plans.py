"""Plan checks: no Python UDF, no Cartesian product, no nested-loop join, scans pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelframe import jobs
from reelframe.plans import catalogue, documents, mining
from reelframe.plans.catalogue import Catalogue
from reelframe.sources.schemas import DUMPS
from tests.helpers import credit, person, title, write_inputs

JOBS = [
    "movie_crew", "catalogue_title_roles", "catalogue_cast_roles", "title_documents", "doc_actors_by_prefix",
    "doc_genre_producers", "doc_director_actor_titles", "rating_distribution_by_genre", "rel_long_run_producers",
    "rel_genre_producers", "raw_genre_producers", "raw_actors_by_role", "top_long_run_producers", "global_actors",
    "actors_never_in_genre", "enrich_by_title_two_keys", "feed_titles_with_several_matches", "linkage_report",
    "dangling_credits", "build_wide_relation", "fd_violations", "frequent_triples", "kmeans_assign",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_raw_query_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = plan_of(jobs.raw_long_run_producers(spark, small_dir))
    assert "PushedFilters: [IsNotNull(runtimeMinutes), GreaterThan(runtimeMinutes,120)" in plan
    assert "ReadSchema: struct<tconst:string,nconst:string,category:string>" in plan


def test_unused_document_arrays_are_not_computed(spark, small_dir):
    plan = plan_of(jobs.doc_long_run_producers(spark, small_dir))
    assert "from_json" not in plan  # actors (parsed roles) are not needed for producers


def test_grouped_sample_limits_rows_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from reelframe.operators.grouping import sample_k

    plan = plan_of(sample_k(spark.range(1000).withColumn("g", F.col("id") % 3), "id", 5, seed=1, group="g"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_singleton_groups_need_no_join(spark):
    from reelframe.operators.grouping import keep_singleton_groups

    plan = plan_of(keep_singleton_groups(spark.range(100).selectExpr("id % 7 AS k", "id AS v"), ["k"]))
    assert "Join" not in plan


def test_unread_rating_join_is_dropped(spark, small_dir):
    for name in ("rel_long_run_producers", "doc_long_run_producers", "movies_in_genre"):
        assert "title_ratings" not in plan_of(getattr(jobs, name)(spark, small_dir)), name
    assert "title_ratings" in plan_of(jobs.feature_movies(spark, small_dir))


def test_only_titles_with_enough_votes_get_a_document_for_clustering(spark, scratch, monkeypatch):
    rows = {
        "title_basics": [(t, "movie", t, t, 0, 2000, None, 90, "Action") for t in ("tt1", "tt2", "tt3", "odd")],
        "title_ratings": [("tt1", 7.0, 10001), ("tt2", 7.0, 10000), ("odd", 6.0, 20000)],
        "name_basics": [],
        "title_principals": [],
    }
    for name, schema in DUMPS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{scratch}/{name}.parquet")
    seen, build = [], documents.title_documents
    monkeypatch.setattr(documents, "title_documents", lambda cat: seen.append(cat.titles.count()) or build(cat))
    assert {r["title_id"] for r in jobs.cluster_population(spark, scratch).collect()} == {1, None}
    assert seen == [2]


def test_wide_relation_groups_only_credits_of_long_titles(spark, scratch, monkeypatch):
    people = [person(p, f"Person {p}") for p in (1, 2)]
    titles = [title(1, runtime=120, genres="Drama"), title(2, runtime=30, genres="Comedy"), title(3, runtime=120), title(4, runtime=90, genres="Drama")]
    write_inputs(spark, scratch, titles, [], people, [credit(t, p, p) for t in (1, 2, 3, 4) for p in (1, 2)])
    seen, build = [], mining.build_wide_relation
    monkeypatch.setattr(mining, "build_wide_relation", lambda cat, *a: seen.append(cat.cast_role_names.count()) or build(cat, *a))
    assert {(r["movieid"], r["genreid"]) for r in jobs.build_wide_relation(spark, scratch).collect()} == {(1, 2), (4, 2)}
    assert seen == [4]


def test_titles_meet_the_feed_before_their_arrays(spark, small_dir):
    seen = []
    documents.title_documents(Catalogue.from_folder(spark, small_dir), enrich=lambda titles: seen.append(titles.columns) or titles)
    assert "title" in seen[0] and not {"actors", "genres", "directors"} & set(seen[0])


def test_number_of_titles_sets_the_tasks_that_pair_credits(spark, scratch, monkeypatch):
    people = [person(p, f"Person {p}") for p in (1, 2)]
    titles = [title(1), title(1), title(2), title(3), title(4, adult=1)]  # one title twice
    credits = [credit(t, p, p) for t in (1, 2, 3, 4, 5) for p in (1, 2, 3)] + [credit(1, 9, 1)]
    write_inputs(spark, scratch, titles, [], people, credits)
    whole = jobs.catalogue_title_roles(spark, scratch)
    assert "REPARTITION_BY_NUM" not in plan_of(whole)
    monkeypatch.setattr(catalogue, "TITLES_PER_TASK", 2)
    dealt = jobs.catalogue_title_roles(spark, scratch)
    assert "REPARTITION_BY_NUM" in plan_of(dealt)
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, whole.collect())) == [("actor", p, t) for p in (1, 2) for t in (1, 2, 3)]
