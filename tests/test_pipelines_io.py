"""Sinks, restartable jobs and the streaming ingest on small made-up inputs."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from reelframe import jobs
from reelframe.plans import credits, linkage
from reelframe.plans.catalogue import Catalogue
from reelframe.plans.documents import export_documents, member_documents, title_documents, write_lookup_layout
from reelframe.sources.readers import read_dumps, read_feed
from reelframe.streaming.feed_ingest import ingest_feed, read_ingested, start_feed_ingest
from tests.helpers import credit, person, title, write_inputs


def _catalogue_dir(spark, folder):
    return write_inputs(
        spark,
        folder,
        basics=[title(1, genres="Drama,Comedy"), title(2, genres=None), title(3, genres="Drama", year=2003)],
        ratings=[("tt0000001", 7.5, 20000)],
        names=[person(1, 'Ann "Ace" Lee'), person(2, "Bo", death=2000), person(3, "Cy")],
        principals=[
            credit(1, 1, 1, characters='["Hero","Aide"]'),
            credit(1, 2, 2, "director", None),
            credit(2, 1, 3, characters=None),
            credit(3, 1, 1, "actress", '["Lead"]'),
        ],
    )


def test_documents_export_omits_nulls_and_reads_back(spark, scratch):
    folder = _catalogue_dir(spark, f"{scratch}/in")
    cat = Catalogue.from_folder(spark, folder)
    docs = title_documents(cat)
    rows = {r["_id"]: r for r in docs.collect()}
    assert rows[1]["genres"] == ["Comedy", "Drama"]
    assert [tuple(a) for a in rows[1]["actors"]] == [(1, ["Aide", "Hero"])]
    assert rows[1]["directors"] == [2] and rows[1]["writers"] is None
    assert rows[2]["actors"] is None and rows[2]["genres"] is None  # an actor without a character is absent
    counts = {r["collection"]: r["documents"] for r in export_documents(member_documents(cat.members), docs, f"{scratch}/out").collect()}
    assert counts == {"members": 3, "movies": 3}
    lines = [json.loads(x) for p in glob.glob(f"{scratch}/out/movies/part-*") for x in open(p)]
    second = next(d for d in lines if d["_id"] == 2)
    assert "actors" not in second and "genres" not in second and "avgrating" not in second
    names = [json.loads(x)["name"] for p in glob.glob(f"{scratch}/out/members/part-*") for x in open(p)]
    assert "Ann 'Ace' Lee" in names


def test_unnesting_documents_restores_bridges(spark, scratch):
    cat = Catalogue.from_folder(spark, _catalogue_dir(spark, f"{scratch}/in"))
    docs = title_documents(cat)
    crew = docs.select("_id", F.explode("directors").alias("p")).collect()
    assert sorted((r["p"], r["_id"]) for r in crew) == sorted(tuple(r) for r in cat.role("director").collect())
    genres = docs.select("_id", F.explode("genres").alias("g")).collect()
    assert sorted((r["_id"], r["g"]) for r in genres) == sorted(tuple(r) for r in cat.genre_pairs.collect())


def test_lookup_layout_keeps_every_row(spark, scratch):
    cat = Catalogue.from_folder(spark, _catalogue_dir(spark, f"{scratch}/in"))
    counts = {r["table"]: r["rows"] for r in write_lookup_layout(cat.members, title_documents(cat), f"{scratch}/lk").collect()}
    assert counts == {"members": 3, "movies": 3}
    back = spark.read.parquet(f"{scratch}/lk/members")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cat.members.collect()))


def test_append_batches_all_or_nothing_and_no_reapply(spark, scratch):
    folder = write_inputs(
        spark,
        f"{scratch}/in",
        basics=[title(1), title(2)],
        names=[person(1, "Ann"), person(2, "Bo")],
        principals=[credit(1, 1, 1)],
        batches=[
            (0, *credit(1, 11, 1)), (0, *credit(1, 12, 2)), (0, *credit(1, 11, 2)),  # key twice in the batch
            (1, *credit(2, 11, 1)), (1, *credit(2, 12, 2)),                          # clean
            (2, *credit(2, 12, 1)),                                                  # key of batch 1
            (3, *credit(2, 13, None)),                                               # no person
            (4, *credit(1, 1, 2)),                                                   # key already in the table
            (5, *credit(9, 11, 1)),                                                  # unknown title
            (6, *credit(1, 13, 1)), (6, *credit(1, 14, 2)),                          # clean
        ],
    )
    raw = read_dumps(spark, folder)
    batches = spark.read.parquet(f"{folder}/credit_batches.parquet")
    out = f"{scratch}/credits"
    log = {r["batch_no"]: (r["rows"], r["accepted"]) for r in credits.append_credit_batches(raw["title_principals"], batches, raw["title_basics"], raw["name_basics"], out).collect()}
    assert log == {0: (3, False), 1: (2, True), 2: (1, False), 3: (1, False), 4: (1, False), 5: (1, False), 6: (2, True)}
    again = credits.append_credit_batches(raw["title_principals"], batches, raw["title_basics"], raw["name_basics"], out)
    assert again.count() == 7
    table = credits.read_credit_table(raw["title_principals"], out)
    assert table.count() == 5
    assert table.groupBy("tconst", "ordering").count().where("count > 1").count() == 0


def test_later_deliveries_of_credit_batches_join_the_table(spark, scratch, monkeypatch):
    import pytest

    def deliver(name, batches):
        folder = write_inputs(spark, f"{scratch}/{name}", basics=[title(1), title(2)], names=[person(1, "Ann")], principals=[credit(1, 1, 1)], batches=batches)
        log = jobs.append_credit_batches(spark, folder, f"{scratch}/table").collect()
        assert len(log) == len({r["batch_no"] for r in log})
        return {r["batch_no"]: r["accepted"] for r in log}

    def keys():
        table = credits.read_credit_table(read_dumps(spark, f"{scratch}/first")["title_principals"], f"{scratch}/table")
        return sorted((r["tconst"][-1], r["ordering"]) for r in table.collect())

    assert deliver("first", [(1, *credit(2, 11, 1))]) == {1: True}
    second = [(1, *credit(2, 11, 1)), (2, *credit(2, 11, 1)), (3, *credit(2, 12, 1))]  # batch 1 comes again, 2 takes its key
    real = credits.decide

    def decide_then_stop(*args):
        decided = real(*args)
        accepted = args[1].join(decided.where("accepted").select("batch_no"), "batch_no", "left_semi")
        accepted.write.parquet(f"{scratch}/table/appended/delivery=stopped")  # rows stored, decisions not yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(credits, "decide", decide_then_stop)
        deliver("second", second)
    assert keys() == [("1", 1), ("2", 11)]
    assert deliver("again", second) == {1: True, 2: False, 3: True}
    assert keys() == [("1", 1), ("2", 11), ("2", 12)]
    assert deliver("repeated", second) == {1: True, 2: False, 3: True}
    assert keys() == [("1", 1), ("2", 11), ("2", 12)]


def test_stream_ingest_equals_batch_cleaning_across_restarts(spark, scratch):
    # Made-up feed lines; ids repeat across files so the first-line rule spans batches.
    feed = [
        (i, f"tt{(i % 7):07d}" if i % 5 else None, f"T{i % 4}", "euro" if i % 2 else "person", str(i * 10), None, None, "PG")
        for i in range(1, 41)
    ]
    folder = write_inputs(spark, f"{scratch}/in", feed=feed)
    whole = read_feed(spark, folder)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for n, lo in enumerate(range(1, 41, 10)):
        whole.where((F.col("line_no") >= lo) & (F.col("line_no") < lo + 10)).coalesce(1).write.parquet(f"{landing}/c{n}")
        if n == 1:
            start_feed_ingest(spark, f"{landing}/*", out).awaitTermination()
    got = ingest_feed(spark, f"{landing}/*", out)
    want = linkage.clean_feed(whole)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert read_ingested(spark, out).count() == 40


def test_jobs_store_tables_in_the_shared_folder(spark, scratch):
    folder = _catalogue_dir(spark, f"{scratch}/in")
    counts = {r["table"]: r["rows"] for r in jobs.build_movie_schema(spark, folder).collect()}
    assert counts == {"movie": 3, "rating": 1, "person": 3, "actor": 2, "writer": 0, "director": 1, "producer": 0}
    assert spark.sparkContext.getCheckpointDir()


def test_batch_conflict_chains_follow_batch_order(spark, scratch):
    folder = write_inputs(
        spark,
        f"{scratch}/in",
        basics=[title(1), title(2)],
        names=[person(1, "Ann")],
        principals=[credit(1, 1, 1)],
        batches=[
            (1, *credit(2, 11, 1)), (1, *credit(2, 21, 1)),  # holds A and X
            (2, *credit(2, 11, 1)), (2, *credit(2, 12, 1)),  # A again (loses to 1), B
            (3, *credit(2, 12, 1)), (3, *credit(2, 13, 1)),  # B (batch 2 was rejected, so B is free), C
            (4, *credit(2, 13, 1)),                          # C (loses to 3)
            (5, *credit(2, 21, 1)), (5, *credit(2, 14, 1)),  # X (loses to 1)
        ],
    )
    raw = read_dumps(spark, folder)
    batches = spark.read.parquet(f"{folder}/credit_batches.parquet")
    log = credits.append_credit_batches(raw["title_principals"], batches, raw["title_basics"], raw["name_basics"], f"{scratch}/c")
    assert {r["batch_no"]: r["accepted"] for r in log.collect()} == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_exported_documents_read_back_equal_their_rows(spark, data_root, scratch):
    from tests.helpers import bag

    cat = Catalogue.from_folder(spark, str(data_root / "odd"))
    docs, members = title_documents(cat), member_documents(cat.members)
    export_documents(members, docs, f"{scratch}/out")
    back_docs = spark.read.schema(docs.schema).json(f"{scratch}/out/movies")
    back_members = spark.read.schema(members.schema).json(f"{scratch}/out/members")
    assert bag(back_docs.collect()) == bag(docs.collect())
    assert bag(back_members.collect()) == bag(members.collect())


def test_lookup_layout_round_trip_and_pruning(spark, data_root, scratch):
    import contextlib
    import io

    from tests.helpers import bag

    cat = Catalogue.from_folder(spark, str(data_root / "odd"))
    docs = title_documents(cat)
    write_lookup_layout(cat.members, docs, f"{scratch}/lk")
    back = spark.read.schema(docs.schema).parquet(f"{scratch}/lk/movies").select(*docs.columns)
    assert bag(back.collect()) == bag(docs.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        back.where("startyear = 2001").explain()
    assert "PartitionFilters: [isnotnull(startyear" in buf.getvalue()
