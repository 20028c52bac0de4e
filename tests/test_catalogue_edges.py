"""Hand-made edge cases of loading, normalising and the catalogue queries."""

from __future__ import annotations

import gzip

from reelframe import jobs
from reelframe.operators.dictionary import dense_ids
from reelframe.plans.catalogue import Catalogue, check_catalogue
from reelframe.sources import schemas
from reelframe.sources.readers import read_table, read_tsv
from tests.helpers import credit, person, title, write_inputs

TSV = (
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
    'tt0000001\tmovie\t"Unclosed start\t\\N\t0\t1999\t\\N\t90\tDrama,Comedy\n'
    "tt0000002\tshort\tPlain, with comma \t'Apostrophe'\t\\N\t\\N\t\\N\t\\N\t\\N\n"
)


def test_tsv_keeps_unclosed_quote_and_reads_null_marker(spark, scratch):
    path = f"{scratch}/title_basics.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(TSV)
    rows = {r["tconst"]: r for r in read_tsv(spark, path, schemas.TITLE_BASICS).collect()}
    assert rows["tt0000001"]["primaryTitle"] == '"Unclosed start'
    assert rows["tt0000001"]["originalTitle"] is None
    assert rows["tt0000001"]["runtimeMinutes"] == 90
    assert rows["tt0000002"]["primaryTitle"] == "Plain, with comma "
    assert rows["tt0000002"]["isAdult"] is None and rows["tt0000002"]["genres"] is None


def test_gzip_dump_is_found_and_read(spark, scratch):
    with gzip.open(f"{scratch}/title_basics.tsv.gz", "wt", encoding="utf-8") as f:
        f.write(TSV)
    df = read_table(spark, scratch, "title_basics")
    assert df.schema == schemas.TITLE_BASICS
    assert df.count() == 2


def test_load_drops_adult_keeps_null_flag_merges_repeats_drops_orphans(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1, adult=1), title(2, adult=None)],
        names=[person(1, "Ann Lee")],
        principals=[credit(2, 1, 1), credit(2, 1, 1), credit(2, 2, 99), credit(1, 1, 1), credit(2, 3, None)],
    )
    cat = Catalogue.from_folder(spark, folder)
    assert [r["title_id"] for r in cat.titles.collect()] == [2]
    assert [tuple(r) for r in cat.title_roles.collect()] == [("actor", 1, 2)]
    assert [tuple(r) for r in cat.cast_roles.collect()] == [(1, 2, 1)]
    report = {r["constraint"]: r["violations"] for r in check_catalogue(cat.tables()).collect()}
    assert len(report) == 14 and set(report.values()) == {0}
    dangling = {(r["ordering"], r["missing"]) for r in jobs.dangling_credits(spark, folder).collect()}
    assert dangling == {(2, "person"), (3, "person")}


def test_actress_is_an_actor_in_the_catalogue_only(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1)],
        names=[person(1, "Phillipa Ray")],
        principals=[credit(1, 1, 1, "actress")],
    )
    assert [tuple(r) for r in jobs.catalogue_title_roles(spark, folder).collect()] == [("actor", 1, 1)]
    assert jobs.movie_crew(spark, folder).count() == 0
    assert jobs.raw_actors_by_prefix(spark, folder).count() == 0
    assert jobs.rel_actors_by_prefix(spark, folder).count() == 1


def test_living_actor_year_filters_differ_between_versions(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1, year=2013), title(2, year=2014), title(3, year=None)],
        names=[person(1, "Phil Stone"), person(2, "Phoebe Hart")],
        principals=[credit(1, 1, 1), credit(2, 1, 1), credit(3, 1, 1), credit(1, 2, 2)],
    )
    assert jobs.rel_actors_by_prefix(spark, folder).count() == 1
    assert jobs.raw_actors_by_prefix(spark, folder).count() == 2
    # Phil has a 2014 movie, so the set reading leaves him out.
    assert jobs.actors_by_prefix_without_year(spark, folder).count() == 0
    doc = jobs.doc_actors_by_prefix(spark, folder).collect()
    # '^Phi*' matches any name starting with 'Ph', so Phoebe appears only here.
    assert sorted((r["title_id"], r["name"]) for r in doc) == [(1, "Phil Stone"), (1, "Phoebe Hart"), (3, "Phil Stone")]


def test_runtime_bounds_and_namesakes(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1, runtime=75, genres="Drama"), title(2, runtime=90, genres="Drama"), title(3, runtime=120, genres="Drama")],
        ratings=[("tt0000002", 6.0, 100)],
        names=[person(1, "Sam Gill"), person(2, "Sam Gill", death=2001), person(3, "Lone Actor")],
        principals=[credit(3, 1, 1, "producer", None), credit(3, 2, 2, "producer", None), credit(2, 3, 3)],
    )
    feature = {r["title_id"] for r in jobs.feature_movies(spark, folder).collect()}
    assert feature == {2, 3}
    assert [r["movieid"] for r in jobs.build_wide_relation(spark, folder).collect()] == [2]
    assert [tuple(r) for r in jobs.doc_long_run_producers(spark, folder).collect()] == [("Sam Gill", 2)]
    assert jobs.rel_long_run_producers(spark, folder).count() == 0
    assert jobs.raw_long_run_producers(spark, folder).count() == 0


def test_movie_without_genre_is_outside_the_genre(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1, genres=None), title(2, genres="Drama,Comedy"), title(3, genres="Comedy", runtime=60)],
    )
    assert [r["id"] for r in jobs.movies_not_in_genre(spark, folder).collect()] == [1]
    assert [r["id"] for r in jobs.movies_in_genre(spark, folder).collect()] == [2]
    tags = {r["id"]: r["genre"] for r in jobs.global_movies(spark, folder).collect()}
    assert tags == {1: "Non-Comedy", 2: "Comedy"}


def test_roles_are_parsed_as_json_and_sole_role_match_is_exact(spark, scratch):
    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1), title(2), title(3)],
        names=[person(1, "Ari Moss"), person(2, "Bo Lund")],
        principals=[
            credit(1, 1, 1, characters='["Jesus","Guard, Second"]'),
            credit(2, 1, 2, characters='["Christ"]'),
            credit(3, 1, 2, characters='["Jesus Christ"]'),
            credit(3, 2, 1, characters='["Broken'),
        ],
    )
    chars = sorted(r["character"] for r in jobs.catalogue_characters(spark, folder).collect())
    assert chars == ["Christ", "Guard, Second", "Jesus", "Jesus Christ"]
    assert [r["nconst"] for r in jobs.raw_actors_by_role(spark, folder).collect()] == ["nm0000002"]
    assert [r["member_id"] for r in jobs.rel_actors_by_role(spark, folder).collect()] == [2]
    # Only title 3's credit of person 1 has no readable role.
    assert jobs.rel_credits_without_role(spark, folder).first()["credits"] == 1


def test_dense_ids_do_not_depend_on_partitioning(spark):
    names = [(n,) for n in ["b", "a", "é", "Z", "a", "ß", "中", "b c", "B"]]
    one = spark.createDataFrame(names, "name string").coalesce(1)
    seven = spark.createDataFrame(names, "name string").repartition(7)
    a = sorted(tuple(r) for r in dense_ids(one, "name", "id", partitions=1).collect())
    b = sorted(tuple(r) for r in dense_ids(seven, "name", "id", partitions=7).collect())
    assert a == b
    ordered = [r[1] for r in sorted(a)]
    assert ordered == sorted({n for (n,) in names}, key=lambda s: s.encode("utf-8"))
    assert [r[0] for r in sorted(a)] == list(range(1, len(ordered) + 1))


def test_build_catalogue_publishes_only_clean_tables(spark, scratch):
    folder = write_inputs(spark, scratch, basics=[title(1, genres="Drama")], names=[person(1, "Ann")], principals=[credit(1, 1, 1)])
    counts = {r["table"]: r["rows"] for r in jobs.build_catalogue(spark, folder).collect()}
    assert counts["title"] == 1 and counts["genre"] == 1 and counts["actor_title_character"] == 1


def test_member_documents_replace_double_quotes(spark, scratch):
    folder = write_inputs(spark, scratch, names=[person(1, 'A "B" C')])
    assert jobs.member_documents(spark, folder).first()["name"] == "A 'B' C"
    assert jobs.catalogue_members(spark, folder).first()["name"] == 'A "B" C'


def test_publish_refuses_broken_keys_and_keeps_last_version(spark, scratch):
    import pytest

    from reelframe.plans.catalogue import ConstraintViolation, publish_catalogue, read_published_catalogue

    good = write_inputs(spark, f"{scratch}/good", basics=[title(1, genres="Drama")], names=[person(1, "Ann")], principals=[credit(1, 1, 1)])
    out = f"{scratch}/published"
    publish_catalogue(spark, Catalogue.from_folder(spark, good), out, version="1")
    # The same title twice breaks the title key.
    bad = write_inputs(spark, f"{scratch}/bad", basics=[title(1), title(1)], names=[person(1, "Ann")])
    with pytest.raises(ConstraintViolation, match="pk_title=1"):
        publish_catalogue(spark, Catalogue.from_folder(spark, bad), out, version="2")
    current = read_published_catalogue(spark, out)
    assert current["title"].count() == 1 and current["actor_title_character"].count() == 1


def test_variant_switches(spark, scratch):
    from reelframe.plans import analytics, documents
    from reelframe.sources.readers import read_dumps

    folder = write_inputs(
        spark,
        scratch,
        basics=[title(1, runtime=130, name='The "Big" One'), title(2)],
        names=[person(1, "Dee Live"), person(2, "Dee Gone", death=1999), person(3, "Al Role")],
        principals=[
            credit(1, 1, 1, "producer", None),
            credit(1, 2, 2, "producer", None),
            credit(2, 1, 3, characters='["Jesus","Guard, Second"]'),
            credit(1, 3, 3, characters='["A \\"quoted\\" part"]'),
        ],
    )
    cat = Catalogue.from_folder(spark, folder)
    docs, members = documents.title_documents(cat), documents.member_documents(cat.members)
    assert documents.doc_long_run_producers(docs, members).count() == 2
    assert [r["name"] for r in documents.doc_long_run_producers(docs, members, alive_only=True).collect()] == ["Dee Live"]
    raw = read_dumps(spark, folder)
    args = (raw["title_basics"], raw["name_basics"], raw["title_principals"])
    assert analytics.raw_actors_by_role(*args).count() == 0
    assert analytics.raw_actors_by_role(*args, sole_role=False).count() == 1
    kept = {r["_id"]: r for r in documents.title_documents(cat, replace_double_quotes=False).collect()}
    swapped = {r["_id"]: r for r in docs.collect()}
    assert kept[1]["title"] == 'The "Big" One' and swapped[1]["title"] == "The 'Big' One"
    assert kept[1]["actors"][0]["roles"] == ['A "quoted" part'] and swapped[1]["actors"][0]["roles"] == ["A 'quoted' part"]
