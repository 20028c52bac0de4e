"""Lookups in clustered tables: the rows of full reads, found in a small part of the files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe import jobs
from reelframe.operators.ordering import interleaved
from reelframe.plans.catalogue import Catalogue
from reelframe.plans.lookups import catalogue_lookups, store_lookup_tables
from reelframe.sources.sinks import write_clustered


def rows_read(df: DataFrame) -> int:
    """Rows that the scan of a query hands on, after it skipped files, row groups and pages."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()


def found(df: DataFrame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    cat = Catalogue.from_folder(spark, str(data_root / "sf0.01"))
    return cat, store_lookup_tables(cat, str(tmp_path_factory.mktemp("lookup") / "tables"), rows_per_file=150)


def test_stored_tables_hold_the_catalogue(tables):
    cat, stored = tables
    for name, whole in {"titles": cat.titles, "members": cat.members, "roles": cat.cast_role_names}.items():
        assert stored[name].exceptAll(whole).isEmpty() and whole.exceptAll(stored[name]).isEmpty()


def test_lookups_equal_full_reads(tables):
    cat, stored = tables
    whole = catalogue_lookups({"titles": cat.titles, "members": cat.members, "roles": cat.cast_role_names})
    for name, lookup in catalogue_lookups(stored).items():
        assert found(lookup) == found(whole[name]), name


def test_lookups_read_a_small_part(tables):
    _, stored = tables
    titles, members, roles = (stored[t] for t in ("titles", "members", "roles"))
    lookups = {
        "type and runtime": (titles, (F.col("type") == "movie") & (F.col("runtime") > 120), 0.35),
        "start year": (titles, F.col("start_year") == 2017, 0.35),
        "end year": (titles, F.col("end_year") == 2017, 0.35),
        "name": (members, F.col("name").startswith("Phi"), 0.25),
        "death year": (members, F.col("death_year") == 2017, 0.35),
        "character": (roles, F.col("character") == "Jesus Christ", 0.1),
        "title id": (titles, F.col("title_id") == titles.first()["title_id"], 0.1),
        "actor id": (roles, F.col("actor_id") == roles.orderBy(F.desc("actor_id")).first()["actor_id"], 0.25),
    }
    shares = {name: rows_read(table.where(condition)) / table.count() for name, (table, condition, _) in lookups.items()}
    too_many = {name: shares[name] for name, (*_, most) in lookups.items() if shares[name] > most}
    assert not too_many, str(shares)


def test_missing_and_equal_values(spark, scratch):
    rows = [(i, None if i % 3 else i, "same", None) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, year int, kind string, none int")
    assert df.select(interleaved(df, ["year", "kind", "none"]).alias("z")).where("z is null").isEmpty()
    write_clustered(df, f"{scratch}/t", ["year", "kind", "none"], ["id"], rows_per_file=9)
    assert found(spark.read.parquet(f"{scratch}/t")) == found(df)
    write_clustered(df.limit(0), f"{scratch}/none", ["year", "kind"], [])
    assert spark.read.parquet(f"{scratch}/none").isEmpty()


def test_rows_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.range(50).selectExpr("id", "id % 7 AS year", "id % 3 AS kind").mapInArrow(count, "id long, year long, kind long")
    write_clustered(df, f"{scratch}/t", ["year", "kind"], ["id"], rows_per_file=9)
    assert computed.value == 50
    assert [p.name for p in Path(scratch).iterdir()] == ["t"]


def test_report(spark, small_dir):
    report = jobs.catalogue_lookups(spark, small_dir)
    assert report.columns == ["lookup", "title_id", "member_id"]
    assert report.count() == report.distinct().count() > 0
