"""Stored tables of titles, members and roles for lookups that read little of them.

Titles are clustered by type, runtime, start and end year together, members by name and
death year, roles by character.  Ids have Bloom filters, so that what a lookup names can be
fetched from any of the tables as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.plans.catalogue import Catalogue
from reelframe.session import concurrently
from reelframe.sources.sinks import write_clustered


def store_lookup_tables(cat: Catalogue, out_dir: str, rows_per_file: int = 2_000_000) -> dict[str, DataFrame]:
    """Store ``titles``, ``members`` and ``roles`` (actor_id, title_id, character) and return the stored tables."""
    layout = {
        "titles": (cat.titles, ["start_year", "type", "runtime", "end_year"], ["title_id"]),
        "members": (cat.members, ["name", "death_year"], ["member_id"]),
        "roles": (cat.cast_role_names, ["character"], ["actor_id", "title_id"]),
    }
    concurrently({name: (lambda name=name, table=table: write_clustered(table[0], f"{out_dir}/{name}", *table[1:], rows_per_file)) for name, table in layout.items()})
    spark = cat.titles.sparkSession
    return {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}") for name, (df, *_) in layout.items()}


def titles_where(tables: dict[str, DataFrame], condition: Column) -> DataFrame:
    return tables["titles"].where(condition).select("title_id", F.lit(None).cast("bigint").alias("member_id"))


def members_where(tables: dict[str, DataFrame], condition: Column) -> DataFrame:
    return tables["members"].where(condition).select(F.lit(None).cast("bigint").alias("title_id"), "member_id")


def played(tables: dict[str, DataFrame], character: str) -> DataFrame:
    """Who played exactly this character, and in which title."""
    return tables["roles"].where(F.col("character") == character).select("title_id", F.col("actor_id").alias("member_id")).distinct()


def catalogue_lookups(tables: dict[str, DataFrame], year: int = 2017, runtime: int = 120, prefix: str = "Phi", character: str = "Jesus Christ") -> dict[str, DataFrame]:
    """One lookup for each indexed column, as ``title_id, member_id`` of what it finds."""
    return {
        "long_movies": titles_where(tables, (F.col("type") == "movie") & (F.col("runtime") > runtime)),
        "started": titles_where(tables, F.col("start_year") == year),
        "ended": titles_where(tables, F.col("end_year") == year),
        "named": members_where(tables, F.col("name").startswith(prefix)),
        "died": members_where(tables, F.col("death_year") == year),
        "played": played(tables, character),
    }


def lookup_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The standard lookups together: ``lookup, title_id, member_id``."""
    out = None
    for name, found in catalogue_lookups(tables).items():
        named = found.select(F.lit(name).alias("lookup"), "title_id", "member_id")
        out = named if out is None else out.unionByName(named)
    return out
