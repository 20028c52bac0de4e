"""Nested member and title documents, their export and the document queries.

A title document carries five child arrays (genres, actors with their roles,
directors, producers, writers).  Each child is aggregated per title before it
meets the titles, so every join is one-to-one and no child multiplies
another; a query that reads only some arrays computes only those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from reelframe.functions.columns import replace_quotes
from reelframe.plans.catalogue import Catalogue, row_counts
from reelframe.session import concurrently
from reelframe.sources.sinks import write_for_lookup, write_json_lines

_CREW = ("director", "producer", "writer")


def member_documents(members: DataFrame) -> DataFrame:
    """One document per member; double quotes in names become single quotes."""
    return members.select(
        F.col("member_id").alias("_id"),
        replace_quotes("name").alias("name"),
        F.col("birth_year").alias("birthYear"),
        F.col("death_year").alias("deathYear"),
    )


def _title_children(cat: Catalogue, quotes: bool = True) -> dict[str, DataFrame]:
    """One aggregate per child array, each grouped by title.

    Every aggregate has ``title_id`` as its only grouping key, so when a query
    reads no column of a child, the optimizer drops that child's left join and
    its whole computation.  An aggregate never produces an empty array, so a
    title without children gets NULL from the left join.
    """
    children = {
        "genres": cat.genre_pairs.groupBy("title_id").agg(F.array_sort(F.collect_list("genre")).alias("genres")),
    }
    # Routed by title once: both groupings below (title and actor, then title) reuse that split.
    roles = cat.cast_role_names.repartition("title_id").groupBy("title_id", "actor_id").agg(
        F.array_sort(F.collect_list(replace_quotes("character") if quotes else F.col("character"))).alias("roles")
    )
    children["actors"] = roles.groupBy("title_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("actor_id").alias("actor"), F.col("roles")))).alias("actors")
    )
    for role in _CREW:
        crew = cat.title_roles.where(F.col("role") == role)
        children[f"{role}s"] = crew.groupBy("title_id").agg(F.array_sort(F.collect_list("person_id")).alias(f"{role}s"))
    return children


def title_documents(
    cat: Catalogue, replace_double_quotes: bool = True, enrich: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """One nested document per catalogue title; an array with no element is NULL.

    Double quotes in type, titles and role names become single quotes unless
    ``replace_double_quotes`` is false (then text is kept as stored).
    ``enrich`` may add columns to the titles; it gets them before the arrays
    join, so that a match by title does not move whole documents.
    """
    def text(c: str):
        return replace_quotes(c) if replace_double_quotes else F.col(c)

    docs = cat.titles.select(
        "title_id",
        text("type").alias("type"),
        text("title").alias("title"),
        text("original_title").alias("originaltitle"),
        F.col("start_year").alias("startyear"),
        F.col("end_year").alias("endyear"),
        "runtime",
        F.col("avg_rating").alias("avgrating"),
        F.col("num_votes").alias("numvotes"),
    )
    added = []
    if enrich:
        plain, docs = docs.columns, enrich(docs)
        added = [c for c in docs.columns if c not in plain]
    for child in _title_children(cat, replace_double_quotes).values():
        docs = docs.join(child, "title_id", "left")
    return docs.select(
        F.col("title_id").alias("_id"),
        "type",
        "title",
        "originaltitle",
        "startyear",
        "endyear",
        "runtime",
        "avgrating",
        "numvotes",
        "genres",
        "actors",
        "directors",
        "producers",
        "writers",
        *added,
    )


def export_documents(members: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Write both collections as JSON lines (NULL fields omitted) and count them back."""
    spark = members.sparkSession
    paths = {"members": f"{out_dir}/members", "movies": f"{out_dir}/movies"}
    concurrently(
        {
            "members": lambda: write_json_lines(members, paths["members"]),
            "movies": lambda: write_json_lines(movies, paths["movies"]),
        }
    )
    stored = {
        "members": spark.read.schema(members.schema).json(paths["members"]),
        "movies": spark.read.schema(movies.schema).json(paths["movies"]),
    }
    return row_counts(stored, "collection").withColumnRenamed("rows", "documents")


def write_lookup_layout(members: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Store members range-split and sorted by name, title documents split by start year.

    A name-prefix filter then reads only the files whose name range overlaps
    the prefix, and a start-year filter reads one folder.
    """
    spark = members.sparkSession
    concurrently(
        {
            "members": lambda: write_for_lookup(members, f"{out_dir}/members", range_by=["name", "member_id"], sort_by=["name"]),
            "movies": lambda: write_for_lookup(movies, f"{out_dir}/movies", partition_by=["startyear"], sort_by=["_id"]),
        }
    )
    stored = {
        "members": spark.read.schema(members.schema).parquet(f"{out_dir}/members"),
        "movies": spark.read.schema(movies.schema).parquet(f"{out_dir}/movies"),
    }
    return row_counts(stored, "table")


# ---------------------------------------------------------------------------
# Document queries
# ---------------------------------------------------------------------------


def _living(members: DataFrame, alive_only: bool) -> DataFrame:
    return members.where(F.col("deathYear").isNull()) if alive_only else members


def _crew_pairs(docs: DataFrame, array_col: str) -> DataFrame:
    """Distinct ``(title, member)`` pairs from an id array of the documents."""
    return docs.select(F.col("_id").alias("title_id"), F.explode(F.array_distinct(array_col)).alias("member_id"))


def doc_actors_by_prefix(docs: DataFrame, members: DataFrame, pattern: str = "^Phi*", year: int = 2014) -> DataFrame:
    """Living actors whose name matches ``pattern``, per title whose year differs or is missing.

    ``pattern`` is a regular-expression search, so ``^Phi*`` matches any name
    starting with ``Ph``.
    """
    kept = docs.where(~F.col("startyear").eqNullSafe(F.lit(year)))
    pairs = kept.select(
        F.col("_id").alias("title_id"), F.explode(F.array_distinct(F.col("actors.actor"))).alias("member_id")
    )
    people = members.where(F.col("name").rlike(pattern) & F.col("deathYear").isNull()).select(
        F.col("_id").alias("member_id"), "name"
    )
    return pairs.join(people, "member_id").select("title_id", "member_id", "name")


def doc_genre_producers(
    docs: DataFrame,
    members: DataFrame,
    name: str = "Gill",
    genre: str = "Talk-Show",
    year: int = 2017,
    min_count: int = 50,
    alive_only: bool = False,
) -> DataFrame:
    """Producer names containing ``name`` with at least ``min_count`` such titles; namesakes merge.

    ``alive_only`` keeps only members without a death year.
    """
    kept = docs.where(F.array_contains("genres", genre) & (F.col("startyear") == year))
    people = _living(members, alive_only).where(F.col("name").contains(name)).select(F.col("_id").alias("member_id"), "name")
    pairs = _crew_pairs(kept, "producers").join(people, "member_id")
    counted = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") >= min_count)


def doc_writer_avg_runtime(docs: DataFrame, members: DataFrame, name: str = "Bhardwaj", alive_only: bool = False) -> DataFrame:
    """Mean runtime over (writer, title) pairs of writers whose name contains ``name``.

    No row when no pair exists.  ``alive_only`` keeps only living writers.
    """
    writers = docs.select(F.explode(F.array_distinct("writers")).alias("member_id"), "runtime")
    people = _living(members, alive_only).where(F.col("name").contains(name)).select(F.col("_id").alias("member_id"))
    pairs = writers.join(people, "member_id", "left_semi")
    summary = pairs.agg(F.avg("runtime").alias("avg_runtime"), F.count(F.lit(1)).alias("_pairs"))
    return summary.where(F.col("_pairs") > 0).select("avg_runtime")


def doc_long_run_producers(docs: DataFrame, members: DataFrame, runtime: int = 120, alive_only: bool = False) -> DataFrame:
    """Producer names with their number of movies of at least ``runtime`` minutes.

    ``alive_only`` keeps only living producers.
    """
    kept = docs.where((F.col("type") == "movie") & (F.col("runtime") >= runtime))
    people = _living(members, alive_only).select(F.col("_id").alias("member_id"), "name")
    pairs = _crew_pairs(kept, "producers").join(people, "member_id")
    return pairs.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))


def titles_without_living_makers(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Titles whose directors and writers have all died, with these makers and the year the last of them died.

    A maker without a known year of death counts as living.  Rights in a title often run
    for a number of years from the last of these deaths.
    """
    def ids(array: str):
        return F.coalesce(array, F.array().cast("array<bigint>"))

    made = docs.select("_id", "title", "startyear", F.explode(F.array_union(ids("directors"), ids("writers"))).alias("maker"))
    dead = members.where(F.col("deathYear").isNotNull()).select(F.col("_id").alias("maker"), F.struct("_id", "name", "deathYear").alias("member"))
    per_title = made.join(dead, "maker", "left").groupBy("_id", "title", "startyear").agg(
        F.count_if(F.col("member").isNull()).alias("living"),
        F.array_sort(F.collect_list("member")).alias("makers"),
        F.max("member.deathYear").alias("last_death"),
    )
    return per_title.where("living = 0").drop("living")


def doc_director_actor_titles(
    docs: DataFrame,
    members: DataFrame,
    genre: str = "Sci-Fi",
    director: str = "Orla Venn",
    actor: str = "Bram Kessick",
) -> DataFrame:
    """Titles of ``genre`` with the named director and actor, with the actor's roles; one row for each pair of namesakes."""
    kept = docs.where(F.array_contains("genres", genre))
    directors = members.where(F.col("name") == director).select(
        F.col("_id").alias("director_id"), F.col("name").alias("director_name")
    )
    actors = members.where(F.col("name") == actor).select(
        F.col("_id").alias("actor_id"), F.col("name").alias("actor_name")
    )
    by_director = kept.select(
        F.col("_id").alias("title_id"), "originaltitle", "actors", F.explode("directors").alias("director_id")
    ).join(directors, "director_id")
    with_actor = by_director.select(
        "title_id", "originaltitle", "director_id", "director_name", F.explode("actors").alias("entry")
    ).select("title_id", "originaltitle", "director_id", "director_name", F.col("entry.actor").alias("actor_id"), F.col("entry.roles").alias("roles"))
    return with_actor.join(actors, "actor_id").select(
        "title_id", "originaltitle", "director_id", "director_name", "actor_id", "actor_name", "roles"
    )


def rating_distribution_by_genre(docs: DataFrame, min_votes: int = 10001) -> DataFrame:
    """Box-plot figures of average rating per genre.

    Quartiles are exact (linear interpolation); ``percentile`` keeps a count
    per distinct rating, so its state stays small however large a genre is.
    Whiskers and outliers come from one more aggregate over the rows joined to
    their genre's quartiles.
    """
    rated = docs.where(
        F.col("genres").isNotNull() & F.col("avgrating").isNotNull() & (F.col("numvotes") >= min_votes)
    ).select(F.explode("genres").alias("genre"), F.col("avgrating").alias("r"))
    stats = rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("r").alias("min"),
        F.max("r").alias("max"),
        F.percentile("r", [0.25, 0.5, 0.75]).alias("_q"),
    ).select("genre", "n", "min", "max", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fenced = stats.select(
        "genre",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = (F.col("r") >= F.col("_lo")) & (F.col("r") <= F.col("_hi"))
    whiskers = rated.join(fenced, "genre").groupBy("genre").agg(
        F.min(F.when(inside, F.col("r"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("r"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )
    return stats.join(whiskers, "genre").select(
        "genre", "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers"
    )


def rating_quartiles_approx(docs: DataFrame, min_votes: int = 10001, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per genre, one bounded sketch per genre (rank error <= n/accuracy)."""
    rated = docs.where(
        F.col("genres").isNotNull() & F.col("avgrating").isNotNull() & (F.col("numvotes") >= min_votes)
    ).select(F.explode("genres").alias("genre"), F.col("avgrating").alias("r"))
    q = rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return q.select("genre", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def avg_cast_size_by_genre(docs: DataFrame) -> DataFrame:
    """Mean number of actors with a character per title, per genre."""
    kept = docs.where(F.col("actors").isNotNull() & F.col("genres").isNotNull())
    sized = kept.select(F.explode("genres").alias("genre"), F.size("actors").alias("_cast"))
    return sized.groupBy("genre").agg(F.avg("_cast").alias("avg_cast"))


def titles_per_year(docs: DataFrame) -> DataFrame:
    """Titles per start year; the unknown year is a group of its own."""
    return docs.groupBy(F.col("startyear").alias("start_year")).agg(F.count(F.lit(1)).alias("titles"))


def cluster_population(docs: DataFrame, min_votes: int = 10000) -> DataFrame:
    """Movies with more than ``min_votes`` votes and a known start year and rating."""
    kept = docs.where(
        (F.col("type") == "movie")
        & (F.col("numvotes") > min_votes)
        & F.col("startyear").isNotNull()
        & F.col("avgrating").isNotNull()
    )
    return kept.select(
        F.col("_id").alias("title_id"), "genres", F.col("startyear").alias("start_year"), F.col("avgrating").alias("avg_rating")
    )
