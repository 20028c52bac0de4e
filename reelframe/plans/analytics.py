"""Analytical queries over the normalised catalogue and over the raw dumps.

The same questions are asked of both forms and give different answers: the
catalogue drops adult titles, de-duplicates credits and counts actresses as
actors, while the raw dumps keep adult titles, repeated credit rows and the
exact category text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import parse_string_array, split_list
from reelframe.plans.catalogue import Catalogue

# ---------------------------------------------------------------------------
# Over the catalogue
# ---------------------------------------------------------------------------


def rel_credits_without_role(cat: Catalogue) -> DataFrame:
    """Number of (actor, title) pairs of the actor bridge with no character."""
    pairs = cat.role("actor").select(F.col("person_id").alias("actor_id"), "title_id")
    bare = pairs.join(cat.cast_role_names.select("actor_id", "title_id"), ["actor_id", "title_id"], "left_anti")
    return bare.agg(F.count(F.lit(1)).cast("bigint").alias("credits"))


def rel_actors_by_prefix(cat: Catalogue, prefix: str = "Phi", year: int = 2014) -> DataFrame:
    """Movie credits of living actors named with ``prefix``, in movies of a known year other than ``year``."""
    people = cat.members.where(F.col("name").startswith(prefix) & F.col("death_year").isNull()).select(
        F.col("member_id").alias("person_id"), "name"
    )
    movies = cat.titles.where(
        (F.col("type") == "movie") & F.col("start_year").isNotNull() & (F.col("start_year") != year)
    ).select("title_id", "start_year", "end_year")
    acted = cat.role("actor").join(people, "person_id").join(movies, "title_id")
    return acted.select(F.col("person_id").alias("member_id"), "name", "title_id", "start_year", "end_year")


def actors_by_prefix_without_year(cat: Catalogue, prefix: str = "Phi", year: int = 2014) -> DataFrame:
    """Living actors named with ``prefix`` who acted in movies but in no movie of ``year``.

    The set reading of "actors with no movie in that year": an anti-join on
    the actor's movie credits of that year, where the row filter of
    ``rel_actors_by_prefix`` still lists such an actor through other years.
    ``movies`` counts the actor's movies.
    """
    people = cat.members.where(F.col("name").startswith(prefix) & F.col("death_year").isNull()).select(
        F.col("member_id").alias("person_id"), "name"
    )
    movies = cat.titles.where(F.col("type") == "movie").select("title_id", "start_year")
    acted = cat.role("actor").join(movies, "title_id")
    in_year = acted.where(F.col("start_year") == year).select("person_id")
    counted = acted.join(in_year, "person_id", "left_anti").groupBy("person_id").agg(F.count(F.lit(1)).alias("movies"))
    return counted.join(people, "person_id").select(F.col("person_id").alias("member_id"), "name", "movies")


def rel_genre_producers(cat: Catalogue, name: str = "Gill", genre: str = "Talk-Show", year: int = 2017) -> DataFrame:
    """Producers whose name contains ``name`` with their ``genre`` titles of ``year``, most first."""
    in_genre = cat.genre_pairs.where(F.col("genre") == genre).select("title_id")
    titles = cat.titles.where(F.col("start_year") == year).select("title_id").join(in_genre, "title_id", "left_semi")
    people = cat.members.where(F.col("name").contains(name)).select(F.col("member_id").alias("person_id"), "name")
    credits = cat.role("producer").join(titles, "title_id", "left_semi").join(people, "person_id")
    counted = credits.groupBy("person_id", "name").agg(F.count(F.lit(1)).alias("shows"))
    return counted.select(F.col("person_id").alias("member_id"), "name", "shows").orderBy(F.desc("shows"), "member_id")


def rel_long_run_producers(cat: Catalogue, runtime: int = 120) -> DataFrame:
    """Living producers with their number of titles longer than ``runtime`` minutes, most first.

    Credits are counted per person before the name is attached, so the join
    to the members sees one row per producer rather than one per credit.
    """
    long_titles = cat.titles.where(F.col("runtime") > runtime).select("title_id")
    counted = (
        cat.role("producer")
        .join(long_titles, "title_id", "left_semi")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    living = cat.members.where(F.col("death_year").isNull()).select(F.col("member_id").alias("person_id"), "name")
    named = counted.join(living, "person_id")
    return named.select(F.col("person_id").alias("member_id"), "name", "titles").orderBy(F.desc("titles"), "member_id")


def rel_actors_by_role(cat: Catalogue, role: str = "Jesus Christ") -> DataFrame:
    """Living actors who played the character named exactly ``role``."""
    players = cat.cast_role_names.where(F.col("character") == role).select(F.col("actor_id").alias("member_id"))
    living = cat.members.where(F.col("death_year").isNull()).select("member_id", "name")
    return living.join(players, "member_id", "left_semi")


def title_type_counts_by_decade(titles: DataFrame) -> DataFrame:
    """Titles per type and start decade, with the plain means of rating and votes over the rated ones."""
    decade = (F.floor(F.col("start_year") / 10) * 10).cast("int")
    return titles.groupBy("type", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("titles"), F.avg("avg_rating").alias("avg_rating"), F.avg("num_votes").alias("avg_votes")
    )


# ---------------------------------------------------------------------------
# Straight from the raw dumps
# ---------------------------------------------------------------------------


def profile_texts(dumps: dict[str, DataFrame]) -> DataFrame:
    """Per dump and column read as text: rows, missing values, distinct values and whole numbers.

    Equal values are counted together first, so a column costs one aggregate
    however many columns are profiled.
    """
    out = None
    value, n = F.col("value"), F.col("_n")
    for name, df in dumps.items():
        counted = df.unpivot([], df.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        # A row of each column without a value keeps the columns of an empty dump.
        columns = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, _n bigint")
        figures = counted.unionByName(columns).groupBy("column_name").agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(value == "\\N", n)), F.lit(0)).alias("missing"),
            F.count_if(value != "\\N").alias("distinct_values"),
            F.coalesce(F.sum(F.when(value.rlike(r"^-?[0-9]+\z"), n)), F.lit(0)).alias("whole_numbers"),
        ).select(F.lit(name).alias("dump"), "column_name", "rows", "missing", "distinct_values", "whole_numbers")
        out = figures if out is None else out.unionByName(figures)
    return out


def raw_actors_by_prefix(
    basics: DataFrame, names: DataFrame, principals: DataFrame, prefix: str = "Phi", year: int = 2014
) -> DataFrame:
    """Living ``actor`` credits in movies whose year is not ``year`` (or unknown); repeats kept."""
    credits = principals.where(F.col("category") == "actor").select("tconst", "nconst")
    people = names.where(F.col("primaryName").startswith(prefix) & F.col("deathYear").isNull()).select(
        "nconst", "primaryName"
    )
    movies = basics.where((F.col("titleType") == "movie") & ~F.col("startYear").eqNullSafe(F.lit(year))).select(
        "tconst", "primaryTitle", "startYear"
    )
    return credits.join(people, "nconst").join(movies, "tconst").select(
        "nconst", "primaryName", "primaryTitle", "startYear"
    )


def raw_genre_producers(
    basics: DataFrame,
    names: DataFrame,
    principals: DataFrame,
    name: str = "Gill",
    genre: str = "Talk-Show",
    year: int = 2017,
) -> DataFrame:
    """Producer credits on ``genre`` titles of ``year`` for names containing ``name``, most first."""
    titles = basics.where((F.col("startYear") == year) & F.array_contains(split_list("genres"), genre)).select("tconst")
    people = names.where(F.col("primaryName").contains(name)).select("nconst", "primaryName")
    credits = principals.where(F.col("category") == "producer").select("tconst", "nconst")
    counted = (
        credits.join(titles, "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("talkShowCount"))
        .join(people, "nconst")
    )
    return counted.select("nconst", "primaryName", "talkShowCount").orderBy(F.desc("talkShowCount"), "nconst")


def raw_long_run_producers(basics: DataFrame, names: DataFrame, principals: DataFrame, runtime: int = 120) -> DataFrame:
    """Living producers with their credits on titles over ``runtime`` minutes, most first.

    Credits are counted per person with a partial aggregate before the names
    are joined, so a prolific person adds one row to the join, not thousands.
    """
    titles = basics.where(F.col("runtimeMinutes") > runtime).select("tconst")
    living = names.where(F.col("deathYear").isNull()).select("nconst", "primaryName")
    counted = (
        principals.where(F.col("category") == "producer")
        .select("tconst", "nconst")
        .join(titles, "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("titleCount"))
        .join(living, "nconst")
    )
    return counted.select("nconst", "primaryName", "titleCount").orderBy(F.desc("titleCount"), "nconst")


def top_long_run_producers(basics: DataFrame, names: DataFrame, principals: DataFrame, runtime: int = 120, k: int = 10) -> DataFrame:
    """The ``k`` living producers with most long-title credits, ranked 1..k (ties by id)."""
    ranked = raw_long_run_producers(basics, names, principals, runtime)
    top = ranked.orderBy(F.desc("titleCount"), F.asc("nconst")).limit(k)
    w = Window.orderBy(F.desc("titleCount"), F.asc("nconst"))
    return top.select(F.row_number().over(w).alias("rank"), "nconst", "primaryName", "titleCount")


def raw_actors_by_role(
    basics: DataFrame,
    names: DataFrame,
    principals: DataFrame,
    roles: tuple[str, ...] = ("Jesus", "Christ"),
    sole_role: bool = True,
) -> DataFrame:
    """Living ``actor`` credits whose only listed role is one of ``roles``; repeats kept.

    With ``sole_role`` false a credit matches when any of its listed roles is
    one of ``roles``.
    """
    parsed = parse_string_array("characters")
    if sole_role:
        match = (F.size(parsed) == 1) & parsed[0].isin(*roles)
    else:
        match = F.coalesce(F.arrays_overlap(parsed, F.array(*[F.lit(r) for r in roles])), F.lit(False))
    credits = principals.where((F.col("category") == "actor") & match).select("tconst", "nconst")
    living = names.where(F.col("deathYear").isNull()).select("nconst", "primaryName", "deathYear")
    known = credits.join(basics.select("tconst"), "tconst", "left_semi")
    return known.join(living, "nconst").select("nconst", "primaryName", "deathYear")
