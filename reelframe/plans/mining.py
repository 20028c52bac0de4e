"""Inputs for dependency discovery, co-star mining and clustering, from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.grouping import keep_singleton_groups
from reelframe.plans.catalogue import Catalogue

# Columns of the wide relation, in the order dependency results list them.
WIDE_COLUMNS = [
    "movieid",
    "type",
    "startyear",
    "runtime",
    "avgrating",
    "genreid",
    "genre",
    "memberid",
    "birthyear",
    "character",
]

# Genres clustered by the k-means sweep, and its values of k.
SWEEP_GENRES = ["Action", "Horror", "Romance", "Sci-Fi", "Thriller"]
SWEEP_KS = list(range(10, 51, 5))


def build_wide_relation(cat: Catalogue, min_runtime: int = 90) -> DataFrame:
    """Single-character acting credits in titles of at least ``min_runtime`` minutes, one row per genre."""
    # Role names are one-to-one with character ids, so singletons are the same on either.
    singles = keep_singleton_groups(cat.cast_role_names, ["actor_id", "title_id"])
    titles = cat.titles.where(F.col("runtime") >= min_runtime).select(
        "title_id", "type", F.col("start_year").alias("startyear"), "runtime", F.col("avg_rating").alias("avgrating")
    )
    genres = cat.title_genres.join(cat.genres, "genre_id")
    members = cat.members.select(F.col("member_id").alias("actor_id"), F.col("birth_year").alias("birthyear"))
    wide = singles.join(titles, "title_id").join(genres, "title_id").join(members, "actor_id")
    return wide.select(
        F.col("title_id").alias("movieid"),
        "type",
        "startyear",
        "runtime",
        "avgrating",
        F.col("genre_id").alias("genreid"),
        "genre",
        F.col("actor_id").alias("memberid"),
        "birthyear",
        "character",
    )


def build_baskets(cat: Catalogue, min_rating: float = 5) -> DataFrame:
    """``(movie, actor)`` pairs of movies rated above ``min_rating``."""
    movies = cat.titles.where((F.col("type") == "movie") & (F.col("avg_rating") > min_rating)).select("title_id")
    pairs = cat.role("actor").join(movies, "title_id", "left_semi")
    return pairs.select(F.col("title_id").alias("movie"), F.col("person_id").alias("actor")).distinct()


def genre_points(scaled: DataFrame, population: DataFrame, genres: list[str]) -> DataFrame:
    """Scaled points of the given genres as ``(genre, title_id, kmeansnorm)``; a point appears once per genre."""
    tagged = population.select("title_id", F.explode(F.array_distinct("genres")).alias("genre")).where(
        F.col("genre").isin(*genres)
    )
    return tagged.join(scaled, "title_id").select("genre", "title_id", "kmeansnorm")
