"""Normalising the four dumps into the movies-only schema and the full catalogue.

The full catalogue has ten tables: ``title``, ``genre``, ``title_genre``,
``member``, four role bridges (``title_producer``, ``title_director``,
``title_writer``, ``title_actor``), ``character`` and
``actor_title_character``.  The role bridges are kept as one frame with a
``role`` column so one pass over the credits serves all four.

Every table is a lazy plan over the dumps; ``Catalogue`` builds each on first
use, so a query only pays for the tables it touches.  Surrogate ids for genres
and characters are dense and ordered by value, hence independent of how the
input is partitioned.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import parse_string_array, person_id, split_list, title_id
from reelframe.operators.constraints import ForeignKey, NotNull, PrimaryKey, check_constraints
from reelframe.operators.dictionary import dense_ids
from reelframe.session import concurrently, remove_folder
from reelframe.sources.readers import read_dumps
from reelframe.sources.sinks import save_table

# Credit categories of each role bridge in the full catalogue (actresses are actors).
CATALOGUE_ROLES = {
    "producer": "producer",
    "director": "director",
    "writer": "writer",
    "actor": "actor",
    "actress": "actor",
}

# Credit categories kept by the movies-only schema; there, actresses are left out.
MOVIE_CREW_ROLES = ("actor", "writer", "director", "producer")

CATALOGUE_TABLES = (
    "title",
    "genre",
    "title_genre",
    "member",
    "title_producer",
    "title_director",
    "title_writer",
    "title_actor",
    "character",
    "actor_title_character",
)

# Kept titles whose credits one task joins and frees of repeats.
TITLES_PER_TASK = 100_000


def _role_of(category_col: str, mapping: dict[str, str]):
    expr = None
    for category, role in mapping.items():
        cond = F.col(category_col) == F.lit(category)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


# ---------------------------------------------------------------------------
# Movies-only schema
# ---------------------------------------------------------------------------


def movie_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Non-adult titles of type ``movie`` with split genres and a nullable rating link."""
    movies = basics.where((F.col("titleType") == "movie") & (F.col("isAdult") == 0)).select(
        title_id("tconst").alias("title_id"),
        F.col("primaryTitle").alias("primary_title"),
        split_list("genres").alias("genres"),
    )
    rated = ratings.select(title_id("tconst").alias("_rated")).distinct()
    linked = movies.join(rated, movies["title_id"] == rated["_rated"], "left")
    return linked.select("title_id", "primary_title", "genres", F.col("_rated").alias("rating"))


def movie_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row, orphans included."""
    return ratings.select(
        title_id("tconst").alias("title_id"),
        F.col("averageRating").alias("rating"),
        F.col("numVotes").alias("votes"),
    )


def movie_people(names: DataFrame) -> DataFrame:
    return names.select(person_id("nconst").alias("person_id"), F.col("primaryName").alias("primary_name"))


def movie_crew(principals: DataFrame, movies: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct ``(role, title_id, person_id)`` for the four crew roles of kept movies."""
    credits = principals.where(F.col("category").isin(*MOVIE_CREW_ROLES) & F.col("nconst").isNotNull()).select(
        F.col("category").alias("role"),
        title_id("tconst").alias("title_id"),
        person_id("nconst").alias("person_id"),
    )
    kept = credits.join(movies.select("title_id"), "title_id", "left_semi").distinct()
    people = names.select(person_id("nconst").alias("person_id"))
    return kept.join(people, "person_id", "left_semi").select("role", "title_id", "person_id")


# ---------------------------------------------------------------------------
# Full catalogue
# ---------------------------------------------------------------------------


def kept_titles(basics: DataFrame) -> DataFrame:
    """Titles of every type whose ``isAdult`` is not 1 (a NULL flag is kept)."""
    return basics.where(~F.coalesce(F.col("isAdult") == 1, F.lit(False)))


def catalogue_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    titles = kept_titles(basics).select(
        "tconst",
        title_id("tconst").alias("title_id"),
        F.col("titleType").alias("type"),
        F.col("primaryTitle").alias("title"),
        F.col("originalTitle").alias("original_title"),
        F.col("startYear").alias("start_year"),
        F.col("endYear").alias("end_year"),
        F.col("runtimeMinutes").alias("runtime"),
    )
    # One row per rated title (the dump holds at most one).  Grouping by the key lets the
    # optimizer drop the whole join from plans that read neither rating column.
    rates = ratings.groupBy("tconst").agg(
        F.max("averageRating").alias("avg_rating"), F.max("numVotes").alias("num_votes")
    )
    return titles.join(rates, "tconst", "left").drop("tconst")


def title_genre_names(basics: DataFrame) -> DataFrame:
    """Distinct ``(title_id, genre)`` from the comma-split genres of kept titles."""
    exploded = kept_titles(basics).select(
        title_id("tconst").alias("title_id"), F.explode(split_list("genres")).alias("genre")
    )
    return exploded.where(F.col("genre").isNotNull() & (F.col("genre") != "")).distinct()


def catalogue_members(names: DataFrame) -> DataFrame:
    return names.select(
        person_id("nconst").alias("member_id"),
        F.col("primaryName").alias("name"),
        F.col("birthYear").alias("birth_year"),
        F.col("deathYear").alias("death_year"),
    )


def catalogue_title_roles(principals: DataFrame, titles: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct ``(role, person_id, title_id)`` for the four role bridges.

    Credits are first restricted to kept titles; the join leaves them
    partitioned by title, so the de-duplication on ``(role, person, title)``
    needs no further shuffle.  Ids compress so well that Spark, which goes by
    shuffled bytes, would give many millions of credits to one task; the
    number of titles sets the number of tasks instead.  The member check then
    runs on the de-duplicated pairs (adaptive execution splits a hot person's
    partition).
    """
    credits = principals.where(F.col("category").isin(*CATALOGUE_ROLES) & F.col("nconst").isNotNull()).select(
        _role_of("category", CATALOGUE_ROLES).alias("role"),
        person_id("nconst").alias("person_id"),
        title_id("tconst").alias("title_id"),
    )
    kept = titles.select("title_id")
    tasks = -(-kept.count() // TITLES_PER_TASK)
    if tasks > 1:
        credits, kept = credits.repartition(tasks, "title_id"), kept.repartition(tasks, "title_id")
    # An inner join, as a semi-join would be moved before the repartitioning; no pair is kept twice.
    in_titles = credits.join(kept, "title_id").distinct()
    return in_titles.join(members.select(F.col("member_id").alias("person_id")), "person_id", "left_semi").select(
        "role", "person_id", "title_id"
    )


def character_names(principals: DataFrame) -> DataFrame:
    """Every non-NULL role name of every credit, parsed as a JSON string array."""
    names = principals.where(F.col("characters").isNotNull()).select(
        F.explode_outer(parse_string_array("characters")).alias("character")
    )
    return names.where(F.col("character").isNotNull())


def cast_role_names(principals: DataFrame, title_actor: DataFrame) -> DataFrame:
    """Distinct ``(actor_id, title_id, character)`` for pairs of the actor bridge.

    Credits of any category count, as long as the (person, title) pair is in
    the actor bridge.  Names, not ids: consumers that only need the names
    (documents, role lookups) skip the character dictionary entirely.
    """
    credits = principals.where(F.col("characters").isNotNull() & F.col("nconst").isNotNull()).select(
        person_id("nconst").alias("actor_id"),
        title_id("tconst").alias("title_id"),
        "characters",
    )
    pairs = title_actor.select(F.col("person_id").alias("actor_id"), "title_id")
    played = credits.join(pairs, ["actor_id", "title_id"], "left_semi")
    # The text is shuffled as it is, being shorter than parsed names; explode_outer keeps the
    # optimizer from re-parsing it in an inferred size filter.
    named = played.select("actor_id", "title_id", F.explode_outer(parse_string_array("characters")).alias("character")).where(
        F.col("character").isNotNull()
    )
    return named.distinct()


def catalogue_cast_roles(role_names: DataFrame, characters: DataFrame) -> DataFrame:
    """Distinct ``(actor_id, title_id, character_id)``: the role names numbered by the dictionary."""
    return role_names.join(characters, "character").select("actor_id", "title_id", "character_id")


class Catalogue:
    """The full normalised catalogue over the four dumps, built lazily."""

    def __init__(self, dumps: dict[str, DataFrame]):
        self.dumps = dumps

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalogue":
        return cls(read_dumps(spark, folder))

    @classmethod
    def from_published(cls, spark: SparkSession, out_dir: str) -> "Catalogue":
        """The published catalogue of ``out_dir``: queries read the stored tables, not the dumps.

        Build once with ``publish_catalogue``, then answer many questions from
        the stored tables (the materialised form of every catalogue table).
        """
        tables = read_published_catalogue(spark, out_dir)
        cat = cls({})
        cat.__dict__.update(
            titles=tables["title"],
            title_ids=tables["title"].select("title_id"),
            genres=tables["genre"],
            title_genres=tables["title_genre"],
            members=tables["member"],
            characters=tables["character"],
            cast_roles=tables["actor_title_character"],
        )
        cat.__dict__["title_roles"] = read_title_roles(spark, last_published(spark, out_dir)["folder"])
        cat.__dict__["genre_pairs"] = tables["title_genre"].join(tables["genre"], "genre_id").select("title_id", "genre")
        cat.__dict__["cast_role_names"] = (
            tables["actor_title_character"].join(tables["character"], "character_id").select("actor_id", "title_id", "character")
        )
        return cat

    @cached_property
    def titles(self) -> DataFrame:
        return catalogue_titles(self.dumps["title_basics"], self.dumps["title_ratings"])

    @cached_property
    def genre_pairs(self) -> DataFrame:
        return title_genre_names(self.dumps["title_basics"])

    @cached_property
    def genres(self) -> DataFrame:
        return dense_ids(self.genre_pairs, "genre", "genre_id")

    @cached_property
    def title_genres(self) -> DataFrame:
        return self.genre_pairs.join(self.genres, "genre").select("genre_id", "title_id")

    @cached_property
    def members(self) -> DataFrame:
        return catalogue_members(self.dumps["name_basics"])

    @cached_property
    def title_ids(self) -> DataFrame:
        """Ids of the kept titles, straight from the dump (no rating join needed to test membership)."""
        return kept_titles(self.dumps["title_basics"]).select(title_id("tconst").alias("title_id"))

    @cached_property
    def title_roles(self) -> DataFrame:
        return catalogue_title_roles(self.dumps["title_principals"], self.title_ids, self.members)

    def role(self, role: str) -> DataFrame:
        """One role bridge as ``(person_id, title_id)``."""
        return self.title_roles.where(F.col("role") == role).select("person_id", "title_id")

    @cached_property
    def characters(self) -> DataFrame:
        return dense_ids(character_names(self.dumps["title_principals"]), "character", "character_id")

    @cached_property
    def cast_role_names(self) -> DataFrame:
        return cast_role_names(self.dumps["title_principals"], self.role("actor"))

    @cached_property
    def cast_roles(self) -> DataFrame:
        return catalogue_cast_roles(self.cast_role_names, self.characters)

    def materialize(self, folder: str) -> dict[str, DataFrame]:
        """Store every table once, in dependency order, and switch to the stored copies.

        Each table is computed a single time and later tables are built from
        the files of earlier ones, so shared inputs (the role bridges feed the
        cast roles and four published tables) are never recomputed.  Tables
        that do not read each other are written at the same time.  The role
        bridges are written once, split into one folder per role.
        """
        spark = self.dumps["title_basics"].sparkSession

        def roles() -> DataFrame:
            self.title_roles.write.mode("errorifexists").partitionBy("role").parquet(f"{folder}/title_role")
            return read_title_roles(spark, folder)

        def genres_then_bridge() -> tuple[DataFrame, DataFrame]:
            genres = save_table(self.genres, f"{folder}/genre")
            self.__dict__["genres"] = genres
            return genres, save_table(self.title_genres, f"{folder}/title_genre")

        first = concurrently(
            {
                "titles": lambda: save_table(self.titles, f"{folder}/title"),
                "members": lambda: save_table(self.members, f"{folder}/member"),
                "characters": lambda: save_table(self.characters, f"{folder}/character"),
                "roles": roles,
                "genres": genres_then_bridge,
            }
        )
        self.__dict__["titles"] = first["titles"]
        self.__dict__["title_ids"] = first["titles"].select("title_id")
        self.__dict__["members"] = first["members"]
        self.__dict__["characters"] = first["characters"]
        self.__dict__["title_roles"] = first["roles"]
        self.__dict__["genres"], self.__dict__["title_genres"] = first["genres"]
        self.__dict__.pop("cast_role_names", None)
        self.__dict__["cast_roles"] = save_table(self.cast_roles, f"{folder}/actor_title_character")
        return self.tables()

    def tables(self) -> dict[str, DataFrame]:
        """The ten catalogue tables under their published names."""
        return {
            "title": self.titles,
            "genre": self.genres,
            "title_genre": self.title_genres,
            "member": self.members,
            "title_producer": self.role("producer"),
            "title_director": self.role("director"),
            "title_writer": self.role("writer"),
            "title_actor": self.role("actor"),
            "character": self.characters,
            "actor_title_character": self.cast_roles,
        }


def catalogue_constraints() -> list:
    """The catalogue's keys, references and not-null rules, in report order."""
    return [
        PrimaryKey("pk_title", "title", ("title_id",)),
        PrimaryKey("pk_genre", "genre", ("genre_id",)),
        PrimaryKey("pk_member", "member", ("member_id",)),
        PrimaryKey("pk_character", "character", ("character_id",)),
        PrimaryKey("pk_title_genre", "title_genre", ("genre_id", "title_id")),
        PrimaryKey("pk_title_role", "title_role", ("role", "person_id", "title_id")),
        PrimaryKey("pk_cast_role", "actor_title_character", ("actor_id", "title_id", "character_id")),
        ForeignKey("fk_title_genre_title", "title_genre", ("title_id",), "title", ("title_id",)),
        ForeignKey("fk_title_genre_genre", "title_genre", ("genre_id",), "genre", ("genre_id",)),
        ForeignKey("fk_title_role_title", "title_role", ("title_id",), "title", ("title_id",)),
        ForeignKey("fk_title_role_member", "title_role", ("person_id",), "member", ("member_id",)),
        ForeignKey(
            "fk_cast_role_pair", "actor_title_character", ("actor_id", "title_id"), "title_actor", ("person_id", "title_id")
        ),
        ForeignKey("fk_cast_role_character", "actor_title_character", ("character_id",), "character", ("character_id",)),
        NotNull("nn_member_name", "member", "name"),
    ]


def check_catalogue(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every catalogue constraint over the given tables.

    ``tables`` holds the ten published tables; the four role bridges are also
    checked together as ``title_role``.
    """
    roles = None
    for role in ("producer", "director", "writer", "actor"):
        part = tables[f"title_{role}"].select(F.lit(role).alias("role"), "person_id", "title_id")
        roles = part if roles is None else roles.unionByName(part)
    return check_constraints({**tables, "title_role": roles}, catalogue_constraints())


class ConstraintViolation(RuntimeError):
    """Raised when a built catalogue breaks a key; nothing is published."""


_PUBLISHED = "number bigint, version string, folder string, dumps string"


def last_published(spark: SparkSession, out_dir: str) -> Row | None:
    """The record of the version published last: its number, name, folder and the folder of its dumps, if kept."""
    try:
        versions = spark.read.schema(_PUBLISHED).json(f"{out_dir.rstrip('/')}/_published")
    except AnalysisException:  # nothing was published yet
        return None
    return versions.orderBy(F.desc("number")).first()


def publish_catalogue(
    spark: SparkSession, catalogue: Catalogue, out_dir: str, version: str, dumps: str | None = None
) -> dict[str, DataFrame]:
    """Write the ten tables to a folder of their own below ``out_dir``, validate, then publish.

    The tables are checked from the stored files; only a clean version is added
    to the records in ``out_dir/_published``, of which readers follow the last.
    A failed check raises ``ConstraintViolation``, removes what it wrote and leaves
    the published version as it was.  A run that is stopped publishes nothing,
    and a rerun writes equal tables to a new folder (ids are value-ordered).
    """
    out = out_dir.rstrip("/")
    folder = f"{out}/v={version}/run-{uuid.uuid4().hex[:12]}"
    stored = catalogue.materialize(folder)
    report = check_catalogue(stored).where(F.col("violations") > 0).collect()
    if report:
        remove_folder(spark, folder)
        raise ConstraintViolation(", ".join(f"{r['constraint']}={r['violations']}" for r in report))
    last = last_published(spark, out)
    record = (last["number"] + 1 if last else 1, version, folder, dumps)
    spark.createDataFrame([record], _PUBLISHED).coalesce(1).write.mode("append").json(f"{out}/_published")
    return stored


def read_title_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored role bridges (one folder per role) as ``role, person_id, title_id``."""
    stored = spark.read.schema("person_id bigint, title_id bigint, role string").parquet(f"{folder}/title_role")
    return stored.select("role", "person_id", "title_id")


def read_published_catalogue(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The ten tables of the currently published version."""
    base = last_published(spark, out_dir)["folder"]
    roles = read_title_roles(spark, base)
    tables = {}
    for name in CATALOGUE_TABLES:
        if name.startswith("title_") and name != "title_genre":
            role = name.split("_", 1)[1]
            tables[name] = roles.where(F.col("role") == role).select("person_id", "title_id")
        else:
            tables[name] = spark.read.parquet(f"{base}/{name}")
    return tables


def row_counts(tables: dict[str, DataFrame], label: str = "table") -> DataFrame:
    """One row per table with its row count (``label string, rows bigint``)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_credits(principals: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """Credits whose person (NULL or unknown) or title is unknown, with which is missing."""
    people = names.select("nconst").distinct().withColumn("_person", F.lit(True))
    titles = basics.select("tconst").distinct().withColumn("_title", F.lit(True))
    marked = principals.select("tconst", "ordering", "nconst", "category").join(people, "nconst", "left").join(
        titles, "tconst", "left"
    )
    no_person = F.col("_person").isNull()
    no_title = F.col("_title").isNull()
    missing = F.when(no_person & no_title, "both").when(no_person, "person").when(no_title, "title")
    return marked.where(no_person | no_title).select("tconst", "ordering", "nconst", "category", missing.alias("missing"))
