"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (``title_basics``, ``title_ratings``,
``name_basics``, ``title_principals``, ``box_office_feed``,
``credit_batches``) as Parquet, TSV or gzip TSV.  Jobs that store tables
write them under a fresh folder inside the shared folder of the session
(``spark.checkpoint.dir``).  Each job answers its question with the standard
parameters (names, years, thresholds); the functions of ``reelframe.plans``
take the same questions with any parameters.

Run one from the command line with ``python -m reelframe JOB DATA_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import title_id
from reelframe.operators import dependencies as fd
from reelframe.operators import distances
from reelframe.operators import itemsets as fi
from reelframe.operators import kmeans as km
from reelframe.plans import analytics, catalogue, credits, documents, linkage, lookups, mining, refresh, views
from reelframe.plans.catalogue import Catalogue, row_counts
from reelframe.plans.view_upkeep import MaintainedViews
from reelframe.session import concurrently, run_dir, shared_dir
from reelframe.sources.readers import (
    read_credit_batches,
    read_dump_texts,
    read_dumps,
    read_feed,
    read_feed_lines,
    read_json_arrays,
    read_updates,
)
from reelframe.sources.sinks import save_table, write_json_arrays, write_json_lines

SEED = 20240101
MIN_SUPPORT = 5


def _cat(spark: SparkSession, data_dir: str) -> Catalogue:
    return Catalogue.from_folder(spark, data_dir)


def _named(spark: SparkSession, data_dir: str, condition: Column) -> Catalogue:
    """The catalogue with only the people for whom ``condition`` holds, and their credits.

    A question about a few names reads their credits only, before roles are
    parsed, made distinct or grouped.
    """
    raw = read_dumps(spark, data_dir)
    people = raw["name_basics"].where(condition)
    credits_of = raw["title_principals"].join(people.select("nconst"), "nconst", "left_semi")
    return Catalogue({**raw, "name_basics": people, "title_principals": credits_of})


def _docs(spark: SparkSession, data_dir: str, people: Column | None = None) -> tuple[DataFrame, DataFrame]:
    cat = _cat(spark, data_dir) if people is None else _named(spark, data_dir, people)
    return documents.title_documents(cat), documents.member_documents(cat.members)


# --- movies-only schema ------------------------------------------------------


def build_movie_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into the seven movies-only tables, store them, report row counts.

    The four crew tables are computed in one pass and written as one table
    split into a folder per role; the independent tables are written at the
    same time.
    """
    out = run_dir(spark, "movie_schema")
    raw = read_dumps(spark, data_dir)
    movies = catalogue.movie_titles(raw["title_basics"], raw["title_ratings"])
    crew = catalogue.movie_crew(raw["title_principals"], movies, raw["name_basics"])

    def write_crew() -> DataFrame:
        crew.write.mode("errorifexists").partitionBy("role").parquet(f"{out}/crew")
        return spark.read.schema("title_id bigint, person_id bigint, role string").parquet(f"{out}/crew")

    stored = concurrently(
        {
            "movie": lambda: save_table(movies, f"{out}/movie"),
            "rating": lambda: save_table(catalogue.movie_ratings(raw["title_ratings"]), f"{out}/rating"),
            "person": lambda: save_table(catalogue.movie_people(raw["name_basics"]), f"{out}/person"),
            "crew": write_crew,
        }
    )
    stored_crew = stored.pop("crew")
    for role in catalogue.MOVIE_CREW_ROLES:
        stored[role] = stored_crew.where(F.col("role") == role).select("title_id", "person_id")
    return row_counts(stored)


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_dumps(spark, data_dir)
    return catalogue.movie_titles(raw["title_basics"], raw["title_ratings"])


def movie_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.movie_people(read_dumps(spark, data_dir)["name_basics"])


def movie_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_dumps(spark, data_dir)
    movies = catalogue.movie_titles(raw["title_basics"], raw["title_ratings"])
    return catalogue.movie_crew(raw["title_principals"], movies, raw["name_basics"])


# --- full catalogue ----------------------------------------------------------


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten catalogue tables, validate keys, publish, report row counts."""
    out = run_dir(spark, "catalogue")
    stored = catalogue.publish_catalogue(spark, _cat(spark, data_dir), out, version="1")
    return row_counts(stored)


def refresh_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the catalogue with later deliveries applied; give the same ``out_dir`` again to add further ones."""
    dumps, updates = read_dumps(spark, data_dir), read_updates(spark, data_dir)
    return row_counts(refresh.refresh_catalogue(spark, dumps, updates, out_dir or run_dir(spark, "catalogue")))


def maintain_global_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the five source views current through all deliveries; give the same ``out_dir`` again to add further ones."""
    kept = MaintainedViews(spark, out_dir or run_dir(spark, "maintained-views"), read_dumps(spark, data_dir))
    kept.apply(read_updates(spark, data_dir))
    return kept.report()


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the later deliveries add to, remove from and change in each catalogue table."""
    out, dumps = run_dir(spark, "changes"), read_dumps(spark, data_dir)
    earlier = Catalogue(dumps).materialize(f"{out}/earlier")
    # Many tables are built from each dump: store it once, with the columns that they read.
    updated = refresh.updated_dumps({name: df.drop("job", "primaryProfession", "knownForTitles") for name, df in dumps.items()}, read_updates(spark, data_dir))
    stored = concurrently({name: (lambda name=name: save_table(updated[name], f"{out}/dumps/{name}")) for name in updated})
    later = Catalogue(stored).materialize(f"{out}/later")
    return refresh.catalogue_changes(earlier, later)


def title_type_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.title_type_counts_by_decade(_cat(spark, data_dir).titles)


def profile_raw_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.profile_texts(read_dump_texts(spark, data_dir))


def catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).titles


def catalogue_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).genres


def catalogue_title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).title_genres


def catalogue_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).members


def catalogue_title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).title_roles


def catalogue_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).characters


def catalogue_cast_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).cast_roles


def check_catalogue_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.check_catalogue(_cat(spark, data_dir).tables())


def dangling_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits with an unknown person or title, stored as a quarantine table."""
    raw = read_dumps(spark, data_dir)
    dropped = catalogue.dangling_credits(raw["title_principals"], raw["title_basics"], raw["name_basics"])
    return save_table(dropped, f"{run_dir(spark, 'quarantine')}/dangling_credits")


# --- documents ---------------------------------------------------------------


def member_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.member_documents(_cat(spark, data_dir).members)


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.title_documents(_cat(spark, data_dir))


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, members = _docs(spark, data_dir)
    return documents.export_documents(members, movies, run_dir(spark, "documents"))


def write_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _cat(spark, data_dir)
    return documents.write_lookup_layout(cat.members, documents.title_documents(cat), run_dir(spark, "lookup"))


def catalogue_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, members and roles found by each indexed column, from tables laid out for such lookups."""
    return lookups.lookup_report(lookups.store_lookup_tables(_cat(spark, data_dir), run_dir(spark, "lookups")))


def titles_without_living_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose directors and writers have all died, for checking how long rights still run."""
    return documents.titles_without_living_makers(*_docs(spark, data_dir))


def doc_actors_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.doc_actors_by_prefix(*_docs(spark, data_dir, F.col("primaryName").rlike("^Phi*")), pattern="^Phi*")


def doc_genre_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.doc_genre_producers(*_docs(spark, data_dir))


def doc_writer_avg_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.doc_writer_avg_runtime(*_docs(spark, data_dir))


def doc_long_run_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.doc_long_run_producers(*_docs(spark, data_dir))


def doc_director_actor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    director, actor = "Orla Venn", "Bram Kessick"
    docs, members = _docs(spark, data_dir, F.col("primaryName").isin(director, actor))
    return documents.doc_director_actor_titles(docs, members, director=director, actor=actor)


def rating_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.rating_distribution_by_genre(_docs(spark, data_dir)[0])


def rating_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.rating_quartiles_approx(_docs(spark, data_dir)[0])


def avg_cast_size_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.avg_cast_size_by_genre(_docs(spark, data_dir)[0])


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.titles_per_year(_docs(spark, data_dir)[0])


# --- catalogue queries -------------------------------------------------------


def rel_credits_without_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rel_credits_without_role(_cat(spark, data_dir))


def rel_actors_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rel_actors_by_prefix(_named(spark, data_dir, F.col("primaryName").startswith("Phi")), prefix="Phi")


def actors_by_prefix_without_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.actors_by_prefix_without_year(_named(spark, data_dir, F.col("primaryName").startswith("Phi")), prefix="Phi")


def rel_genre_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rel_genre_producers(_cat(spark, data_dir))


def rel_long_run_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rel_long_run_producers(_cat(spark, data_dir))


def rel_actors_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rel_actors_by_role(_cat(spark, data_dir))


# --- raw-dump queries --------------------------------------------------------


def _raw3(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = read_dumps(spark, data_dir)
    return raw["title_basics"], raw["name_basics"], raw["title_principals"]


def raw_actors_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.raw_actors_by_prefix(*_raw3(spark, data_dir))


def raw_genre_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.raw_genre_producers(*_raw3(spark, data_dir))


def raw_long_run_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.raw_long_run_producers(*_raw3(spark, data_dir))


def raw_actors_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.raw_actors_by_role(*_raw3(spark, data_dir))


def top_long_run_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_long_run_producers(*_raw3(spark, data_dir))


# --- integration views -------------------------------------------------------


def feature_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.feature_movies(_cat(spark, data_dir))


def movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.movies_in_genre(_cat(spark, data_dir))


def movies_not_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.movies_not_in_genre(_cat(spark, data_dir))


def actors_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.actors_in_genre(_cat(spark, data_dir))


def actors_never_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.actors_never_in_genre(_cat(spark, data_dir))


def acted_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.acted_in(_cat(spark, data_dir))


def global_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.global_movies(_cat(spark, data_dir))


def global_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.global_actors(_cat(spark, data_dir))


def publish_global_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_global_views(_cat(spark, data_dir), run_dir(spark, "global_views"))


def _live_views(spark: SparkSession, data_dir: str) -> views.GlobalViews:
    """Global views as live plans over the sources; the optimizer sees through the unions.

    ``publish_global_views`` stores the sources once for repeated querying;
    a single query is cheaper answered from the live plan, which reads only
    what it needs.
    """
    return views.global_views(views.sources(_cat(spark, data_dir)))


def global_prolific_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.global_prolific_actors(_live_views(spark, data_dir))


def global_actors_never_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.global_actors_never_in_genre(_live_views(spark, data_dir))


def answer_from_stored_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both global questions, answered from snapshots that are kept until a dump changes."""
    return views.answer_global_questions(views.stored_views(read_dumps(spark, data_dir), out_dir or f"{shared_dir(spark)}/stored_views"))


# --- feed cleaning and linkage -----------------------------------------------


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.convert_currency(read_feed(spark, data_dir))


def _cleaned_feed_path(spark: SparkSession, data_dir: str) -> str:
    """Clean the feed and store it as files that each hold one JSON array."""
    path = f"{run_dir(spark, 'feed')}/clean_feed"
    write_json_arrays(linkage.clean_feed(read_feed(spark, data_dir)), path)
    return path


def _read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    schema = "line_no bigint, _id bigint, titleLabel string, box_office double, cost double, distributorLabel string, MPAA_film_ratingLabel string"
    return read_json_arrays(spark, path, schema)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, store it, and return the stored rows."""
    return _read_cleaned(spark, _cleaned_feed_path(spark, data_dir))


def import_feed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Clean a feed given as JSON lines at ``path``, store it, and return the stored rows."""
    out = f"{run_dir(spark, 'feed')}/clean_feed"
    write_json_arrays(linkage.clean_feed(read_feed_lines(spark, path)), out)
    return _read_cleaned(spark, out)


def box_office_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.box_office_by_genre(_docs(spark, data_dir)[0], linkage.clean_feed(read_feed(spark, data_dir)))


def linkage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.linkage_quality(_docs(spark, data_dir)[0], linkage.clean_feed(read_feed(spark, data_dir)))


def enrich_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every title document by feed id and store the enriched collection."""
    docs, _ = _docs(spark, data_dir)
    enriched = linkage.enrich_by_id_documents(docs, linkage.clean_feed(read_feed(spark, data_dir)))
    path = f"{run_dir(spark, 'enriched')}/movies"
    write_json_lines(enriched, path)
    stored = spark.read.schema(enriched.schema).json(path)
    return stored.select("_id", "boxofficerevenue", "cost", "distributor", "ratingLabel", "titleLabel")


def count_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = _docs(spark, data_dir)
    return linkage.count_enriched(linkage.enrich_by_id(docs, linkage.clean_feed(read_feed(spark, data_dir))))


def enrich_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich by exact title from the stored cleaned feed; store the updated collection."""
    cleaned = _read_cleaned(spark, _cleaned_feed_path(spark, data_dir))
    updated = documents.title_documents(_cat(spark, data_dir), enrich=lambda titles: linkage.enrich_by_title_documents(titles, cleaned))
    path = f"{run_dir(spark, 'enriched_by_title')}/movies"
    write_json_lines(updated, path, compression="gzip")
    stored = spark.read.schema(updated.schema).json(path)
    return stored.select("_id", *linkage.TITLE_MATCH_FIELDS)


def enrich_by_title_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = _docs(spark, data_dir)
    return linkage.enrich_by_title_two_keys(docs, linkage.clean_feed(read_feed(spark, data_dir)))


def feed_titles_with_several_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = _docs(spark, data_dir)
    return linkage.feed_titles_with_several_matches(docs, linkage.clean_feed(read_feed(spark, data_dir)))


def linkage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, _ = _docs(spark, data_dir)
    # The three figures share the cleaned feed: store it once instead of cleaning three times.
    cleaned = save_table(linkage.clean_feed(read_feed(spark, data_dir)), f"{run_dir(spark, 'feed')}/clean_feed")
    return linkage.linkage_report(
        linkage.enrich_by_title(docs, cleaned),
        linkage.count_enriched(linkage.enrich_by_id(docs, cleaned)),
        linkage.feed_titles_with_several_matches(docs, cleaned),
    )


# --- credit batches ----------------------------------------------------------


def append_credit_batches(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Decide the batches of a folder; give the same ``table_dir`` again to add later deliveries to one table."""
    raw = read_dumps(spark, data_dir)
    return credits.append_credit_batches(
        raw["title_principals"],
        read_credit_batches(spark, data_dir),
        raw["title_basics"],
        raw["name_basics"],
        table_dir or run_dir(spark, "credits"),
    )


# --- dependency discovery ----------------------------------------------------


def _wide(spark: SparkSession, data_dir: str, min_runtime: int = 90) -> DataFrame:
    raw = read_dumps(spark, data_dir)
    # Credits of other titles are left out before their roles are parsed, made distinct and grouped.
    long = raw["title_basics"].where((F.col("runtimeMinutes") >= min_runtime) & F.col("genres").isNotNull())
    credits_of = raw["title_principals"].withColumn("_title", title_id("tconst")).join(
        long.select(title_id("tconst").alias("_title")), "_title", "left_semi"
    )
    cat = Catalogue({**raw, "title_principals": credits_of.drop("_title")})
    return save_table(mining.build_wide_relation(cat, min_runtime), f"{run_dir(spark, 'wide')}/joinedtable")


def build_wide_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide relation and store it as a table."""
    return _wide(spark, data_dir)


def fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_violations(_wide(spark, data_dir), ["type", "startyear"], "runtime")


def fd_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_holds(_wide(spark, data_dir), mining.WIDE_COLUMNS, nulls="value")


def fd_discover_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_discover_all(_wide(spark, data_dir), mining.WIDE_COLUMNS, nulls="ignore")


def fd_discover_all_value_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_discover_all(_wide(spark, data_dir), mining.WIDE_COLUMNS, nulls="value")


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.candidate_keys(_wide(spark, data_dir), mining.WIDE_COLUMNS)


def fd_discover_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_discover_minimal(_wide(spark, data_dir), mining.WIDE_COLUMNS, max_lhs=2, nulls="value")


def fd_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fd_explain(_wide(spark, data_dir), mining.WIDE_COLUMNS, max_lhs=2, nulls="value")


# --- co-star itemsets --------------------------------------------------------


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-star baskets and store them as a table."""
    return save_table(mining.build_baskets(_cat(spark, data_dir)), f"{run_dir(spark, 'baskets')}/baskets")


def costar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between the actors of frequent co-star sets."""
    baskets = build_baskets(spark, data_dir)
    itemsets = fi.frequent_itemsets(baskets, "movie", "actor", MIN_SUPPORT, f"{run_dir(spark, 'itemsets')}/lattice")
    return fi.association_rules(itemsets, baskets.select("movie").distinct().count())


def costar_distance(spark: SparkSession, data_dir: str, start: int = 3) -> DataFrame:
    """Fewest co-star steps from the actor ``start`` to every actor."""
    pairs = _cat(spark, data_dir).role("actor").withColumnRenamed("person_id", "actor_id")
    return distances.group_distance(pairs, "actor_id", "title_id", start, run_dir(spark, "distances"))


def _itemsets(spark: SparkSession, data_dir: str, max_level: int | None) -> DataFrame:
    out = run_dir(spark, "itemsets")
    baskets = save_table(mining.build_baskets(_cat(spark, data_dir)), f"{out}/baskets")
    return fi.frequent_itemsets(baskets, "movie", "actor", MIN_SUPPORT, f"{out}/lattice", max_level)


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.level_columns(_itemsets(spark, data_dir, 1), 1)


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.level_columns(_itemsets(spark, data_dir, 2), 2)


def frequent_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.level_columns(_itemsets(spark, data_dir, 3), 3)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _itemsets(spark, data_dir, None)


def lattice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fi.lattice_summary(_itemsets(spark, data_dir, None))


# --- clustering --------------------------------------------------------------


def _population(spark: SparkSession, data_dir: str, out: str, min_votes: int = 10000) -> DataFrame:
    raw = read_dumps(spark, data_dir)
    # Only titles with the votes get a document; those without a number in their id stay together.
    number = F.coalesce(title_id("tconst"), F.lit(-1)).alias("_title")
    voted = raw["title_ratings"].where(F.col("numVotes") > min_votes).select(number)
    basics = raw["title_basics"].withColumn("_title", number).join(voted, "_title", "left_semi").drop("_title")
    docs = documents.title_documents(Catalogue({**raw, "title_basics": basics}))
    return save_table(documents.cluster_population(docs, min_votes), f"{out}/population")


def cluster_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies eligible for clustering, stored as a table."""
    return _population(spark, data_dir, run_dir(spark, "clustering"))


def _scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out = run_dir(spark, "clustering")
    population = _population(spark, data_dir, out)
    scaled = km.minmax_scale(population, ["start_year", "avg_rating"], keep=["title_id"])
    return save_table(scaled, f"{out}/scaled"), population


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir)[0]


def _genre_points(spark: SparkSession, data_dir: str, genre: str = "Action") -> DataFrame:
    scaled, population = _scaled(spark, data_dir)
    ids = population.where(F.array_contains("genres", genre)).select("title_id")
    return scaled.join(ids, "title_id", "left_semi").cache()


def _first_points(points: DataFrame, k: int = 10) -> km.Centroids:
    """Test centroids: the first k points by title id, numbered 1..k."""
    rows = points.orderBy("title_id").limit(k).collect()
    return {i + 1: [float(x) for x in r["kmeansnorm"]] for i, r in enumerate(rows)}


def _centroid_frame(spark: SparkSession, cents: km.Centroids) -> DataFrame:
    return spark.createDataFrame([(int(c), v) for c, v in sorted(cents.items())], "_id int, kmeansnorm array<double>")


def kmeans_init(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _genre_points(spark, data_dir)
    return _centroid_frame(spark, km.kmeans_init(points, "title_id", "kmeansnorm", 10, SEED))


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _genre_points(spark, data_dir)
    return km.kmeans_assign(points, "kmeansnorm", _first_points(points)).select("title_id", "cluster")


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _genre_points(spark, data_dir)
    start = _first_points(points)
    moved, _ = km.kmeans_update(km.kmeans_assign(points, "kmeansnorm", start), "kmeansnorm", start)
    return _centroid_frame(spark, moved)


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, km.Fit]:
    points = _genre_points(spark, data_dir)
    return points, km.kmeans_fit(points, "kmeansnorm", _first_points(points), max_iter=100, tol=1e-9)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = _fit(spark, data_dir)
    rows = [(int(c), v, int(fit.counts.get(c, 0)), int(fit.iterations)) for c, v in sorted(fit.centroids.items())]
    return spark.createDataFrame(rows, "_id int, kmeansnorm array<double>, points bigint, iterations int")


def kmeans_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    points, fit = _fit(spark, data_dir)
    return km.kmeans_sse(points, "kmeansnorm", fit)


def _sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    scaled, population = _scaled(spark, data_dir)
    points = mining.genre_points(scaled, population, mining.SWEEP_GENRES).cache()
    start = km.kmeans_init_many(points, "genre", "title_id", "kmeansnorm", mining.SWEEP_KS, SEED)
    # A genre without points still has its runs, with no centroids.
    start = {(g, k): start.get((g, k), {}) for g in mining.SWEEP_GENRES for k in mining.SWEEP_KS}
    fits = km.kmeans_fit_many(points, "genre", "kmeansnorm", start)
    return km.kmeans_final_assignment(points, "genre", "title_id", "kmeansnorm", fits), fits


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of 45 fits (five genres, k = 10..50 step 5)."""
    final, fits = _sweep(spark, data_dir)
    sse = final.groupBy(F.col("group").alias("genre"), "k").agg(F.sum("sq").alias("sse"))
    its = spark.createDataFrame([(g, int(k), int(f.iterations)) for (g, k), f in fits.items()], "genre string, k int, iterations int")
    return sse.join(its, ["genre", "k"], "right").select("genre", "k", F.coalesce("sse", F.lit(0.0)).alias("sse"), "iterations")


def kmeans_sweep_fixed_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep from each genre's first points by title id, so that its figures can be compared between engines.

    Centroids whose squared distances differ by at most 1e-9 tie.
    """
    tie = 1e-9
    scaled, population = _scaled(spark, data_dir)
    points = mining.genre_points(scaled, population, mining.SWEEP_GENRES).cache()
    rank = F.row_number().over(Window.partitionBy("genre").orderBy("title_id"))
    first: dict[str, list] = {g: [] for g in mining.SWEEP_GENRES}
    for r in points.withColumn("_rank", rank).where(F.col("_rank") <= max(mining.SWEEP_KS)).orderBy("genre", "_rank").collect():
        first[r["genre"]].append([float(x) for x in r["kmeansnorm"]])
    start = {(g, k): dict(enumerate(first[g][:k], 1)) for g in mining.SWEEP_GENRES for k in mining.SWEEP_KS}
    fits = km.kmeans_fit_many(points, "genre", "kmeansnorm", start, tie=tie)
    final = km.kmeans_final_assignment(points, "genre", "title_id", "kmeansnorm", fits, tie=tie)
    sse = final.groupBy(F.col("group").alias("genre"), "k").agg(F.sum("sq").alias("sse"))
    its = spark.createDataFrame([(g, int(k), max(1, f.iterations)) for (g, k), f in fits.items()], "genre string, k int, iterations int")
    total = F.when(F.col("sse") >= 1e-12, F.col("sse")).otherwise(0.0)
    return sse.join(its, ["genre", "k"], "right").select("genre", "k", total.alias("sse"), "iterations")


def kmeans_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the last assignment of every sweep run, one folder per (genre, k)."""
    final, _ = _sweep(spark, data_dir)
    snap = final.select(F.col("group").alias("genre"), "k", "title_id", "cluster")
    path = f"{run_dir(spark, 'snapshots')}/assignments"
    snap.write.mode("errorifexists").partitionBy("genre", "k").parquet(path)
    stored = spark.read.schema("title_id bigint, cluster int, genre string, k int").parquet(path)
    return stored.select("genre", "k", "title_id", "cluster")
