"""Cleaning the box-office feed and linking it to the title documents.

The feed is JSON lines of optional ``{"value": ...}`` wrappers.  Cleaning
unwraps the values, parses the title id, converts money to US dollars and
keeps the id only on the first line carrying it.  The cleaned feed is then
linked to the titles by id and, without ids, by exact title text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import parse_number, parse_prefixed_id, unwrap
from reelframe.operators.grouping import first_per_key
from reelframe.operators.relational import join_any_key
from reelframe.sources.schemas import FEED_FIELDS

# Fixed conversion rates to US dollars, by currency label of the feed.
RATES_TO_USD = {
    "United States dollar": 1.0,
    "Hong Kong dollar": 0.13,
    "Indian rupee": 0.013,
    "Egyptian pound": 0.064,
    "euro": 1.11,
    "Australian dollar": 0.74,
    "Russian ruble": 0.0093,
    "pound sterling": 1.32,
    "Thai baht": 0.030,
    "Philippine peso": 0.019,
    "Czech koruna": 0.044,
    "1": 1.0,
    "person": 1.0,
}

# The four fields that title matching copies onto a document.
TITLE_MATCH_FIELDS = ("box_office", "cost", "distributorLabel", "MPAA_film_ratingLabel")


def rate_of(label: Column, rates: dict[str, float] | None = None) -> Column:
    """The label's rate as a literal map lookup (no join); unknown or NULL gives NULL."""
    rates = rates or RATES_TO_USD
    table = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.when(label.isNotNull(), F.try_element_at(table, label))


def unwrap_values(feed: DataFrame) -> DataFrame:
    """Replace each ``{value: x}`` wrapper field with ``x``."""
    return feed.select(*[unwrap(c).alias(c) if c in FEED_FIELDS else F.col(c) for c in feed.columns])


def convert_currency(feed: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Box office and cost of each line in US dollars; NULL for a missing or unknown currency."""
    flat = unwrap_values(feed)
    rate = rate_of(F.col("box_office_currencyLabel"), rates)
    return flat.select(
        "line_no",
        F.col("box_office_currencyLabel").alias("currency"),
        (parse_number("box_office") * rate).alias("box_office_usd"),
        (parse_number("cost") * rate).alias("cost_usd"),
    )


def clean_feed(feed: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """One cleaned row per feed line.

    ``_id`` is set only on the lowest ``line_no`` carrying a well-formed id
    text (``tt`` then digits); later repeats keep their row with a NULL id.
    """
    flat = unwrap_values(feed)
    id_text = F.col("title_ID")
    keyed = flat.withColumn("_key", F.when(id_text.rlike("^tt[0-9]+$"), id_text))
    marked = first_per_key(keyed, "_key", "line_no")
    rate = rate_of(F.col("box_office_currencyLabel"), rates)
    return marked.select(
        "line_no",
        F.when(F.col("_first"), parse_prefixed_id("_key", "tt")).alias("_id"),
        "titleLabel",
        (parse_number("box_office") * rate).alias("box_office"),
        (parse_number("cost") * rate).alias("cost"),
        "distributorLabel",
        "MPAA_film_ratingLabel",
    )


def enrich_by_id_documents(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """Every title document plus five feed fields matched by id (NULL when unmatched)."""
    feed = clean.where(F.col("_id").isNotNull()).select(
        "_id",
        F.col("box_office").alias("boxofficerevenue"),
        "cost",
        F.col("distributorLabel").alias("distributor"),
        F.col("MPAA_film_ratingLabel").alias("ratingLabel"),
        "titleLabel",
    )
    return docs.join(feed, "_id", "left")


def enrich_by_id(docs: DataFrame, clean: DataFrame) -> DataFrame:
    return enrich_by_id_documents(docs, clean).select(
        "_id", "boxofficerevenue", "cost", "distributor", "ratingLabel", "titleLabel"
    )


def count_enriched(enriched: DataFrame) -> DataFrame:
    """Titles with at least one field from the feed (a label alone counts)."""
    fields = ["boxofficerevenue", "titleLabel", "cost", "ratingLabel", "distributor"]
    hit = F.lit(False)
    for c in fields:
        hit = hit | F.col(c).isNotNull()
    return enriched.agg(F.count_if(hit).cast("bigint").alias("enriched"))


def first_line_per_label(clean: DataFrame) -> DataFrame:
    """For each distinct non-NULL label, its lowest-numbered feed line."""
    firsts = clean.where(F.col("titleLabel").isNotNull()).groupBy("titleLabel").agg(F.min("line_no").alias("line_no"))
    return clean.join(firsts, ["titleLabel", "line_no"], "left_semi")


def enrich_by_title_documents(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """Documents with the four feed fields set where the title equals a label exactly.

    Each label contributes its first feed line only, so the join is
    one-to-one per document and keeps every document.
    """
    picked = first_line_per_label(clean).select(F.col("titleLabel").alias("title"), *TITLE_MATCH_FIELDS)
    base = docs.drop(*[c for c in TITLE_MATCH_FIELDS if c in docs.columns])
    return base.join(picked, "title", "left")


def enrich_by_title(docs: DataFrame, clean: DataFrame) -> DataFrame:
    return enrich_by_title_documents(docs, clean).select("_id", *TITLE_MATCH_FIELDS)


def enrich_by_title_two_keys(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """As ``enrich_by_title``, matching a label against the title or the original title.

    Both keys go through one equi-join (no join on ``OR``); when two feed
    lines match one document, the lower line number wins.
    """
    picked = first_line_per_label(clean).select("titleLabel", "line_no", *TITLE_MATCH_FIELDS)
    matches = join_any_key(docs.select("_id", "title", "originaltitle"), ["title", "originaltitle"], picked, "titleLabel")
    best = matches.groupBy("_id").agg(
        F.min_by(F.struct(*TITLE_MATCH_FIELDS), F.col("line_no")).alias("_m")
    )
    out = docs.select("_id").join(best, "_id", "left")
    return out.select("_id", *[F.col(f"_m.{c}").alias(c) for c in TITLE_MATCH_FIELDS])


def feed_titles_with_several_matches(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """Labels equal to the title of two or more documents, with the match count.

    Titles are counted with a partial aggregate first, so a very common title
    is one row by the time it meets the labels.
    """
    per_title = docs.groupBy(F.col("title").alias("titleLabel")).agg(F.count(F.lit(1)).alias("matches"))
    labels = clean.where(F.col("titleLabel").isNotNull()).select("titleLabel").distinct()
    return labels.join(per_title.where(F.col("matches") >= 2), "titleLabel")


def box_office_by_genre(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """Titles with an amount in the feed per genre, their revenue and cost, and the profit where both are known."""
    amounts = clean.where(F.col("_id").isNotNull() & (F.col("box_office").isNotNull() | F.col("cost").isNotNull()))
    found = docs.select("_id", F.array_distinct("genres").alias("genres")).join(amounts.select("_id", "box_office", "cost"), "_id")
    profit = F.col("box_office") - F.col("cost")
    return found.select(F.explode("genres").alias("genre"), "box_office", "cost").groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("box_office").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.count(profit).alias("both_known"),
        F.sum(profit).alias("profit"),
    )


def linkage_quality(docs: DataFrame, clean: DataFrame) -> DataFrame:
    """How well matching by title finds the documents that the feed names by id: one row of counts and ratios.

    Titles are counted before they meet the labels, so a common title makes
    one row with a count, not a row for each match.
    """
    judged = clean.where(F.col("titleLabel").isNotNull()).join(docs.select("_id", "title"), "_id")
    per_label = judged.groupBy("titleLabel").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("title") == F.col("titleLabel")).alias("_right")
    )
    per_title = docs.groupBy(F.col("title").alias("titleLabel")).agg(F.count(F.lit(1)).alias("_docs"))
    sums = per_label.join(per_title, "titleLabel", "left").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.col("_lines") * F.col("_docs")), F.lit(0)).alias("matches"),
        F.coalesce(F.sum("_right"), F.lit(0)).alias("right"),
    )
    return sums.select(
        "*",
        F.when(F.col("matches") > 0, F.col("right") / F.col("matches")).alias("precision"),
        F.when(F.col("lines") > 0, F.col("right") / F.col("lines")).alias("recall"),
    )


def linkage_report(by_title: DataFrame, by_id_count: DataFrame, several: DataFrame) -> DataFrame:
    """Titles changed by title, titles matched by id, their difference, and labels with several matches.

    The three one-row figures are stacked and folded into one row by a global
    aggregate, so no join (and no Cartesian product) is involved.
    """
    hit = F.lit(False)
    for c in TITLE_MATCH_FIELDS:
        hit = hit | F.col(c).isNotNull()
    figures = (
        by_title.agg(F.count_if(hit).cast("bigint").alias("v")).select(F.lit("changed_by_title").alias("k"), "v")
        .unionByName(by_id_count.select(F.lit("matched_by_id").alias("k"), F.col("enriched").alias("v")))
        .unionByName(several.agg(F.count(F.lit(1)).cast("bigint").alias("v")).select(F.lit("several").alias("k"), "v"))
    )
    def pick(name: str) -> Column:
        return F.max(F.when(F.col("k") == name, F.col("v")))

    row = figures.agg(
        pick("changed_by_title").alias("changed_by_title"),
        pick("matched_by_id").alias("matched_by_id"),
        pick("several").alias("labels_with_several_matches"),
    )
    return row.select(
        "changed_by_title",
        "matched_by_id",
        (F.col("changed_by_title") - F.col("matched_by_id")).alias("difference"),
        "labels_with_several_matches",
    )
