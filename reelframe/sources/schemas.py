"""Declared schemas of the raw inputs.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TITLE_BASICS = _s(
    ("tconst", StringType()),
    ("titleType", StringType()),
    ("primaryTitle", StringType()),
    ("originalTitle", StringType()),
    ("isAdult", IntegerType()),
    ("startYear", IntegerType()),
    ("endYear", IntegerType()),
    ("runtimeMinutes", IntegerType()),
    ("genres", StringType()),
)

TITLE_RATINGS = _s(
    ("tconst", StringType()),
    ("averageRating", DoubleType()),
    ("numVotes", IntegerType()),
)

NAME_BASICS = _s(
    ("nconst", StringType()),
    ("primaryName", StringType()),
    ("birthYear", IntegerType()),
    ("deathYear", IntegerType()),
    ("primaryProfession", StringType()),
    ("knownForTitles", StringType()),
)

TITLE_PRINCIPALS = _s(
    ("tconst", StringType()),
    ("ordering", IntegerType()),
    ("nconst", StringType()),
    ("category", StringType()),
    ("job", StringType()),
    ("characters", StringType()),
)

CREDIT_BATCHES = StructType([StructField("batch_no", LongType(), True)] + list(TITLE_PRINCIPALS.fields))

_WRAPPED = StructType([StructField("value", StringType(), True)])

# The external box-office feed: every field is an optional {"value": ...} wrapper.
FEED_FIELDS = (
    "title_ID",
    "titleLabel",
    "box_office_currencyLabel",
    "box_office",
    "cost",
    "distributorLabel",
    "MPAA_film_ratingLabel",
)

BOX_OFFICE_FEED = StructType(
    [StructField("line_no", LongType(), True)] + [StructField(f, _WRAPPED, True) for f in FEED_FIELDS]
)

# The same feed without the line number, as one JSON document per line.
BOX_OFFICE_FEED_LINE = StructType([StructField(f, _WRAPPED, True) for f in FEED_FIELDS])

DUMPS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "name_basics": NAME_BASICS,
    "title_principals": TITLE_PRINCIPALS,
}
