"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("title_basics", "title_ratings", "name_basics", "title_principals", "box_office_feed", "credit_batches")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def alike(a, b) -> bool:
    """Equal rows, but for the last digits of sums and means, which depend on the order of the rows."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(alike(x, y) for x, y in zip(a, b))
    return a == b


def wrap(value):
    """A feed field wrapper ``{"value": x}``; ``None`` leaves the field missing."""
    return None if value is None else (value,)


def write_inputs(spark, folder: str, basics=(), ratings=(), names=(), principals=(), feed=(), batches=()) -> str:
    """Store hand-made input rows as the six Parquet tables of ``folder``."""
    from reelframe.sources import schemas

    tables = {
        "title_basics": (basics, schemas.TITLE_BASICS),
        "title_ratings": (ratings, schemas.TITLE_RATINGS),
        "name_basics": (names, schemas.NAME_BASICS),
        "title_principals": (principals, schemas.TITLE_PRINCIPALS),
        "box_office_feed": (
            [(r[0], *[wrap(v) for v in r[1:]]) for r in feed],
            schemas.BOX_OFFICE_FEED,
        ),
        "credit_batches": (batches, schemas.CREDIT_BATCHES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def title(n, kind="movie", year=2010, runtime=100, genres=None, adult=0, name=None, original=None):
    """A title_basics row for id ``n``."""
    name = name or f"Title {n}"
    return (f"tt{n:07d}", kind, name, original or name, adult, year, None, runtime, genres)


def person(n, name, birth=1970, death=None):
    return (f"nm{n:07d}", name, birth, death, None, None)


def credit(t, order, p, category="actor", characters='["Role"]'):
    return (f"tt{t:07d}", order, None if p is None else f"nm{p:07d}", category, None, characters)
