"""Generic relational operators: filters, updates, joins, lookups and unions.

These are compositions of built-in DataFrame operations, written so that the
optimizer sees plain equi-joins (never a join on ``OR`` or ``array_contains``,
both of which degrade to nested loops).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ne_or_missing(col: Column | str, value) -> Column:
    """``col != value`` where a missing (NULL) value also passes."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(value))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_columns(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Set or add columns on every row, or only on rows matching ``where``."""
    if where is None:
        return df.withColumns(assignments)
    hit = F.coalesce(where, F.lit(False))
    out = {}
    for name, value in assignments.items():
        old = F.col(name) if name in df.columns else F.lit(None)
        out[name] = F.when(hit, value).otherwise(old)
    return df.withColumns(out)


def promote_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Copy nested fields (``a.b``) to top-level columns."""
    return df.withColumns({name: F.col(path) for name, path in mapping.items()})


def unnest(df: DataFrame, col: str, alias: str | None = None, outer: bool = False) -> DataFrame:
    """One row per array element; ``outer`` keeps rows with NULL or empty arrays."""
    fn = F.explode_outer if outer else F.explode
    others = [c for c in df.columns if c != col]
    return df.select(*others, fn(col).alias(alias or col))


def lookup(df: DataFrame, other: DataFrame, local: str, foreign: str, as_: str) -> DataFrame:
    """Attach the matching rows of ``other`` as an array (empty when none match).

    ``other`` is grouped by its key first, so each key's rows are gathered once
    and the join stays one-to-one.
    """
    payload = [c for c in other.columns]
    grouped = other.groupBy(F.col(foreign).alias("_lk")).agg(
        F.collect_list(F.struct(*[F.col(c) for c in payload])).alias(as_)
    )
    joined = df.join(grouped, df[local] == grouped["_lk"], "left").drop("_lk")
    return joined.withColumn(as_, F.coalesce(F.col(as_), F.array().cast(grouped.schema[as_].dataType)))


def lookup_array(df: DataFrame, key: str, other: DataFrame, local: str, foreign: str, as_: str) -> DataFrame:
    """As ``lookup`` with an array-valued local key: explode, equi-join, regroup.

    Each foreign row appears once per document even when its key is listed
    twice.  ``key`` identifies the rows of ``df``.
    """
    keys = df.select(key, F.explode(F.array_distinct(F.col(local))).alias("_lk"))
    matched = keys.join(other, keys["_lk"] == other[foreign], "inner")
    grouped = matched.groupBy(key).agg(F.collect_list(F.struct(*[other[c] for c in other.columns])).alias(as_))
    out = df.join(grouped, key, "left")
    return out.withColumn(as_, F.coalesce(F.col(as_), F.array().cast(grouped.schema[as_].dataType)))


def update_from(target: DataFrame, source: DataFrame, on: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` from the matching source row; unmatched rows are unchanged.

    The source must hold at most one row per key.
    """
    src = source.select(*on, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(src, on, "left")
    updated = joined.withColumns(
        {c: F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols}
    )
    return updated.drop("_hit", *[f"_new_{c}" for c in cols])


def link_if_exists(df: DataFrame, key: str, parent: DataFrame, parent_key: str, as_: str) -> DataFrame:
    """Set a nullable foreign key ``as_`` only where the parent row exists."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    joined = df.join(keys, df[key] == keys["_pk"], "left")
    return joined.withColumn(as_, F.col("_pk")).drop("_pk")


def join_any_key(left: DataFrame, left_keys: list[str], right: DataFrame, right_key: str) -> DataFrame:
    """Match a left row when any of ``left_keys`` equals the right key.

    Written as one equi-join on the exploded, de-duplicated key list, so a row
    whose keys are equal matches once and no nested-loop join is needed.
    ``_matched_key`` tells which key value matched.
    """
    exploded = left.withColumn(
        "_matched_key", F.explode(F.array_distinct(F.array(*[F.col(k) for k in left_keys])))
    ).where(F.col("_matched_key").isNotNull())
    return exploded.join(right, exploded["_matched_key"] == right[right_key], "inner")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_tagged(dfs_by_label: dict[str, DataFrame], tag: str) -> DataFrame:
    """Bag union with a constant label per branch.

    The labels stay literals, so a filter on ``tag`` removes whole branches at
    planning time.
    """
    return union_all(*[df.withColumn(tag, F.lit(label)) for label, df in dfs_by_label.items()])


def any_element(col: str, pred) -> Column:
    """True when some element of array ``col`` satisfies ``pred`` (a Column lambda)."""
    return F.exists(F.col(col), pred)


def no_element_has(col: str, field: str) -> Column:
    """True when no struct in array ``col`` holds a non-NULL ``field`` (``$exists: false``)."""
    return F.forall(F.coalesce(F.col(col), F.array()), lambda s: s[field].isNull())
