"""Grouping, ranking and sampling operators that stay safe under skew.

A window over a key sends the whole group to one task, so where a key may be
hot these operators aggregate instead (partial aggregation runs before the
shuffle) and join the small per-key result back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_singleton_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs exactly once; a NULL key value is a group like any other.

    One aggregate, no join back: a group of one row carries that row's values
    through ``first``, and both aggregates are partial, so a large group is
    reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c, ignorenulls=False).alias(c) for c in others]
    )
    return grouped.where(F.col("_n") == 1).select(*df.columns)


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Mark the first row per non-NULL ``key`` by ascending ``order``.

    Adds a boolean ``_first``; rows with a NULL key are never first.  The
    minimum is found with a partial aggregate and joined back, so a key that
    holds a large share of the rows is not sorted in one task.  ``order`` must
    be unique within a key.
    """
    firsts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias(order))
        .withColumn("_first", F.lit(True))
    )
    out = df.join(firsts, [key, order], "left")
    return out.withColumn("_first", F.coalesce(F.col("_first"), F.lit(False)))


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per single or composite key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def collect_sorted(col: str) -> Column:
    """Gather a group into an ascending array (deterministic across partitionings)."""
    return F.array_sort(F.collect_list(col))


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """First ``k`` rows of a total order; ``order`` must end in a unique key.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(*order).limit(k)


def sample_k(df: DataFrame, key: str, k: int, seed: int, group: str | None = None) -> DataFrame:
    """Exactly ``k`` random rows (or all when fewer), reproducible from ``seed``.

    Rows are ranked by a seeded 64-bit hash of their key, a uniform random
    order.  With ``group`` the sample is taken per group; the filter on the
    rank lets Spark keep only k rows per group in each task before the
    shuffle, so a large group never reaches one task whole.  Adds ``_rank``.
    """
    score = F.xxhash64(F.lit(seed), F.col(key))
    if group is None:
        picked = df.withColumn("_score", score).orderBy("_score", key).limit(k)
        ranked = picked.withColumn("_rank", F.row_number().over(Window.orderBy("_score", key)))
        return ranked.drop("_score")
    w = Window.partitionBy(group).orderBy(score, F.col(key))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, as a preview."""
    return df.limit(n)
