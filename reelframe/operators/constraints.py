"""Key and not-null checks over built tables, reported as violation counts.

Parquet tables enforce no keys, so a load validates its tables before
publishing them.  Every check is one distributed aggregate or anti-join; the
results of all checks are combined into one small frame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrimaryKey:
    """``cols`` unique and not NULL.  Violations: rows beyond the first per key, plus NULL keys."""

    name: str
    table: str
    cols: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Every non-NULL reference ``cols`` has a parent row with ``parent_cols``."""

    name: str
    table: str
    cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


@dataclass(frozen=True)
class NotNull:
    name: str
    table: str
    col: str


def _violations(tables: dict[str, DataFrame], c) -> DataFrame:
    df = tables[c.table]
    if isinstance(c, PrimaryKey):
        # count(DISTINCT a, b) skips rows with a NULL in any key column.
        counted = df.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in c.cols])).alias("violations"))
    elif isinstance(c, ForeignKey):
        child = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in c.cols]))
        parent = tables[c.parent].select(*[F.col(p).alias(k) for p, k in zip(c.parent_cols, c.cols)])
        counted = child.join(parent, list(c.cols), "left_anti").agg(F.count(F.lit(1)).alias("violations"))
    elif isinstance(c, NotNull):
        counted = df.agg(F.count_if(F.col(c.col).isNull()).alias("violations"))
    else:
        raise TypeError(f"unknown constraint {c!r}")
    return counted.select(F.lit(c.name).alias("constraint"), F.col("violations").cast("bigint"))


def check_constraints(tables: dict[str, DataFrame], constraints: list) -> DataFrame:
    """One row per constraint: ``constraint string, violations bigint``."""
    return reduce(lambda a, b: a.unionByName(b), [_violations(tables, c) for c in constraints])
