"""An order of rows that keeps near values of several columns together."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BITS = 6


def _number(df: DataFrame, name: str) -> Column:
    """A number that orders like the column; texts count by their first seven bytes."""
    if isinstance(df.schema[name].dataType, StringType):
        return F.conv(F.hex(F.substring(F.rpad(F.col(name).cast("binary"), 7, F.lit(b"\0")), 1, 7)), 16, 10).cast("bigint")
    return F.col(name).cast("double")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for a row however often it is named."""
    return F.transform(F.array(value), use)[0]


def interleaved(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """A sort key under which rows with near values in any of the columns lie in few places (a Z-order curve).

    Each column is first cut into up to 2 ** ``bits`` ranges of about equally many rows, so
    that frequent values do not fill the order; one aggregate finds the limits.  Rows
    without a value come before all others of their column.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(_number(df, c), shares).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    terms = []
    for i, name in enumerate(columns):
        limits = sorted(set(found[i] or []))
        # Missing values are range 0, so one range less is left for the others.
        limits = limits[1:] or limits

        def place(value: Column) -> Column:
            at = 1 + (F.size(F.filter(F.array(*[F.lit(x) for x in limits]), lambda x: value >= x)) if limits else F.lit(0))
            # A column with few ranges spreads them over all places, so that its order counts as early as that of others.
            return F.when(value.isNull(), 0).otherwise(F.floor(at * (2**bits - 1) / (len(limits) + 1)))

        def spread(at: Column) -> Column:
            moved = [F.shiftleft(F.getbit(at, F.lit(b)).cast("bigint"), b * len(columns) + len(columns) - 1 - i) for b in range(bits)]
            return reduce(lambda a, b: a + b, moved)

        terms.append(_once(_once(_number(df, name), place), spread))
    return reduce(lambda a, b: a + b, terms)
