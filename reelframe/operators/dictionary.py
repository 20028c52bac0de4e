"""Dense, partition-independent surrogate ids for the distinct values of a column.

A global ``row_number`` would pull every value into one task.  Instead the
distinct values are range-partitioned and sorted, each row takes its position
inside its partition, and a tiny table of per-partition counts gives each
partition its offset.  The range split is checkpointed first so that the
positions and the counts come from the same, frozen split even if a task is
retried.  Ids are 1..n in ascending code-point (UTF-8 byte) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_ids(values: DataFrame, col: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``values[col]`` 1..n in ascending order."""
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = (
        distinct.repartitionByRange(parts, col)
        .sortWithinPartitions(col)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ranged.select(
        col,
        F.shiftright("_pos", _POS_BITS).alias("_part"),
        (F.col("_pos") - F.shiftleft(F.shiftright("_pos", _POS_BITS), _POS_BITS)).alias("_rank"),
    )
    # One row per partition: the size of this table is bounded by the partition count.
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_rank") + 1).cast("bigint").alias(id_col), col)
