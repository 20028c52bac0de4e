"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored


def _to_smallest(edges: DataFrame, lower_only: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest of them (the node itself included).

    With ``lower_only`` each node moves its smaller neighbours and itself, else its larger ones.
    """
    around = edges if lower_only else edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = around.toDF("node", "other")
    # Minima are stored so that a node with very many links can be split over tasks in the join.
    least = stored(around.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "component-minima")
    moved = around.join(least, "node")
    if lower_only:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches: columns ``node`` and ``root``.

    ``links`` has two columns of the same type; order, repeats and self-links do not
    matter.  Nodes without a link to another one are not listed.  The links are turned
    into stars by alternately re-hanging larger and smaller neighbours, which takes about
    as many rounds as the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col("high") > F.col("low")).distinct()
    edges = stored(edges, "component-links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        seen = state
        edges = stored(_to_smallest(_to_smallest(edges, lower_only=False), lower_only=True), "component-links")
