"""Shortest chains between members of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.sources.sinks import save_table


def group_distance(pairs: DataFrame, member: str, group: str, start: int, out_dir: str) -> DataFrame:
    """Fewest steps from ``start`` to every member, a step leading to any member of a shared group.

    Each step goes from the members reached last to their groups and from those
    to the members, so the members of a group are never paired with each other.
    Steps are stored in ``out_dir``.  Members that no chain reaches have a NULL distance.
    """
    spark = pairs.sparkSession
    pairs = save_table(pairs.select(F.col(member).alias("member"), F.col(group).alias("group")).distinct(), f"{out_dir}/pairs")
    steps, groups = f"{out_dir}/steps", f"{out_dir}/groups"
    first = pairs.where(F.col("member") == start).select("member", F.lit(0).alias("distance")).distinct()
    reached = save_table(first, f"{steps}/0")
    distance, seen_groups = 0, None
    while not reached.isEmpty():
        distance += 1
        found = pairs.join(reached, "member", "left_semi").select("group").distinct()
        if seen_groups is not None:
            found = found.join(seen_groups, "group", "left_anti")
        found = save_table(found, f"{groups}/{distance}")
        seen_groups = found if seen_groups is None else seen_groups.unionByName(found)
        known = spark.read.schema("member bigint, distance int").parquet(*[f"{steps}/{d}" for d in range(distance)])
        new = pairs.join(found, "group", "left_semi").select("member").distinct().join(known, "member", "left_anti")
        reached = save_table(new.withColumn("distance", F.lit(distance)), f"{steps}/{distance}")
    known = spark.read.schema("member bigint, distance int").parquet(*[f"{steps}/{d}" for d in range(distance + 1)])
    return pairs.select("member").distinct().join(known, "member", "left").withColumnRenamed("member", member)
