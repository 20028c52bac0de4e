"""Frequent itemsets over ``(basket, item)`` pairs, from prefix trees sharded by item.

Support is an absolute, inclusive count of baskets.  Items of a set are kept in
descending order.  Baskets shrink to their frequent items and are sent to the shards of
these items, each of which grows its sets from a compact tree of shared prefixes
(Spark's FP-growth), so no pair of items inside a basket is ever stored.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.sources.sinks import save_table


def frequent_items(baskets: DataFrame, basket: str, item: str, min_support: int) -> DataFrame:
    """Level one: ``(items, support)`` for items in at least ``min_support`` baskets."""
    pairs = baskets.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item")).distinct()
    counted = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    return counted.where(F.col("support") >= min_support).select(F.array("item").alias("items"), "support")


def frequent_itemsets(
    baskets: DataFrame,
    basket: str,
    item: str,
    min_support: int,
    out_dir: str,
    max_level: int | None = None,
) -> DataFrame:
    """Every itemset contained in at least ``min_support`` baskets: ``level, items, support``.

    The sets of each size k are written to ``out_dir/levels/level=k``, up to
    ``max_level``.  Empty input gives an empty result.
    """
    spark = baskets.sparkSession
    pairs = baskets.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item")).distinct()
    singles = save_table(frequent_items(pairs, "basket", "item", min_support), f"{out_dir}/items")
    if max_level == 1:
        found = singles
    else:
        kept = pairs.join(singles.select(F.col("items")[0].alias("item")), "item", "left_semi")
        shared = save_table(kept.groupBy("basket").agg(F.collect_list("item").alias("items")), f"{out_dir}/baskets")
        count = shared.count()
        # The miner takes a share of the baskets and rounds it up to a count.
        share = max(0.0, min(1.0, (min_support - 0.5) / max(count, 1)))
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sets = FPGrowth(itemsCol="items", minSupport=share, numPartitions=parts).fit(shared).freqItemsets if count >= min_support else singles.withColumn("freq", F.col("support"))
        found = sets.select(F.sort_array("items", asc=False).alias("items"), F.col("freq").alias("support"))
    levels = found.withColumn("level", F.size("items")).where(F.lit(True) if max_level is None else F.col("level") <= max_level)
    levels.hint("rebalance", F.col("level")).write.mode("errorifexists").partitionBy("level").parquet(f"{out_dir}/levels")
    return spark.read.schema("items array<bigint>, support bigint, level int").parquet(f"{out_dir}/levels").select("level", "items", "support")


def level_columns(itemsets: DataFrame, level: int, prefix: str = "actor") -> DataFrame:
    """One level as flat columns ``prefix1..prefixK, support``."""
    picked = itemsets.where(F.col("level") == level)
    cols = [F.col("items")[i].alias(f"{prefix}{i + 1}") for i in range(level)]
    return picked.select(*cols, "support")


def association_rules(itemsets: DataFrame, baskets: int) -> DataFrame:
    """One rule per frequent set and item of it: given the other items, how likely that one is.

    ``baskets`` is the number of baskets.  Every part of a frequent set is frequent
    itself, so all supports are found among the itemsets.
    """
    known = itemsets.select("items", "support")
    rules = known.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "support")
    given = known.select(F.col("items").alias("antecedent"), F.col("support").alias("_given"))
    single = known.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_alone"))
    confidence = F.col("support") / F.col("_given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(baskets))).alias("lift")
    )


def lattice_summary(itemsets: DataFrame) -> DataFrame:
    """Itemsets per non-empty level, with the last non-empty level on every row."""
    per_level = itemsets.groupBy("level").agg(F.count(F.lit(1)).cast("bigint").alias("itemsets"))
    # per_level has one row per level, so this global window is tiny.
    return per_level.select("level", "itemsets", F.max("level").over(Window.partitionBy()).alias("last_level"))
