"""Find and remove training documents that repeat benchmark items.

Words of both sides are compared after lower-casing A-Z.  Every run of 13
consecutive words of an item is a window (an item with fewer words is one
window); the windows form a hash set that is broadcast to the scan of the
documents, which looks up each of its own windows and compares the words of
every hit.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.tables import numbered, table, without

WIDTH = 13
# Runs of 0-9, a-z and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Each window is sent with seven parts of about 250 bytes, so the broadcast stays under 200 MB.
BROADCAST_WINDOWS = 100_000


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.regexp_extract_all(F.coalesce(F.translate(text, UPPER, LOWER), F.lit("")), F.lit(WORD), F.lit(0))


def _part(size: int) -> tuple[int, int]:
    """Words in a part, and the stride at which a document is probed, for windows of ``size`` words."""
    part = (size + 1) // 2
    return part, size - part + 1


def _probes(size: int) -> Column:
    """Start (from 0) and fingerprint of the parts of ``w`` at every multiple of the stride."""
    part, stride = _part(size)
    w = F.col("w")
    starts = F.when(F.size(w) >= size, F.sequence(F.lit(0), F.size(w) - part, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(w, i + 1, part)).alias("key")))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per distinct window: gram (its words), size and the ids of the items that hold it, as strings."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(width))
    grams = items.select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).select("gram", F.size("gram").alias("size"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Measure how much of each document repeats benchmark windows.

    Returns one row per document row: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids of the items met, as strings) and
    ``contaminated`` (at least one word in twenty is hit).  A null or empty text has no
    words and is clean.  Document rows that share an id share their hits.  An item
    without an id marks words but is not listed; an item without words has no windows.
    """
    windows = benchmark_windows(benchmark, text_col=text_col, width=width)
    sizes = [(r["size"], r["n"]) for r in windows.groupBy("size").agg(F.count("*").alias("n")).collect()]
    few = sum(n for _, n in sizes) <= BROADCAST_WINDOWS
    docs = documents.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    found = None
    for size, _ in sizes:
        part, stride = _part(size)
        parts = F.transform(F.sequence(F.lit(0), F.lit(stride - 1)), lambda i: F.struct(i.alias("skip"), F.xxhash64(F.slice("gram", i + 1, part)).alias("key")))
        known = windows.where(F.col("size") == size).select("gram", "items", F.inline(parts))
        at = docs.select("id", "w", F.inline(_probes(size))).withColumn("from", F.lit(0))
        if not few:
            # A shuffled probe takes only the words along that its windows can cover, not the whole text.
            first = F.greatest(F.col("at") - (stride - 1), F.lit(0))
            at = at.select("id", "at", "key", first.alias("from"), F.slice("w", first + 1, F.lit(size + stride - 1)).alias("w"))
        start = F.col("at") - F.col("skip")
        same = F.slice("w", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.lit(size)) == F.col("gram")
        hits = at.join(F.broadcast(known) if few else known, "key").where((start >= 0) & same)
        hits = hits.select("id", F.struct(start.cast("long").alias("start"), (start + size).cast("long").alias("end")).alias("span"), "items")
        found = hits if found is None else found.unionAll(hits)
    counted = documents.select(F.col(id_col).alias("doc"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
    if found is None:
        counted = counted.select("doc", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        # Spans in order of their start: each adds the words beyond the furthest end so far.
        covered = F.aggregate(
            F.array_sort(F.collect_set("span")),
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
            lambda a: a["n"],
        )
        per_doc = found.groupBy("id").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        counted = counted.join(per_doc, F.col("doc").eqNullSafe(F.col("id")), "left").select(
            "doc", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
        )
    return counted.select(F.col("doc").alias(id_col), "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    rows, key = numbered(documents)
    return without(rows, key, contamination(rows, benchmark, key, text_col).where("contaminated").select(key))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with a digest of the items met."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )
