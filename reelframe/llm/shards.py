"""Documents stored in shards, and spreading them anew while moving as few bytes as possible.

A shard is a list of Parquet files.  Given the bytes that each shard holds and those that
each is to hold, a minimum-cost flow says how many bytes go from which shard to which.
The files of a shard are then dealt in order: most stay as they are or move whole, and only
the file in which one destination ends and the next begins is divided by documents.
Files that stay are not touched; the others are written anew for their new shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import stored, table
from reelframe.session import run_dir

FILE_ROWS = 1_000_000
FAR = np.iinfo(np.int64).max // 4


def cheapest_flow(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts from each supplier to each taker that meet the demand at the least total cost.

    Integers throughout; supply and demand have equal sums, and costs are not negative.  Each
    step sends as much as possible along the cheapest path that is left, which may take back
    what an earlier step sent.
    """
    flow, left, need = np.zeros(cost.shape, np.int64), supply.astype(np.int64), demand.astype(np.int64)
    while left.any():
        to_supplier, to_taker = np.where(left > 0, 0, FAR), np.full(len(need), FAR)
        from_taker, from_supplier = np.full(len(left), -1), np.full(len(need), -1)
        while True:
            onward = np.minimum(to_supplier[:, None] + cost, FAR)
            nearer = onward.min(axis=0) < to_taker
            from_supplier[nearer], to_taker[nearer] = onward.argmin(axis=0)[nearer], onward.min(axis=0)[nearer]
            back = np.where(flow > 0, to_taker[None, :] - cost, FAR)
            nearer = back.min(axis=1) < to_supplier
            if not nearer.any():
                break
            from_taker[nearer], to_supplier[nearer] = back.argmin(axis=1)[nearer], back.min(axis=1)[nearer]
        taker = int(np.argmin(np.where(need > 0, to_taker, FAR)))
        path, amount = [], need[taker]
        while taker >= 0:
            supplier = from_supplier[taker]
            path.append((supplier, taker, 1))
            taker = from_taker[supplier]
            if taker >= 0:
                path.append((supplier, taker, -1))
                amount = min(amount, flow[supplier, taker])
        amount = min(amount, left[supplier])
        for s, t, sign in path:
            flow[s, t] += sign * amount
        left[supplier] -= amount
        need[path[0][1]] -= amount
    return flow


def _write(rows: DataFrame, name: str) -> DataFrame:
    """Write rows (document, size, shard) into files of one shard each and list them: file, shard, n_docs, bytes."""
    path = run_dir(rows.sparkSession, name)
    rows.write.partitionBy("shard").option("maxRecordsPerFile", FILE_ROWS).option("compression", "zstd").parquet(path)
    if rows.sparkSession.read.schema("size long").parquet(path).isEmpty():
        return rows.sparkSession.createDataFrame([], "file string, shard int, n_docs long, bytes long")
    files = rows.sparkSession.read.schema("size long, shard int").parquet(path)
    return files.groupBy(F.col("_metadata.file_path").alias("file"), "shard").agg(F.count("*").alias("n_docs"), F.sum("size").alias("bytes"))


def store_shards(documents: DataFrame, shard: Column, size: Column) -> DataFrame:
    """Store documents in the shards that ``shard`` numbers from 0; ``size`` is what a document counts, 1 or more.

    Returns the list of files: ``file``, ``shard``, ``n_docs`` and ``bytes``.  Every task
    writes a file for each shard that it meets, so give it input splits of that many files.
    """
    rows = documents.select(F.struct("*").alias("document"), size.cast("long").alias("size"), shard.cast("int").alias("shard"))
    return stored(_write(rows, "shard-files"), "shard-lists")


def read_shards(files: DataFrame, schema: str) -> DataFrame:
    """The documents of listed files (``document``, a struct of the given schema) with ``size``, ``shard`` and ``slot``, their place in it from 0.

    The names of the files pass through Spark's driver, as those of any table do.
    """
    spark = files.sparkSession
    paths = [r["file"] for r in files.select("file").toLocalIterator()]
    before = F.sum("n_docs").over(Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # one small row per file
    firsts = stored(files.select("file", "shard", F.coalesce(before, F.lit(0)).alias("first")), "shard-slots")
    kind = f"document {schema}, size long"
    rows = spark.read.schema(kind).parquet(*paths) if paths else spark.createDataFrame([], kind).withColumn("_metadata", F.struct(F.lit("").alias("file_path"), F.lit(0).alias("row_index")))
    rows = rows.select("document", "size", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.join(firsts, "file").select("document", "size", "shard", (F.col("first") + F.col("row")).alias("slot"), "file", "row")


def _divide(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Deal the documents of divided files to their shards: file, row, target.

    ``files`` gives each file the ``shares`` (target, bytes) that its shards are to have.
    Large documents go first, always to the shard that still lacks most, so that the small
    ones even out what is left.
    """

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "row"], ascending=[False, True])
        lacks = {s["target"]: s["share"] for s in group["shares"].iloc[0]}
        targets = []
        for size in group["size"]:
            target = max(lacks, key=lacks.__getitem__)
            lacks[target] -= size
            targets.append(target)
        return pd.DataFrame({"file": group["file"], "row": group["row"], "target": targets})

    return rows.select("file", "row", "size").join(files.select("file", "shares"), "file").groupBy("file").applyInPandas(deal, "file string, row long, target int")


def reshard(files: DataFrame, schema: str, capacities: list[int], cost: np.ndarray | None = None) -> DataFrame:
    """Spread stored documents over shards 0, 1, ... of the given capacities; returns the new list of files.

    Capacities count like the documents' sizes and add up to their sum.  ``cost[a, b]`` is the
    price of a byte from old shard a to new shard b; left out, it is 1 for every byte that
    changes its shard.  A shard ends within about one small document of its capacity.  Files
    that are no longer listed are left where they are.
    """
    spark = files.sparkSession
    held = {r["shard"]: r["bytes"] for r in files.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    if not held:
        return files
    supply, demand = np.array([held.get(i, 0) for i in range(max(held) + 1)]), np.array(capacities)
    flow = cheapest_flow(supply, demand, 1 - np.eye(len(supply), len(demand), dtype=np.int64) if cost is None else cost)
    ranges = []
    for shard, sent in enumerate(flow):
        at = 0
        for target in sorted(np.flatnonzero(sent), key=lambda t: t != shard):  # what stays comes first
            ranges.append((shard, int(target), at, at + int(sent[target])))
            at += int(sent[target])
    ranges = spark.createDataFrame(ranges, "shard int, target int, low long, high long")

    end = F.sum("bytes").over(Window.partitionBy("shard").orderBy("file"))  # one small row per file
    share = F.least("end", "high") - F.greatest(F.col("end") - F.col("bytes"), "low")
    meets = files.withColumn("end", end).join(F.broadcast(ranges), "shard").withColumn("share", share).where("share > 0")
    dealt = stored(meets.groupBy("file", "shard", "n_docs", "bytes").agg(F.sort_array(F.collect_list(F.struct("target", "share"))).alias("shares")), "shard-transfers")
    whole, target = F.size("shares") == 1, F.col("shares")[0]["target"]
    stays = whole & (target == F.col("shard"))
    moved, divided = dealt.where(whole & ~stays), stored(dealt.where(~whole), "divided-files")
    pieces = read_shards(divided, schema)
    anew = pieces.join(_divide(divided, pieces), ["file", "row"]).select("document", "size", F.col("target").alias("shard"))
    to = moved.select("file", target.alias("target"))
    anew = anew.unionAll(read_shards(moved, schema).join(to, "file").select("document", "size", F.col("target").alias("shard")))
    return stored(dealt.where(stays).select(*files.columns).unionAll(_write(anew, "moved-documents")), "shard-lists")


def even_capacities(files: DataFrame, shards: int) -> list[int]:
    """Capacities of so many shards that differ by one at most and hold all listed files."""
    total = files.agg(F.sum("bytes")).first()[0] or 0
    return [total // shards + (i < total % shards) for i in range(shards)]


def grown_shards(spark: SparkSession, folder: str, before: int = 12, after: int = 16) -> DataFrame:
    """Store the documents in shards by their id, then let a larger number of shards hold equally many bytes."""
    docs = table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    files = store_shards(docs, F.pmod(F.xxhash64("doc_id"), F.lit(before)), size)
    schema = docs.schema.simpleString()
    rows = read_shards(reshard(files, schema, even_capacities(files, after)), schema)
    return rows.select(
        "document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
