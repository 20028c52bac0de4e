"""Restartable streaming ingestion of the box-office feed.

Feed files landing in a folder are read as a stream (Parquet or JSON lines,
with the declared feed schema).  Each micro-batch is cleaned exactly as the
batch cleaner does, and the rule that only the first line per id keeps
``_id`` holds across batches through a table of ids already seen.  Lines are
expected to land in ascending ``line_no`` (a later file holds later lines);
the file source takes files oldest first, ``files_per_batch`` at a time.

Exactly-once output without a transactional table format: every micro-batch
writes its cleaned lines to ``table/batch=<id>`` and its newly seen ids to
``seen/batch=<id>`` with overwrite, and reads seen ids only from earlier
batches.  A micro-batch replayed after a crash (Spark replays the same files
for an uncommitted batch id) therefore rewrites the same folders with the same
rows, and the stream's checkpoint keeps progress across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import parse_number, parse_prefixed_id
from reelframe.plans.linkage import rate_of, unwrap_values
from reelframe.sources.schemas import BOX_OFFICE_FEED


def _clean_batch(batch: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    flat = unwrap_values(batch)
    keyed = flat.withColumn("_key", F.when(F.col("title_ID").rlike("^tt[0-9]+$"), F.col("title_ID")))
    firsts = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("line_no").alias("line_no"))
    if seen is not None:
        firsts = firsts.join(seen, "_key", "left_anti")
    firsts = firsts.withColumn("_first", F.lit(True))
    marked = keyed.join(firsts, ["_key", "line_no"], "left")
    rate = rate_of(F.col("box_office_currencyLabel"))
    cleaned = marked.select(
        "line_no",
        F.when(F.col("_first"), parse_prefixed_id("_key", "tt")).alias("_id"),
        "titleLabel",
        (parse_number("box_office") * rate).alias("box_office"),
        (parse_number("cost") * rate).alias("cost"),
        "distributorLabel",
        "MPAA_film_ratingLabel",
    )
    return cleaned, firsts.select("_key")


def _seen_before(spark: SparkSession, seen_dir: str, batch_id: int) -> DataFrame | None:
    try:
        seen = spark.read.schema("_key string, batch bigint").parquet(seen_dir)
    except AnalysisException:
        return None
    return seen.where(F.col("batch") < batch_id).select("_key")


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int | None = 1,
    source_format: str = "parquet",
    available_now: bool = True,
):
    """Start the stream from ``landing_dir`` into ``out_dir/table``; returns the running query.

    ``out_dir/_checkpoint`` holds the stream's progress, ``out_dir/seen`` the
    ids already assigned.  A batch takes ``files_per_batch`` files, or all that
    have landed if that is None.  Restarting with the same ``out_dir`` resumes where
    the last committed batch ended.
    """
    reader = spark.readStream.format(source_format).schema(BOX_OFFICE_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_dir)
    table_dir, seen_dir = f"{out_dir}/table", f"{out_dir}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        cleaned, new_ids = _clean_batch(batch, _seen_before(s, seen_dir, batch_id))
        new_ids.write.mode("overwrite").parquet(f"{seen_dir}/batch={batch_id}")
        cleaned.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned feed table written by the stream so far."""
    schema = (
        "line_no bigint, _id bigint, titleLabel string, box_office double, cost double, "
        "distributorLabel string, MPAA_film_ratingLabel string, batch bigint"
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/table").drop("batch")


def ingest_feed(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1, source_format: str = "parquet") -> DataFrame:
    """Run the stream over everything that has landed, then return the table."""
    query = start_feed_ingest(spark, landing_dir, out_dir, files_per_batch, source_format)
    query.awaitTermination()
    return read_ingested(spark, out_dir)
